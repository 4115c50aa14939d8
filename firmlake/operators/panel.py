"""Build the company panel: one main table and one table per history array.

Every table is a scan, an explode and a projection. Nothing is shuffled, deduplicated or parsed, and on Parquet each
table reads only its own array.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from firmlake.functions.company import DOCUMENT
from firmlake.functions.nested import first_item
from firmlake.operators.flatten import (
    get_envelope_columns,
    flatten_structs,
    unwrap_hits,
)
from firmlake.operators.relational import union_all

MAIN_TABLE = "main"
MAIN_CVR_COLUMN = "Vrvirksomhed_cvrNummer"

_KEY = ("cvrNummer", "enhedsNummer")
_DATES = ("periode.gyldigFra", "periode.gyldigTil", "sidstOpdateret")


@dataclass(frozen=True)
class _Layout:
    """A history table's columns, as paths within an array element. ``extended`` columns are optional."""

    columns: tuple[str, ...]
    extended: tuple[str, ...] = ()


_NAMES = _Layout(("navn", *_DATES))
_CONTACTS = _Layout(("kontaktoplysning", *_DATES), extended=("hemmelig",))
_INDUSTRIES = _Layout(("branchekode", "branchetekst", *_DATES))
_LEGAL_FORMS = _Layout(
    ("kortBeskrivelse", "langBeskrivelse", "ansvarligDataleverandoer", *_DATES),
    extended=("virksomhedsformkode",),
)
_ADDRESSES = _Layout(
    (
        "landekode",
        "fritekst",
        "vejkode",
        "vejnavn",
        "husnummerFra",
        "husnummerTil",
        "bogstavFra",
        "bogstavTil",
        "etage",
        "sidedoer",
        "conavn",
        "postboks",
        "postnummer",
        "postdistrikt",
        "bynavn",
        "adresseId",
        "sidstValideret",
        "kommune.kommuneKode",
        "kommune.kommuneNavn",
        *_DATES,
    )
)
_EMPLOYMENT = _Layout(
    (
        "aar",
        "kvartal",
        "maaned",
        "antalInklusivEjere",
        "antalAarsvaerk",
        "antalAnsatte",
        "intervalKodeAntalInklusivEjere",
        "intervalKodeAntalAarsvaerk",
        "intervalKodeAntalAnsatte",
        "sidstOpdateret",
    )
)

# History arrays that produce one row per element.
_LAYOUTS = {
    "navne": _NAMES,
    "binavne": _NAMES,
    "beliggenhedsadresse": _ADDRESSES,
    "postadresse": _ADDRESSES,
    "hovedbranche": _INDUSTRIES,
    "bibranche1": _INDUSTRIES,
    "bibranche2": _INDUSTRIES,
    "bibranche3": _INDUSTRIES,
    "aarsbeskaeftigelse": _EMPLOYMENT,
    "kvartalsbeskaeftigelse": _EMPLOYMENT,
    "maanedsbeskaeftigelse": _EMPLOYMENT,
    "virksomhedsstatus": _Layout(("status", *_DATES)),
    "telefonNummer": _CONTACTS,
    "telefaxNummer": _CONTACTS,
    "elektroniskPost": _CONTACTS,
    "hjemmeside": _CONTACTS,
    "virksomhedsform": _LEGAL_FORMS,
    "regNummer": _Layout(("regnummer", *_DATES)),
    "livsforloeb": _Layout(_DATES),
}

HISTORY_LISTS = (*_LAYOUTS, "deltagerRelation", "attributter")
PANEL_TABLES = (MAIN_TABLE, *HISTORY_LISTS)


def build_main_table(hits: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return one row per hit with all non-array fields. Envelope columns come first, reversed (score to index)."""
    return flatten_structs(
        hits.select(*reversed(get_envelope_columns(hits)), "_source.*", *carry),
        lists="drop",
    )


def build_wide_table(hits: DataFrame) -> DataFrame:
    """Return one row per hit with all fields, serializing arrays as JSON."""
    return flatten_structs(unwrap_hits(hits), lists="json")


def build_panel_table(
    hits: DataFrame, table_name: str, carry: Sequence[str] = (), extended: bool = False
) -> DataFrame:
    """Build one of ``PANEL_TABLES``, appending the ``carry`` columns from ``hits``.

    The standard contact tables include confidential entries without flagging them. ``extended`` adds that flag, the
    legal form code, and each attribute value's type and dates.
    """
    if table_name not in PANEL_TABLES:
        raise ValueError(
            f"Unknown panel table {table_name!r}; choose from {', '.join(PANEL_TABLES)}."
        )
    if table_name == MAIN_TABLE:
        return build_main_table(hits, carry)

    items = _explode_items(hits, table_name, carry)
    if table_name == "deltagerRelation":
        df, base_cols, extended_cols = _explode_participants(items)
    elif table_name == "attributter":
        df, base_cols, extended_cols = _explode_attributes(items)
    else:
        df = items
        base_cols = _prefix_paths("item", _LAYOUTS[table_name].columns)
        extended_cols = _prefix_paths("item", _LAYOUTS[table_name].extended)
    return df.selectExpr(
        *_KEY, *base_cols, *(extended_cols if extended else ()), *carry
    )


def build_custom_history(
    hits: DataFrame, array_name: str, value_paths: Sequence[str]
) -> DataFrame:
    """Build a history table with the key, ``value_paths`` (dotted paths within ``array_name`` elements) and dates."""
    return _explode_items(hits, array_name).selectExpr(
        *_KEY, *_prefix_paths("item", (*value_paths, *_DATES))
    )


def union_histories(hits: DataFrame, table_names: Sequence[str]) -> DataFrame:
    """Union history tables that share a schema, recording each table's name in ``history``."""
    return union_all(
        build_panel_table(hits, name).selectExpr(f"'{name}' AS history", "*")
        for name in table_names
    )


def union_company_numbers(
    tables: Mapping[str, DataFrame], carry: Sequence[str] = ()
) -> DataFrame:
    """Union the panel tables as ``table_name``, ``cvrNummer`` and ``carry``, so one job can count all their rows."""
    return union_all(
        table.selectExpr(
            f"'{name}' AS table_name",
            f"try_cast({get_cvr_column(name)} AS bigint) AS cvrNummer",
            *carry,
        )
        for name, table in tables.items()
    )


def get_cvr_column(table_name: str) -> str:
    """Return the name of a panel table's company number (CVR) column."""
    return MAIN_CVR_COLUMN if table_name == MAIN_TABLE else "cvrNummer"


def _explode_items(
    hits: DataFrame, array_name: str, carry: Sequence[str] = ()
) -> DataFrame:
    # Select the array in a separate projection so that nested column pruning can skip the rest of the document.
    projected_df = hits.selectExpr(
        *_prefix_paths(DOCUMENT, (*_KEY, array_name)), *carry
    )
    return projected_df.selectExpr(*_KEY, *carry, f"explode({array_name}) AS item")


def _prefix_paths(parent: str, paths: Sequence[str]) -> list[str]:
    return [f"{parent}.{path}" for path in paths]


def _value_details(attribute_col: str, value_col: str) -> list[str]:
    return [
        f"{attribute_col}.vaerditype",
        f"{value_col}.periode.gyldigFra AS vaerdiGyldigFra",
        f"{value_col}.periode.gyldigTil AS vaerdiGyldigTil",
        f"{value_col}.sidstOpdateret AS vaerdiSidstOpdateret",
    ]


def _explode_attributes(
    attributes: DataFrame,
) -> tuple[DataFrame, list[str], list[str]]:
    """Explode to one row per value, or one null-valued row if an attribute has none. Dates come from the attribute."""
    exploded_df = attributes.selectExpr("*", "explode_outer(item.vaerdier) AS value")
    columns = [
        *_prefix_paths("item", ("type", "vapitype", "sekvensnr")),
        "value.vaerdi",
        *_prefix_paths("item", _DATES),
    ]
    return exploded_df, columns, _value_details("item", "value")


def _explode_participants(
    relations: DataFrame,
) -> tuple[DataFrame, list[str], list[str]]:
    """Explode to one row per member attribute with its dates and first value, or one per organisation with no members."""
    exploded_df = (
        relations.selectExpr("*", "explode(item.organisationer) AS body")
        .selectExpr("*", "posexplode_outer(body.medlemsData) AS (member_pos, member)")
        .filter("member_pos IS NULL OR array_size(member.attributter) > 0")
        .selectExpr("*", "explode_outer(member.attributter) AS attribute")
        .withColumns(
            {
                "title": first_item("body.organisationsNavn"),
                "value": first_item("attribute.vaerdier"),
            }
        )
    )
    columns = [
        "item.deltager.enhedsNummer AS deltagerEnhedsNummer",
        "item.deltager.enhedstype AS deltagerEnhedstype",
        "item.deltager.forretningsnoegle AS deltagerForretningsnoegle",
        "body.hovedtype AS organisationHovedtype",
        "title.navn AS organisationNavn",
        "attribute.type AS attributType",
        "attribute.vapitype AS attributVapitype",
        "attribute.sekvensnr AS attributSekvensnr",
        "value.vaerdi AS attributVaerdi",
        *(
            f"if(member_pos IS NULL, body.{path}, attribute.{path}) AS {path.split('.')[-1]}"
            for path in _DATES
        ),
    ]
    return exploded_df, columns, _value_details("attribute", "value")
