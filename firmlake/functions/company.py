"""Column expressions that extract company document fields from a DataFrame of decoded company hits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmlake.functions.nested import flat_map, last_item, last_of_runs
from firmlake.functions.spells import (
    earliest_start,
    spells_active_on,
    is_sound,
    valid_spells,
    value_as_of,
)
from firmlake.functions.values import day, instant, utc_date

DOCUMENT = "_source.Vrvirksomhed"

# The register's codes for statuses, participant types, organisation types and attribute types.
ACTIVE = "NORMAL"
BANKRUPT = "UNDER KONKURS"
PERSON = "PERSON"
MANAGEMENT = "LEDELSESORGAN"
FUNCTION = "FUNKTION"
SHARE = "EJERANDEL_PROCENT"
CAPITAL = "KAPITAL"
PURPOSE = "FORMÅL"

# Maps each time-varying property to its history array and the element field that holds the value.
HISTORIES = {
    "name": ("navne", "navn"),
    "status": ("virksomhedsstatus", "status"),
    "legal_form": ("virksomhedsform", "kortBeskrivelse"),
    "industry_code": ("hovedbranche", "branchekode"),
    "municipality_code": ("beliggenhedsadresse", "kommune.kommuneKode"),
    "address_id": ("beliggenhedsadresse", "adresseId"),
}
STATE_FIELDS = ("status", "legal_form", "industry_code", "municipality_code")

# The path of each property in the server's precomputed latest view.
LATEST_VIEW = {
    "name": "virksomhedMetadata.nyesteNavn.navn",
    "status": "virksomhedMetadata.sammensatStatus",
    "legal_form": "virksomhedMetadata.nyesteVirksomhedsform.kortBeskrivelse",
    "industry_code": "virksomhedMetadata.nyesteHovedbranche.branchekode",
    "municipality_code": "virksomhedMetadata.nyesteBeliggenhedsadresse.kommune.kommuneKode",
    "address_id": "virksomhedMetadata.nyesteBeliggenhedsadresse.adresseId",
    "employees": "virksomhedMetadata.nyesteAarsbeskaeftigelse.antalAnsatte",
    "founded": "virksomhedMetadata.stiftelsesDato",
}


def field(path: str) -> Column:
    """Return a field of the company document by its dotted path."""
    return F.col(f"{DOCUMENT}.{path}")


def updated_at() -> Column:
    """Return the timestamp of the document's last update."""
    return instant(field("sidstOpdateret"))


def update_year() -> Column:
    """Return the UTC year of the last update."""
    return F.year(utc_date(updated_at()))


def latest_view_field(name: str) -> Column:
    """Return a property from the server's latest view. The view can lag behind the history."""
    return field(LATEST_VIEW[name])


def history(name: str) -> Column:
    """Return a property's spells (validity intervals), each with its ``value``."""
    array_path, value_path = HISTORIES[name]
    return valid_spells(field(array_path), value=value_path)


def histories(*names: str) -> dict[str, Column]:
    """Return the spells of several properties, keyed by property name."""
    return {name: history(name) for name in names}


def lifetime_spells() -> Column:
    """Return the spells during which the company existed."""
    return valid_spells(field("livsforloeb"))


def first_bankruptcy_date() -> Column:
    """Return the date the company first entered bankruptcy."""
    return earliest_start(
        F.filter(history("status"), lambda spell: spell["value"] == BANKRUPT)
    )


def division_as_of(industries: Column | str, as_of: Column) -> Column:
    """Return the first two characters of the industry code as of a date, or 'unknown' if there is none."""
    return F.coalesce(value_as_of(industries, as_of).substr(1, 2), F.lit("unknown"))


def attribute_values(kind: str) -> Column:
    """Return the values of all company-level attributes of type ``kind``, in source order."""
    return flat_map(
        field("attributter"),
        lambda attribute: F.when(attribute["type"] == kind, attribute["vaerdier"]),
    )


def employment(
    array_path: str = "aarsbeskaeftigelse", part: str | None = None
) -> Column:
    """Return the latest entry for each period in an employment array, sorted by period.

    Each entry has ``period`` (``year``, plus ``part`` if given), ``staff`` and ``full_time_equivalents``. Entries are
    deduplicated per period by latest update time, with ties broken by the highest array position.
    """
    period_fields = {"year": "aar", "part": part} if part else {"year": "aar"}
    source_fields = [
        *period_fields.values(),
        "sidstOpdateret",
        "antalAnsatte",
        "antalAarsvaerk",
    ]

    def to_sortable_struct(entry: Column, position: Column) -> Column:
        return F.struct(
            F.struct(
                *(entry[source].alias(name) for name, source in period_fields.items())
            ).alias("period"),
            instant(entry["sidstOpdateret"]).alias("updated_at"),
            position.alias("pos"),
            entry["antalAnsatte"].alias("staff"),
            entry["antalAarsvaerk"].alias("full_time_equivalents"),
        )

    entries = F.arrays_zip(
        *(field(f"{array_path}.{name}").alias(name) for name in source_fields)
    )
    return last_of_runs(
        F.sort_array(F.transform(entries, to_sortable_struct)), "period"
    )


def employment_for_year(entries: Column | str, year: Column) -> Column:
    """Return the entry for ``year`` from the deduplicated yearly ``entries``."""
    return last_item(entries, lambda entry: entry["period"]["year"] == year)


def _roles(organisation_type: str | None = None, kind: str | None = None) -> Column:
    """Return valid role spells with a non-null participant ID, optionally filtered by organisation and attribute type."""

    def filter_by_type(
        actual_type: Column, expected_type: str | None, items: Column
    ) -> Column:
        return (
            items
            if expected_type is None
            else F.when(actual_type == expected_type, items)
        )

    def extract_role_values(organisation: Column) -> Column:
        members = filter_by_type(
            organisation["hovedtype"], organisation_type, organisation["medlemsData"]
        )
        attributes = flat_map(members, lambda member: member["attributter"])
        return flat_map(
            attributes,
            lambda attribute: filter_by_type(
                attribute["type"], kind, attribute["vaerdier"]
            ),
        )

    def extract_roles(relation: Column) -> Column:
        participant = relation["deltager"]

        def build_role(value: Column) -> Column:
            return F.struct(
                participant["enhedsNummer"].alias("participant"),
                participant["enhedstype"].alias("kind"),
                participant["forretningsnoegle"].alias("business_key"),
                value["vaerdi"].alias("value"),
                day(value["periode"]["gyldigFra"]).alias("starts"),
                day(value["periode"]["gyldigTil"]).alias("ends"),
            )

        values = flat_map(relation["organisationer"], extract_role_values)
        return F.when(
            participant["enhedsNummer"].isNotNull(), F.transform(values, build_role)
        )

    return F.filter(flat_map(field("deltagerRelation"), extract_roles), is_sound)


def roles() -> Column:
    """Return all roles as spells with ``participant``, ``kind``, ``business_key`` and ``value``."""
    return _roles()


def officer_roles() -> Column:
    """Return the roles of managers and board members; ``value`` is the title."""
    return _roles(MANAGEMENT, FUNCTION)


def owner_roles() -> Column:
    """Return the roles of owners; ``value`` is the ownership share as a string."""
    return _roles(kind=SHARE)


def participants_as_of(role_spells: Column | str, as_of: Column) -> Column:
    """Return the distinct participants with an active role in ``role_spells`` as of a date."""
    return F.array_distinct(spells_active_on(role_spells, as_of)["participant"])
