"""Select the latest version of each company, and validate and deduplicate incoming updates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmlake.functions import company
from firmlake.functions.json_text import from_strict_json
from firmlake.operators.hits import company_schema, decode_hits, decode_readable_hits
from firmlake.operators.panel import HISTORY_LISTS
from firmlake.operators.relational import latest_per_key
from firmlake.schemas import COMPANY_HIT, TEXT, struct_type

OK = "ok"
VERSION_COLUMNS = ("cvrNummer", "updated_at", "action", "source_no")

_LISTS_AS_TEXT_SCHEMA = struct_type(
    _source=struct_type(Vrvirksomhed=struct_type(**dict.fromkeys(HISTORY_LISTS, TEXT)))
)


def is_raw_json(hits: DataFrame) -> bool:
    """Check whether the hits are still raw JSON in a ``hit`` column."""
    return "hit" in hits.columns


def ensure_decoded(hits: DataFrame) -> DataFrame:
    """Decode raw JSON hits with the declared schema, dropping unreadable ones. Return decoded hits unchanged."""
    return decode_readable_hits(hits, COMPANY_HIT) if is_raw_json(hits) else hits


def filter_by_update_year(hits: DataFrame, year: int | None) -> DataFrame:
    """Keep the hits last updated in ``year`` (UTC), with their full history. Keep all hits if ``year`` is None."""
    return hits if year is None else hits.filter(company.update_year() == year)


def get_company_versions(hits: DataFrame) -> DataFrame:
    """Add ``cvrNummer`` and ``updated_at`` to decoded hits, dropping those without a CVR number."""
    keyed = hits.withColumns(
        {"cvrNummer": company.field("cvrNummer"), "updated_at": company.updated_at()}
    )
    return keyed.filter("cvrNummer IS NOT NULL")


def current_hits(hits: DataFrame) -> DataFrame:
    """Return each company's latest full hit by ``updated_at``, breaking ties by the highest ``hit_no``."""
    return latest_per_key(
        get_company_versions(hits), ["cvrNummer"], ["updated_at", "hit_no"]
    )


def get_current_companies(hits: DataFrame, **columns: Column) -> DataFrame:
    """Return one row per company with ``columns`` from its latest hit. Only those columns are read and shuffled."""
    projected = get_company_versions(hits).select(
        "cvrNummer", "updated_at", "hit_no", *(c.alias(n) for n, c in columns.items())
    )
    return latest_per_key(projected, ["cvrNummer"], ["updated_at", "hit_no"]).drop(
        "updated_at", "hit_no"
    )


def deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Deduplicate updates by ``update_no``. Rows that share one are identical."""
    return updates.dropDuplicates(["update_no"])


def build_merge_target(hits: DataFrame) -> DataFrame:
    """Build the merge target for updates: each company's latest hit with ``VERSION_COLUMNS``."""
    return current_hits(ensure_decoded(hits)).selectExpr(
        "cvrNummer",
        "updated_at",
        "'kept' AS action",
        "hit_no AS source_no",
        *COMPANY_HIT.names,
    )


def get_updates_to_apply(updates: DataFrame, target: DataFrame) -> DataFrame:
    """Return the decoded updates to upsert into ``target``, with the same schema as ``build_merge_target``.

    The latest ``updated_at`` takes precedence. Ties favour an update over the bulk download, then the higher
    ``update_no``. ``action`` is 'updated' for a company in the bulk download and 'inserted' otherwise. Comparing
    versions needs only two fields, so superseded versions are never fully decoded.
    """
    existing = target.selectExpr(
        "cvrNummer",
        "action",
        "(updated_at, action != 'kept' AS is_update, source_no) AS held",
    )
    upserts = (
        latest_per_key(
            get_update_versions(updates), ["cvrNummer"], ["updated_at", "update_no"]
        )
        .withColumnRenamed("update_no", "source_no")
        .join(existing, "cvrNummer", "left")
        .filter("held IS NULL OR (updated_at, true AS is_update, source_no) > held")
        .withColumn(
            "action",
            F.when(F.col("action") != "inserted", "updated").otherwise("inserted"),
        )
    )
    return decode_hits(upserts, COMPANY_HIT).select(
        *VERSION_COLUMNS, *COMPANY_HIT.names
    )


def get_update_versions(updates: DataFrame, *properties: str) -> DataFrame:
    """Add ``cvrNummer``, ``updated_at`` and latest-view ``properties``, dropping updates without a CVR number."""
    schema = company_schema(
        "cvrNummer",
        "sidstOpdateret",
        *(company.LATEST_VIEW[name] for name in properties),
    )
    return get_company_versions(decode_hits(updates, schema)).select(
        "cvrNummer",
        "updated_at",
        "update_no",
        "hit",
        *(company.latest_view_field(name).alias(name) for name in properties),
    )


def validate_updates(updates: DataFrame, schema: StructType) -> DataFrame:
    """Decode updates and add ``verdict``: 'unreadable', 'no_company', 'no_number' or 'ok'."""
    verdict = (
        F.when(~F.col("readable"), "unreadable")
        .when(F.col(company.DOCUMENT).isNull(), "no_company")
        .when(company.field("cvrNummer").isNull(), "no_number")
        .otherwise(OK)
    )
    return decode_hits(updates, schema).withColumn("verdict", verdict)


def get_rejected_updates(updates: DataFrame) -> DataFrame:
    """Return the deduplicated updates that fail validation, with their raw text and ``verdict``."""
    validated = validate_updates(updates, company_schema("cvrNummer"))
    return deduplicate_updates(
        validated.filter(F.col("verdict") != OK).select(*updates.columns, "verdict")
    )


def inspect_updates(updates: DataFrame) -> DataFrame:
    """Fully decode updates, adding ``verdict`` and two data quality metrics that are null without a company document.

    ``history_items`` is the total length of the history arrays. ``mistyped_lists`` counts the history fields that held
    a non-null value other than an array and were therefore read as empty.
    """
    item_count_expr = " + ".join(
        f"nvl(array_size({company.DOCUMENT}.{name}), 0)" for name in HISTORY_LISTS
    )
    mistyped_count_expr = " + ".join(
        f"int(as_text.{company.DOCUMENT}.{name} IS NOT NULL AND {company.DOCUMENT}.{name} IS NULL)"
        for name in HISTORY_LISTS
    )
    has_company = F.col(company.DOCUMENT).isNotNull()
    return (
        validate_updates(updates, COMPANY_HIT)
        .withColumn(
            "as_text",
            F.when(
                has_company & F.col("flawed"),
                from_strict_json("hit", _LISTS_AS_TEXT_SCHEMA),
            ),
        )
        .withColumn("history_items", F.when(has_company, F.expr(item_count_expr)))
        .withColumn("mistyped_lists", F.when(has_company, F.expr(mistyped_count_expr)))
        .drop("as_text", "readable", "flawed")
    )
