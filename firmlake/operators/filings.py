"""Flatten the filing index, extract document links and build the yearly work list of annual reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from firmlake.functions import documents
from firmlake.functions.nested import last_item, let, quoted
from firmlake.functions.values import is_malformed_date, lenient_year, strict_year
from firmlake.operators import inferred, wide
from firmlake.operators.flatten import flatten_structs, unwrap_hits
from firmlake.operators.hits import filing_schema, decode_readable_hits
from firmlake.operators.ordered import with_row_number
from firmlake.operators.relational import prevent_inlining, latest_per_key

LINK_MAP_COLUMN = "urls_by_key"
PERIOD_START = "regnskab_regnskabsperiode_startDato"
PERIOD_END = "regnskab_regnskabsperiode_slutDato"
PUBLISHED = "offentliggoerelsesTidspunkt"
REPORT_URL = "AARSRAPPORT_xml"

# Flattened filing tables may use either column name for the end of the accounting period.
_PERIOD_END_NAMES = (PERIOD_END, "regnskabsperiode_slutDato")
_STANDARD_KEYS = [
    f"{documents.ANNUAL_REPORT}_{short_format}"
    for short_format in documents.FORMATS.values()
]
# Metadata key that flags a passthrough column whose name happens to look like a URL column's.
_NON_LINK_METADATA_KEY = "is_no_link"


def period_years() -> Column:
    """Return the distinct start and end years of a decoded hit's accounting period (zero to two values)."""
    years = [
        lenient_year(f"_source.regnskab.regnskabsperiode.{field}")
        for field in ("startDato", "slutDato")
    ]
    return F.array_distinct(F.array_compact(F.array(*years)))


def filter_by_period_year(hits: DataFrame, year: int | None) -> DataFrame:
    """Keep the decoded hits whose period starts or ends in ``year``, or all hits if ``year`` is None.

    Periods that start before the year and end after it are excluded.
    """
    return hits if year is None else hits.filter(F.array_contains(period_years(), year))


def with_link_map(hits: DataFrame, carry: Sequence[str] = ("hit_no",)) -> DataFrame:
    """Flatten each decoded hit to one row, with its documents as a map from ``{type}_{format}`` to URL."""
    urls = let(documents.links("dokumenter"), documents.url_by_key)
    return flatten_structs(
        unwrap_hits(hits, carry).withColumn(LINK_MAP_COLUMN, urls).drop("dokumenter")
    )


def _is_link_name(name: str) -> bool:
    document_type, _, short_format = wide.key_of(name).rpartition("_")
    return bool(document_type) and short_format in documents.FORMATS.values()


def _is_link(column: StructField) -> bool:
    return (
        _is_link_name(column.name)
        and _NON_LINK_METADATA_KEY not in column.metadata
        and not inferred.is_inferred(column)
    )


def with_url_columns(
    filings: DataFrame,
    layout: wide.ColumnLayout | None = None,
    fields: Sequence[StructField] = (),
    preserved_keys: Sequence[str] = (),
) -> DataFrame:
    """Expand the link map into one URL column per key. If ``layout`` is omitted, an extra pass infers the keys.

    ``preserved_keys`` keep their names even if another key differs from them only in case. The map of undeclared fields
    is expanded into the ``fields`` columns; a field whose name collides with a link column gets a suffix.
    """
    wide.validate_column_count(filings.sparkSession, len(fields))
    layout = layout or wide.infer_layout(filings, LINK_MAP_COLUMN)
    standard_keys = [*_STANDARD_KEYS, *preserved_keys]
    reserved_names = [
        *filings.columns,
        *_STANDARD_KEYS,
        *wide.resolve_column_names(
            filings, LINK_MAP_COLUMN, layout, standard_keys
        ).values(),
    ]
    link_like_names = filter(_is_link_name, filings.columns)
    replacements = {
        name: [F.col(quoted(name)).alias(name, metadata={_NON_LINK_METADATA_KEY: True})]
        for name in link_like_names
    }
    replacements[inferred.FIELD_MAP_COLUMN] = inferred.expand_field_map(
        inferred.resolve_name_collisions(fields, reserved_names)
    )
    return wide.expand_map(
        filings, LINK_MAP_COLUMN, layout, standard_keys, replacements
    )


def as_wide(table: DataFrame) -> wide.WideTable:
    """Wrap a flattened filing table in a ``WideTable`` to look up its URLs by document key."""
    return wide.WideTable(table, _is_link)


def with_maps(table: DataFrame) -> DataFrame:
    """Reverse ``with_url_columns``, collapsing the URL columns into one map and any undeclared fields into another."""
    wide_table = as_wide(table)
    fields = inferred.columns_of(table)
    if not fields:
        return wide_table.gathered(LINK_MAP_COLUMN)
    undeclared = {quoted(field.name) for field in fields}
    declared = [name for name in wide_table.other_columns if name not in undeclared]
    return wide_table.gathered(LINK_MAP_COLUMN, [*declared, inferred.gathered(fields)])


def explode_links(filings: DataFrame) -> DataFrame:
    """Explode the link map into ``document_key`` and ``document_url``, keeping one row if the map is empty."""
    return filings.select(
        "*", F.explode_outer(LINK_MAP_COLUMN).alias("document_key", "document_url")
    ).drop(LINK_MAP_COLUMN)


def get_latest_deliveries(filings: DataFrame) -> DataFrame:
    """Return the flattened row with the highest ``hit_no`` for each non-null ``_id``."""
    return latest_per_key(
        filings.filter("_id IS NOT NULL"), ["_id"], ["hit_no"]
    ).select(*map(quoted, filings.columns))


def extract_document_links(hits: DataFrame) -> DataFrame:
    """Return one row per decoded hit and document key, with the last URL and the document count as ``listed``."""
    links = F.col("links")
    groups = F.transform(
        F.array_distinct(links["document_key"]),
        lambda key: F.filter(links, lambda link: link["document_key"] == key),
    )
    return (
        hits.select("hit_no", documents.links("_source.dokumenter").alias("links"))
        .select("hit_no", F.explode(groups).alias("same_key"))
        .select(
            "hit_no",
            last_item("same_key").alias("last"),
            F.size("same_key").alias("listed"),
        )
        .select(
            "hit_no",
            "last.document_key",
            "last.document_type",
            "last.format",
            "last.url",
            "listed",
        )
    )


def extract_report_columns(raw_hits: DataFrame) -> DataFrame:
    """Extract only the flattened table's annual report columns from raw hits."""
    schema = filing_schema(
        "regnskab.regnskabsperiode.slutDato", "dokumenter", PUBLISHED
    )
    return decode_readable_hits(raw_hits, schema).select(
        "hit_no",
        f"_source.{PUBLISHED}",
        F.col("_source.regnskab.regnskabsperiode.slutDato").alias(PERIOD_END),
        prevent_inlining(documents.annual_report_url("_source.dokumenter")).alias(
            REPORT_URL
        ),
    )


def _find_period_end_column(filings: DataFrame) -> str:
    for name in _PERIOD_END_NAMES:
        if name in filings.columns:
            return name
    raise ValueError(
        f"A flat filing table needs one of the columns {' or '.join(_PERIOD_END_NAMES)}."
    )


def select_annual_reports(
    filings: DataFrame,
    years: Sequence[int] | None = None,
    order: Column | None = None,
    strict: bool = False,
) -> DataFrame:
    """Select the flattened filings that link to an XML annual report, adding ``report_year``, ``url`` and ``rank``.

    The report year comes from the period end date. A row with a malformed date is dropped, or fails the query if
    ``strict`` is set. ``rank`` is ``order``, which defaults to ``hit_no``, or to the URL if that column is missing.
    """
    url = F.expr(as_wide(filings).cell(REPORT_URL))
    if order is None:
        order = F.col("hit_no") if "hit_no" in filings.columns else url
    year = (strict_year if strict else lenient_year)(_find_period_end_column(filings))
    reports = filings.withColumns({"report_year": year, "url": url, "rank": order})
    reports = reports.filter("report_year IS NOT NULL AND url IS NOT NULL")
    return (
        reports if years is None else reports.filter(F.col("report_year").isin(*years))
    )


def extract_annual_reports(raw_hits: DataFrame) -> DataFrame:
    """Extract the report columns from raw hits and apply ``select_annual_reports``."""
    return select_annual_reports(extract_report_columns(raw_hits))


def deduplicate_report_links(reports: DataFrame) -> DataFrame:
    """Deduplicate by ``report_year`` and ``url``, keeping the lowest ``rank``."""
    return reports.groupBy("report_year", "url").agg(F.min("rank").alias("rank"))


def build_report_work_list(reports: DataFrame) -> DataFrame:
    """Return each year's distinct URLs, numbered from 1 in order of first appearance."""
    distinct_urls = reports.groupBy("report_year", "url").agg(
        F.count("*").alias("hit_count"), F.min("rank").alias("first_hit_no")
    )
    return with_row_number(distinct_urls, ["report_year"], ["first_hit_no"], "rank")


def find_invalid_period_ends(filings: DataFrame) -> DataFrame:
    """Return the flattened filings whose period end date is present but malformed, leaving them no report year."""
    return filings.filter(is_malformed_date(_find_period_end_column(filings)))


def deduplicate_filings(yearly_filings: DataFrame) -> DataFrame:
    """Keep the latest row per ``_id`` from a union of yearly tables, with its number of copies and ``year`` range."""
    return latest_per_key(
        yearly_filings.filter("_id IS NOT NULL"),
        ["_id"],
        ["hit_no"],
        copies=F.count("*"),
        first_year=F.min("year"),
        last_year=F.max("year"),
    ).drop("year")
