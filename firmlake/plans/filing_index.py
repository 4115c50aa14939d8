"""Save filing hits as flat tables with one URL column per document type and format."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from firmlake.concurrency import map_concurrently, run_concurrently
from firmlake.operators import filings, inferred, wide
from firmlake.operators.hits import decode_hits, filing_schema
from firmlake.operators.json_profile import (
    decode_extended,
    explode_fields,
    infer_fields,
)
from firmlake.operators.relational import union_inferred
from firmlake.plans.long_form import long_if_too_wide
from firmlake.plans.naming import FILINGS, FORMATS, validate_choice, with_year_suffix
from firmlake.schemas import FILING_HIT, FILING_HITS_TABLE
from firmlake.sources.dumps import write_json_lines
from firmlake.storage.parquet import load_table, save_table, list_saved_years
from firmlake.storage.scratch import stage, temporary_stages

log = logging.getLogger(__name__)

# Columns that the jobs add to a flat table. Inferred fields that collide with these names get a suffix.
_ADDED_COLUMNS = (
    *(filings.LINK_MAP_COLUMN, wide.OVERFLOW_COLUMN, "document_key", "document_url"),
    *("year", "copies", "first_year", "last_year"),
)


def decode_filings(
    raw: DataFrame, infer: bool, year: int | None = None, max_columns: int | None = None
) -> tuple[DataFrame, list[StructField]]:
    """Decode raw hits and return them with the list of inferred fields.

    With ``infer``, add a column for each undeclared field. ``year`` limits schema inference to that year's documents.
    """
    if not infer:
        return decode_hits(raw, FILING_HIT), []
    inference_df = (
        raw
        if year is None
        else filings.filter_by_period_year(
            decode_hits(raw, filing_schema("regnskab")), year
        )
    )
    return decode_extended(
        raw, FILING_HIT, infer_fields(inference_df, max_columns), _ADDED_COLUMNS
    )


def _quarantine_rows(rows: DataFrame, output: str, name: str, description: str) -> None:
    count = save_table(rows, output, name).count()
    if count:
        log.warning("%d %s; see the table %s in %s.", count, description, name, output)


def _set_aside_unreadable(decoded_df: DataFrame, output: str, name: str) -> None:
    malformed_df = decoded_df.filter("NOT readable").select("hit_no", "hit")
    _quarantine_rows(
        malformed_df, output, f"{name}_unreadable", "filing hits are unreadable"
    )


def _flatten_decoded(decoded_df: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Flatten decoded hits, keeping the ``readable`` flag. The raw JSON is retained only for malformed hits."""
    pruned_df = decoded_df.withColumn("hit", F.when(~F.col("readable"), F.col("hit")))
    return filings.with_link_map(pruned_df, carry=["hit_no", *carry, "hit", "readable"])


def save_flat_filings(
    rows: DataFrame,
    layout: wide.ColumnLayout,
    output: str,
    name: str,
    fields: Sequence[StructField] = (),
) -> DataFrame:
    """Expand the two map columns into the layout's URL columns and the inferred ``fields``, then save the table."""
    with long_if_too_wide(lambda: filings.explode_links(rows), output, name):
        return save_table(filings.with_url_columns(rows, layout, fields), output, name)


def get_filings_path(
    output: str,
    year: int | None = None,
    file_format: str = "parquet",
    base: str = FILINGS,
) -> str:
    """Return the output path used by ``save_filings``."""
    return f"{output}/{with_year_suffix(base, year)}.{file_format}"


def save_filings(
    raw: DataFrame,
    output: str,
    year: int | None = None,
    file_format: str = "parquet",
    infer: bool = False,
    base: str = FILINGS,
    carry: Sequence[str] = (),
    max_columns: int | None = None,
    once: bool = False,
) -> DataFrame:
    """Save all filings, or those whose period starts or ends in ``year``, overwriting ``{base}[_{year}]``.

    ``raw`` has ``hit_no`` and the JSON string ``hit``. Malformed hits are quarantined in
    ``{base}[_{year}]_unreadable``. The 'json' format saves the raw hits instead of the flat table.

    The flat table has a column for every URL key and, with ``infer``, for every undeclared field; ``max_columns`` caps
    each group separately. ``carry`` lists additional columns of ``raw`` to pass through. With ``once``, hits are
    deduplicated by ``_id``, keeping the latest.
    """
    validate_choice("format", file_format, FORMATS)
    spark = raw.sparkSession
    name = with_year_suffix(base, year)
    if file_format == "json":
        decoded_df = decode_hits(raw, filing_schema("regnskab"))
        path = get_filings_path(output, year, file_format, base)
        _set_aside_unreadable(decoded_df, output, name)
        write_json_lines(
            filings.filter_by_period_year(decoded_df.filter("readable"), year), path
        )
        return spark.read.text(path).toDF("hit")

    with long_if_too_wide(lambda: explode_fields(raw), output, name):
        decoded_df, fields = decode_filings(raw, infer, year, max_columns)
    if year is not None:
        decoded_df = decoded_df.filter(
            ~F.col("readable") | F.array_contains(filings.period_years(), year)
        )
    with temporary_stages(spark):
        # Inferring the columns requires a full scan. Stage the result to avoid decoding the hits twice.
        flat_df = stage(_flatten_decoded(decoded_df, carry))
        rows = flat_df.filter("readable").drop("hit", "readable")
        if once:
            rows = stage(filings.get_latest_deliveries(rows))
        saved_df, _ = run_concurrently(
            spark,
            lambda: save_flat_filings(
                rows,
                wide.infer_layout(rows, filings.LINK_MAP_COLUMN, max_columns),
                output,
                name,
                fields,
            ),
            lambda: _set_aside_unreadable(flat_df, output, name),
        )
        return saved_df


def backfill_filings(
    raw: DataFrame,
    output: str,
    years: Iterable[int] | None = None,
    resume: bool = True,
    infer: bool = False,
    base: str = FILINGS,
    max_columns: int | None = None,
) -> list[int]:
    """Save ``{base}_{year}`` for ``years`` (default: all years in the data) and return the years written.

    Hits are decoded once, and each table gets its own URL columns. Other years are left untouched. With ``resume``,
    years that already have a complete table are skipped.
    """
    spark = raw.sparkSession
    skipped_years = list_saved_years(spark, output, base) if resume else []
    target_years = None if years is None else sorted(set(years) - set(skipped_years))
    is_pending = (
        ~F.col("year").isin(skipped_years)
        if target_years is None
        else F.col("year").isin(target_years)
    )
    with long_if_too_wide(lambda: explode_fields(raw), output, base):
        decoded_df, fields = decode_filings(raw, infer, None, max_columns)
    exploded_df = decoded_df.withColumn("year", F.explode_outer(filings.period_years()))
    pending_df = exploded_df.filter(
        ~F.col("readable") | (F.col("year").isNotNull() & is_pending)
    )

    with temporary_stages(spark):
        flat_df = stage(_flatten_decoded(pending_df, ["year"]), partition_by="year")
        _set_aside_unreadable(flat_df.filter("year IS NULL"), output, base)
        layouts = wide.infer_layouts_by_year(
            flat_df, "year", filings.LINK_MAP_COLUMN, max_columns
        )

        def save_year(year: int) -> None:
            rows = flat_df.filter(F.col("year") == year).drop("hit", "readable", "year")
            save_flat_filings(
                rows,
                layouts.get(year, wide.ColumnLayout()),
                output,
                with_year_suffix(base, year),
                fields,
            )

        return list(
            map_concurrently(
                spark, layouts if target_years is None else target_years, save_year
            )
        )


def _union_yearly_tables(
    spark: SparkSession, output: str, base: str, max_columns: int | None
) -> tuple[DataFrame, wide.ColumnLayout, list[StructField]]:
    """Union all complete yearly tables.

    Returns the rows (with their map columns and ``year``), the merged URL column layout and the merged inferred fields.
    """
    years = list_saved_years(spark, output, base)
    if not years:
        empty_df = decode_hits(spark.createDataFrame([], FILING_HITS_TABLE), FILING_HIT)
        return (
            filings.with_link_map(empty_df).selectExpr("*", "int(NULL) AS year"),
            wide.ColumnLayout(),
            [],
        )

    tables = map_concurrently(
        spark,
        years,
        lambda year: load_table(spark, output, with_year_suffix(base, year)),
    )
    # Align by document key and field path, since colliding columns may be named differently from year to year.
    yearly_dfs = map_concurrently(
        spark,
        years,
        lambda year: filings.with_maps(tables[year]).withColumn("year", F.lit(year)),
    )
    rows = union_inferred(yearly_dfs.values())
    layouts = (filings.as_wide(table).layout for table in tables.values())
    fields = inferred.merge_columns(map(inferred.columns_of, tables.values()))
    return (
        rows,
        wide.merge_layouts(rows, filings.LINK_MAP_COLUMN, layouts, max_columns),
        fields,
    )


def read_filing_years(
    spark: SparkSession,
    output: str,
    base: str = FILINGS,
    max_columns: int | None = None,
) -> DataFrame:
    """Union all complete yearly tables, regardless of layout, with a ``year`` column and one column per URL key."""
    return filings.with_url_columns(
        *_union_yearly_tables(spark, output, base, max_columns)
    )


def union_filing_years(
    spark: SparkSession,
    output: str,
    base: str = FILINGS,
    max_columns: int | None = None,
) -> DataFrame:
    """Save the union of the yearly tables as ``{base}_stacked``, deduplicating filings that appear in two years."""
    with temporary_stages(spark):
        rows, layout, fields = _union_yearly_tables(spark, output, base, max_columns)
        return save_flat_filings(
            filings.deduplicate_filings(rows), layout, output, f"{base}_stacked", fields
        )


def list_annual_reports(raw: DataFrame, output: str) -> DataFrame:
    """Return the work list of report URLs for each year.

    Hits with an invalid period end date are quarantined in ``filings_without_year``.
    """
    reports_df = stage(filings.extract_report_columns(raw))
    _quarantine_rows(
        filings.find_invalid_period_ends(reports_df),
        output,
        "filings_without_year",
        "filing hits have no real end date",
    )
    return filings.build_report_work_list(filings.select_annual_reports(reports_df))
