"""Save company hits as a panel of 22 tables, a single wide table or raw JSON."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.concurrency import map_concurrently
from firmlake.functions.company import update_year
from firmlake.operators.companies import (
    ensure_decoded,
    is_raw_json,
    filter_by_update_year,
)
from firmlake.operators.counts import count_by_table, with_empty_tables
from firmlake.operators.flatten import get_envelope_columns
from firmlake.operators.hits import company_schema, decode_hits
from firmlake.operators.json_profile import (
    explode_fields,
    flatten_inferred,
    flatten_plain,
)
from firmlake.operators.panel import (
    MAIN_TABLE,
    PANEL_TABLES,
    union_company_numbers,
    build_panel_table,
    build_wide_table,
)
from firmlake.operators.relational import collect_distinct_years
from firmlake.plans.long_form import long_if_too_wide
from firmlake.plans.naming import COMPANIES, FORMATS, validate_choice, with_year_suffix
from firmlake.schemas import COMPANY_HIT
from firmlake.sources.dumps import write_json_lines
from firmlake.storage.parquet import (
    load_table,
    read_parquet,
    overwrite_partitions,
    save_table,
    table_path,
)
from firmlake.storage.progress import ProgressTracker
from firmlake.storage.scratch import stage, temporary_stages

log = logging.getLogger(__name__)

MODES = ("panel", "wide")
YEAR = "update_year"


def save_companies(
    hits: DataFrame,
    output: str,
    year: int | None = None,
    mode: str = "panel",
    file_format: str = "parquet",
    infer: bool = False,
    base: str = COMPANIES,
    max_columns: int | None = None,
) -> dict[str, DataFrame]:
    """Save all hits, or those last updated in ``year``, and return the saved tables by name. A rerun overwrites them.

    ``hits`` is either decoded or has raw JSON in a ``hit`` column. Mode 'panel' writes ``{base}[_{year}]_{table}`` for
    the main table and each history array, even if empty. Mode 'wide' writes ``{base}[_{year}]_wide``. With ``infer``,
    the main or wide table gets a column for every JSON field, including those outside the declared schema, subject to
    ``max_columns``. Format 'json' saves the raw hits instead.
    """
    validate_choice("mode", mode, MODES)
    validate_choice("format", file_format, FORMATS)
    prefix = with_year_suffix(base, year)
    if infer and not is_raw_json(hits):
        raise ValueError("Columns can be inferred only from JSON text.")

    if file_format == "json":
        path = get_company_paths(output, year, mode, file_format, base)["raw"]
        write_json_lines(_to_json_hits(hits, year), path)
        return {"raw": hits.sparkSession.read.text(path).toDF("hit")}
    if infer and mode == "panel":
        return save_panel_from_json(
            _to_json_hits(hits, year), output, prefix, infer, max_columns
        )
    if infer:
        json_df = _to_json_hits(hits, year)
        with long_if_too_wide(
            lambda: explode_fields(json_df), output, f"{prefix}_wide"
        ):
            flat_df = flatten_inferred(json_df, max_columns)
        # No schema can be inferred from empty input, and Parquet can't store a table with no columns.
        return {
            "wide": save_table(
                (
                    flat_df
                    if flat_df.columns
                    else build_wide_table(ensure_decoded(json_df))
                ),
                output,
                f"{prefix}_wide",
            )
        }

    filtered_df = filter_by_update_year(ensure_decoded(hits), year)
    if mode == "wide":
        return {
            "wide": save_table(build_wide_table(filtered_df), output, f"{prefix}_wide")
        }
    with temporary_stages(hits.sparkSession):
        return save_panel(
            stage(filtered_df) if is_raw_json(hits) else filtered_df, output, prefix
        )


def get_company_paths(
    output: str,
    year: int | None = None,
    mode: str = "panel",
    file_format: str = "parquet",
    base: str = COMPANIES,
) -> dict[str, str]:
    """Return the output path of each table written by ``save_companies``."""
    prefix = with_year_suffix(base, year)
    if file_format == "json":
        return {"raw": f"{output}/{prefix}_raw.json"}
    return {
        table: table_path(output, f"{prefix}_{table}")
        for table in (PANEL_TABLES if mode == "panel" else ["wide"])
    }


def _to_json_hits(hits: DataFrame, year: int | None) -> DataFrame:
    if is_raw_json(hits):
        valid_df = decode_hits(hits, company_schema("sidstOpdateret")).filter(
            "readable"
        )
        return filter_by_update_year(valid_df, year).select("hit")
    hit_struct = F.struct(*get_envelope_columns(hits), "_source")
    return filter_by_update_year(hits, year).select(
        F.to_json(hit_struct, {"ignoreNullFields": "false"}).alias("hit")
    )


def save_panel(
    hits: DataFrame,
    output: str,
    base: str = COMPANIES,
    main_df: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Write the 22 panel tables concurrently. If given, ``main_df`` overrides the default main table.

    When the hits are stored as Parquet, each column is read about once across all scans.
    """

    def save_panel_table(table: str) -> DataFrame:
        df = (
            main_df
            if table == MAIN_TABLE and main_df is not None
            else build_panel_table(hits, table)
        )
        return save_table(df, output, f"{base}_{table}")

    return map_concurrently(hits.sparkSession, PANEL_TABLES, save_panel_table)


def load_panel(
    spark: SparkSession, folder: str, base: str = COMPANIES
) -> dict[str, DataFrame]:
    """Load the 22 tables of a saved panel."""
    return map_concurrently(
        spark, PANEL_TABLES, lambda table: load_table(spark, folder, f"{base}_{table}")
    )


def save_panel_from_json(
    json_df: DataFrame,
    output: str,
    base: str,
    infer: bool,
    max_columns: int | None = None,
) -> dict[str, DataFrame]:
    """Run ``save_panel`` on all rows of the JSON column ``hit``. With ``infer``, include undeclared scalar fields."""
    with long_if_too_wide(
        lambda: explode_fields(json_df), output, f"{base}_{MAIN_TABLE}"
    ):
        main_df = flatten_plain(json_df, COMPANY_HIT, max_columns) if infer else None
    with temporary_stages(json_df.sparkSession):
        return save_panel(
            stage(decode_hits(json_df, COMPANY_HIT).select(*COMPANY_HIT.names)),
            output,
            base,
            main_df,
        )


def backfill_panels(
    hits: DataFrame,
    output: str,
    years: Iterable[int] | None = None,
    resume: bool = True,
    base: str = COMPANIES,
) -> dict[str, DataFrame]:
    """Save the panel partitioned by year of last update, for ``years`` or for every year in the data.

    Partitions are written to ``{base}_yearly_{table}.parquet/update_year={year}``, leaving other years untouched. Each
    table is written for all years in one pass and then marked complete. With ``resume``, completed partitions are
    skipped, so an interruption loses only the tables in progress. Returns the tables, filtered to the years that are
    complete in all 22.
    """
    spark = hits.sparkSession
    hits_with_year_df = (
        stage(ensure_decoded(hits)) if is_raw_json(hits) else hits
    ).withColumn(YEAR, update_year())
    target_years = set(
        map(
            str,
            collect_distinct_years(hits_with_year_df, YEAR) if years is None else years,
        )
    )
    tables = map_concurrently(
        spark,
        PANEL_TABLES,
        lambda table: build_panel_table(hits_with_year_df, table, carry=[YEAR]),
    )
    paths = {
        table: table_path(output, f"{base}_yearly_{table}") for table in PANEL_TABLES
    }
    progress = {
        table: ProgressTracker(spark, output, f"{base}_yearly_{table}")
        for table in PANEL_TABLES
    }
    if not resume:
        map_concurrently(
            spark, PANEL_TABLES, lambda table: progress[table].forget(*target_years)
        )

    def backfill_table(table: str) -> set[str]:
        written_years = progress[table].finished()
        if pending_years := target_years - written_years:
            overwrite_partitions(
                tables[table], paths[table], YEAR, sorted(map(int, pending_years))
            )
            progress[table].mark(*pending_years)
        return written_years | pending_years

    complete_years = sorted(
        map(
            int,
            set.intersection(
                *map_concurrently(spark, PANEL_TABLES, backfill_table).values()
            ),
        )
    )
    log.info("The company panels of %s are saved.", complete_years)
    if not complete_years:
        return {table: df.limit(0) for table, df in tables.items()}
    saved_tables = map_concurrently(
        spark,
        PANEL_TABLES,
        lambda table: read_parquet(spark, paths[table], tables[table].schema),
    )
    is_complete_year = F.col(YEAR).isin(complete_years)
    return {table: df.filter(is_complete_year) for table, df in saved_tables.items()}


def describe_panel(
    tables: Mapping[str, DataFrame], by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``row_count`` and ``company_count`` of each panel table, grouped by the ``by`` columns."""
    counts_df = count_by_table(
        union_company_numbers(tables, carry=by), "cvrNummer", "company_count", by
    )
    return with_empty_tables(counts_df, list(tables), by)
