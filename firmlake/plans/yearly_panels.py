"""Merge the company panels of several update years into one.

A company appears, with its full history, in the panel of every year that some download reported as its last update year.
A plain union of the years would duplicate that history, so only the rows from each company's latest year are kept.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.concurrency import map_concurrently
from firmlake.operators.counts import with_empty_tables
from firmlake.operators.inferred import align_schemas
from firmlake.operators.joins import LookupTable
from firmlake.operators.panel import (
    MAIN_TABLE,
    MAIN_CVR_COLUMN,
    PANEL_TABLES,
    union_company_numbers,
    get_cvr_column,
    build_panel_table,
)
from firmlake.operators.relational import union_inferred
from firmlake.plans.company_panel import YEAR, describe_panel
from firmlake.plans.naming import COMPANIES
from firmlake.schemas import COMPANY_HIT
from firmlake.storage import files
from firmlake.storage.parquet import is_whole, load_table, save_table, table_path
from firmlake.storage.progress import ProgressTracker
from firmlake.storage.scratch import stage, temporary_stages

log = logging.getLogger(__name__)

_NUMBER, _NEWEST = "_number", "_newest_year"
_IS_SUPERSEDED = f"({YEAR} < {_NEWEST}) IS TRUE"


class MergedPanel(NamedTuple):
    """The merged ``tables`` by name, and a per-table ``summary`` of the rows read, superseded, duplicated and kept."""

    tables: dict[str, DataFrame]
    summary: DataFrame


def _find_complete_years(
    spark: SparkSession, folder: str, base: str
) -> tuple[set[int], set[int]]:
    """Return the years with all 22 tables fully written: those exported individually, and any other backfilled ones."""
    matches = (
        re.fullmatch(rf"{re.escape(base)}_(\d+)_{MAIN_TABLE}\.parquet", name)
        for name in files.list_file_sizes(spark, folder)
    )
    started_years = {int(match[1]) for match in matches if match}
    exported_years = {
        year
        for year in started_years
        if all(
            is_whole(spark, folder, f"{base}_{year}_{table_name}")
            for table_name in PANEL_TABLES
        )
    }
    finished_years_per_table = [
        {
            *map(
                int,
                ProgressTracker(
                    spark, folder, f"{base}_yearly_{table_name}"
                ).finished(),
            )
        }
        for table_name in PANEL_TABLES
    ]
    backfilled_years = set.intersection(*finished_years_per_table) - exported_years
    if (
        incomplete_years := started_years.union(*finished_years_per_table)
        - exported_years
        - backfilled_years
    ):
        log.warning(
            "The panels of %s are unfinished and are left out.",
            sorted(incomplete_years),
        )
    return exported_years, backfilled_years


def read_yearly_panels(
    spark: SparkSession, folder: str, base: str = COMPANIES
) -> dict[str, DataFrame]:
    """Read each panel table across all complete years, with ``update_year``. Single-year exports override backfills."""
    exported_years, backfilled_years = _find_complete_years(spark, folder, base)

    def union_years(table_name: str) -> DataFrame:
        exported_dfs = align_schemas(
            [
                load_table(spark, folder, f"{base}_{year}_{table_name}")
                for year in sorted(exported_years)
            ]
        )
        dfs = [
            df.withColumn(YEAR, F.lit(year))
            for year, df in zip(sorted(exported_years), exported_dfs)
        ]
        if backfilled_years:
            base_path = table_path(folder, f"{base}_yearly_{table_name}")
            dfs.append(
                spark.read.option("basePath", base_path).parquet(
                    *(f"{base_path}/{YEAR}={year}" for year in backfilled_years)
                )
            )
        if not dfs:
            return build_panel_table(
                spark.read.schema(COMPANY_HIT).parquet(), table_name
            ).withColumn(YEAR, F.lit(0))
        return union_inferred(dfs)

    return map_concurrently(spark, PANEL_TABLES, union_years)


def _summarize_merge(
    yearly_tables: Mapping[str, DataFrame],
    merged_tables: Mapping[str, DataFrame],
    latest_year_lookup: LookupTable,
) -> DataFrame:
    input_df = latest_year_lookup.onto(
        union_company_numbers(yearly_tables, carry=[YEAR]).withColumnRenamed(
            "cvrNummer", _NUMBER
        ),
        "left",
    )
    agg_exprs = F.count("*").alias("rows_read"), F.count_if(
        F.expr(_IS_SUPERSEDED)
    ).alias("rows_superseded")
    input_counts_df = with_empty_tables(
        input_df.groupBy("table_name").agg(*agg_exprs), PANEL_TABLES
    )
    return input_counts_df.join(describe_panel(merged_tables), "table_name").selectExpr(
        *input_counts_df.columns,
        "rows_read - rows_superseded - row_count AS rows_repeated",
        "row_count AS rows_kept",
        "company_count",
    )


def merge_yearly_panels(
    spark: SparkSession, folder: str, output: str, base: str = COMPANIES
) -> MergedPanel:
    """Merge the yearly panels in ``folder`` into the 22 tables ``{base}_merged_{table}``. A rerun overwrites them.

    A company's latest year is the last one whose main table contains it. That year supersedes the company's earlier
    rows, even in tables where it has no rows for that year. Rows without a company number are never superseded. The
    remaining rows are deduplicated on all columns, so differing versions within the latest year are all kept.
    """
    yearly_tables = read_yearly_panels(spark, folder, base)
    with temporary_stages(spark):
        by_company = yearly_tables[MAIN_TABLE].groupBy(
            F.col(MAIN_CVR_COLUMN).try_cast("bigint").alias(_NUMBER)
        )
        year_range_df = by_company.agg(
            F.min(YEAR).alias("oldest"), F.max(YEAR).alias(_NEWEST)
        )
        # Only companies that appear in multiple years can have superseded rows.
        latest_year_lookup = LookupTable(
            stage(year_range_df.filter(f"oldest < {_NEWEST}").drop("oldest")), [_NUMBER]
        )

        def merge_table(table_name: str) -> DataFrame:
            keyed_df = yearly_tables[table_name].withColumn(
                _NUMBER, F.col(get_cvr_column(table_name)).try_cast("bigint")
            )
            latest_df = (
                latest_year_lookup.onto(keyed_df, "left")
                .filter(f"NOT {_IS_SUPERSEDED}")
                .drop(_NUMBER, _NEWEST, YEAR)
            )
            return save_table(
                latest_df.distinct(), output, f"{base}_merged_{table_name}"
            )

        merged_tables = map_concurrently(spark, PANEL_TABLES, merge_table)
        return MergedPanel(
            merged_tables,
            save_table(
                _summarize_merge(yearly_tables, merged_tables, latest_year_lookup),
                output,
                f"{base}_merge_summary",
            ),
        )
