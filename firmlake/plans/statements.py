"""Pivot annual reports into one wide table per year, with one row per company and one column per tag."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.concurrency import map_concurrently, run_concurrently
from firmlake.operators import statements, wide
from firmlake.operators.filings import select_annual_reports, deduplicate_report_links
from firmlake.operators.relational import collect_distinct_years, union_all
from firmlake.operators.supplies import (
    UNANSWERED,
    CompanyTotalRule,
    FirstValueRule,
    LinkedReportValues,
)
from firmlake.plans.long_form import long_if_too_wide
from firmlake.plans.naming import STATEMENTS, TOTALS, with_year_suffix
from firmlake.sources.reports import ReportSource
from firmlake.storage import files
from firmlake.storage.parquet import (
    load_table,
    overwrite_partitions,
    save_table,
    list_saved_years,
    table_path,
    write_parquet,
)
from firmlake.storage.scratch import stage, temporary_stages

log = logging.getLogger(__name__)


@dataclass
class YearlyRunSummary:
    """Per-year results of a run. A year is ``unanswered`` if the server was unavailable for all of its reports."""

    written: dict[int, DataFrame] = field(default_factory=dict)
    skipped: list[int] = field(default_factory=list)
    unanswered: list[int] = field(default_factory=list)
    failed: dict[int, Exception] = field(default_factory=dict)

    @property
    def is_whole(self) -> bool:
        """Whether the run completed with no years left to retry."""
        return not self.failed and not self.unanswered

    def tables(self, spark: SparkSession) -> list[DataFrame]:
        """Return the written tables, or a single empty table if none were written."""
        return list(self.written.values()) or [
            statements.create_empty_statements(spark)
        ]

    def raise_failures(self) -> YearlyRunSummary:
        """Raise an ``ExceptionGroup`` if any year failed, for callers that need every year."""
        if self.failed:
            raise ExceptionGroup(
                f"No statements for {sorted(self.failed)}", list(self.failed.values())
            )
        return self


def year_range(first: int, last: int | None = None) -> range:
    """Return the years from ``first`` to ``last`` inclusive, or just ``first`` if ``last`` is None."""
    if last is not None and first > last:
        raise ValueError(f"The first year, {first}, is after the last, {last}.")
    return range(first, (first if last is None else last) + 1)


def save_year(
    filings: DataFrame,
    reports: ReportSource,
    output: str,
    year: int,
    base: str = STATEMENTS,
    max_columns: int | None = None,
) -> DataFrame:
    """Overwrite and return one year's wide table. On a server outage, write nothing and return an empty DataFrame."""
    summary = save_years(
        filings, reports, output, year, resume=False, base=base, max_columns=max_columns
    )
    return summary.raise_failures().tables(filings.sparkSession)[0]


def save_years(
    filings: DataFrame,
    reports: ReportSource,
    output: str,
    first_year: int | None = None,
    last_year: int | None = None,
    resume: bool = True,
    order: Column | None = None,
    base: str | None = None,
    retry: bool = False,
    max_columns: int | None = None,
    totals: bool = False,
) -> YearlyRunSummary:
    """Save ``{base}_{year}`` for a range of years, from a flat filing table and its linked reports.

    Years in the range with no statements get an empty table. Without a range, every year with statements is saved. A
    failed year is reported without stopping the others. With ``resume``, years that already have a complete table are
    skipped. Missing and invalid reports are recorded, with the reason, in ``{base}_skipped``.

    With ``totals``, each cell is the first value without dimensions, so group or segment figures are never mistaken
    for the company's own; dimensional values are never summed. ``base`` then defaults to ``TOTALS``, and
    ``read_total_cells`` shows which values differ as a result.

    Every tag gets a column, subject to ``max_columns``. A year with more tag columns than Spark can handle fails, and
    its values are saved in long format as ``{base}_{year}_long``.

    If all of a year's requests end in timeouts or server errors, the year is not saved and the next run retries it.
    With ``retry``, saved years in which only some requests failed that way are also reprocessed.
    """
    base = base or (TOTALS if totals else STATEMENTS)
    years = None if first_year is None else year_range(first_year, last_year)
    completed_years = (
        list_saved_years(filings.sparkSession, output, base) if resume else []
    )
    if retry and completed_years:
        retryable_df = load_table(
            filings.sparkSession, output, f"{base}_skipped"
        ).filter(F.col("reason") == UNANSWERED)
        completed_years = sorted(
            set(completed_years)
            - set(collect_distinct_years(retryable_df, "report_year"))
        )
    summary = YearlyRunSummary(
        skipped=[year for year in completed_years if years is None or year in years]
    )
    with temporary_stages(filings.sparkSession):
        links = deduplicate_report_links(
            select_annual_reports(filings, years, order)
        ).filter(~F.col("report_year").isin(completed_years))
        run = _StatementRun(
            stage(links),
            reports,
            output,
            base,
            summary,
            max_columns,
            totals,
            keep_empty=years is not None,
        )
        run.save(
            run.linked_years()
            if years is None
            else [year for year in years if year not in completed_years]
        )
    return summary


@dataclass(frozen=True)
class _StatementRun:
    links: DataFrame
    reports: ReportSource
    output: str
    base: str
    report: YearlyRunSummary
    max_columns: int | None
    totals: bool
    keep_empty: bool

    def linked_years(self) -> list[int]:
        return collect_distinct_years(self.links, "report_year")

    def save(self, years: Sequence[int]) -> None:
        """Save ``years``, reading their reports in one pass. If the pass fails, retry year by year to isolate the error."""
        if not years:
            return
        spark = self.links.sparkSession
        links = self.links.filter(F.col("report_year").isin(*years))
        rule = CompanyTotalRule() if self.totals else FirstValueRule()
        try:
            report_values = LinkedReportValues(
                links, self.reports.answers(links, exact=False), rule
            )
            maps_df, layouts, outage_years = run_concurrently(
                spark,
                report_values.statements,
                lambda: wide.infer_layouts_by_year(
                    report_values.by_report(),
                    "Year",
                    statements.CELLS,
                    self.max_columns,
                ),
                lambda: self._list_skipped(report_values.outcomes(), years),
            )
        except Exception as error:
            if len(years) == 1:
                self._fail(years[0], error)
            else:
                log.warning(
                    "The pass over the years %s failed; taking them one by one.",
                    years,
                    exc_info=error,
                )
                for year in years:
                    self.save([year])
            return

        def save_year_table(year: int) -> None:
            try:
                year_df = maps_df.filter(F.col("Year") == year)
                layout = layouts.get(year, wide.ColumnLayout())
                if self.totals:
                    _save_total_cells(year_df, self.output, self.base, year)
                text_values_df = year_df.withColumn(
                    statements.CELLS, rule.texts(F.col(statements.CELLS))
                )
                self.report.written[year] = _save_wide(
                    text_values_df,
                    layout,
                    self.output,
                    with_year_suffix(self.base, year),
                )
            except Exception as error:
                self._fail(year, error)

        self.report.unanswered += outage_years
        map_concurrently(
            spark,
            sorted(set(years) - set(outage_years)) if self.keep_empty else layouts,
            save_year_table,
        )

    def _fail(self, year: int, error: Exception) -> None:
        log.error("The statements of %d failed.", year, exc_info=error)
        self.report.failed[year] = error

    def _list_skipped(self, outcomes: DataFrame, years: Sequence[int]) -> list[int]:
        """Record skipped reports and return the years in which every request timed out or hit a server error."""
        path = table_path(self.output, f"{self.base}_skipped")
        overwrite_partitions(
            outcomes.filter("reason IS NOT NULL").distinct(), path, "report_year", years
        )
        is_outage = F.bool_and(F.col("reason").eqNullSafe(UNANSWERED)).alias(
            "is_outage"
        )
        yearly_stats = (
            outcomes.groupBy("report_year")
            .agg(F.count("reason").alias("skipped"), is_outage)
            .collect()
        )
        if skipped_count := sum(row.skipped for row in yearly_stats):
            log.warning(
                "%d reports are missing or unusable; see %s.", skipped_count, path
            )
        if outage_years := sorted(
            row.report_year for row in yearly_stats if row.is_outage
        ):
            log.warning(
                "No request for a report of %s was answered. These years are left for another run.",
                outage_years,
            )
        return outage_years


def _save_wide(
    maps_df: DataFrame, layout: wide.ColumnLayout, output: str, name: str
) -> DataFrame:
    with long_if_too_wide(
        lambda: statements.explode_statement_maps(maps_df), output, name
    ):
        return save_table(statements.pivot_tags(maps_df, layout), output, name)


def _save_total_cells(maps_df: DataFrame, output: str, base: str, year: int) -> None:
    cells_df = statements.explode_statement_maps(maps_df).select(
        "identifier", "tag", "value.total", "value.first"
    )
    write_parquet(cells_df, f"{table_path(output, f'{base}_cells')}/Year={year}")


def read_total_cells(spark: SparkSession, output: str, base: str = TOTALS) -> DataFrame:
    """Read the saved company totals in long format, with ``Year``, ``identifier``, ``tag`` and ``value``.

    ``value`` is null if all of the tag's facts have dimensions. ``corrected`` is true if it differs from
    ``first_value``, the value used in the standard statement table.
    """
    path = table_path(output, f"{base}_cells")
    reader = spark.read.schema(
        "identifier string, tag string, total string, first string, Year int"
    )
    cells_df = reader.parquet(path) if files.exists(spark, path) else reader.parquet()
    value_exprs = (
        "total AS value",
        "total IS DISTINCT FROM first AS corrected",
        "first AS first_value",
    )
    completed_df = cells_df.filter(
        F.col("Year").isin(list_saved_years(spark, output, base))
    )
    return completed_df.selectExpr("Year", "identifier", "tag", *value_exprs)


def save_combined_years(
    links: DataFrame,
    reports: DataFrame,
    output: str,
    base: str = STATEMENTS,
    max_columns: int | None = None,
) -> DataFrame:
    """Save the statements for all years as a single wide table, ``{base}``, and return its cells in long format."""
    maps_df = LinkedReportValues(stage(links), reports).statements()
    _save_wide(
        maps_df, wide.infer_layout(maps_df, statements.CELLS, max_columns), output, base
    )
    return statements.explode_statement_maps(maps_df)


def read_years(
    spark: SparkSession, output: str, base: str = STATEMENTS
) -> dict[int, DataFrame]:
    """Load the complete yearly tables in ``output``, keyed by year."""
    years = list_saved_years(spark, output, base)
    return map_concurrently(
        spark,
        years,
        lambda year: load_table(spark, output, with_year_suffix(base, year)),
    )


def _union_statement_maps(
    tables: Iterable[DataFrame], max_columns: int | None
) -> tuple[DataFrame, wide.ColumnLayout]:
    wide_tables = [statements.as_wide_table(table) for table in tables]
    maps_df = union_all(table.gathered(statements.CELLS) for table in wide_tables)
    layout = wide.merge_layouts(
        maps_df, statements.CELLS, (table.layout for table in wide_tables), max_columns
    )
    return maps_df.select("identifier", statements.CELLS, "Year"), layout


def union_years(
    tables: Iterable[DataFrame], max_columns: int | None = None
) -> DataFrame:
    """Union yearly wide tables of any layout, aligning columns by tag and filling missing tags with null."""
    return statements.pivot_tags(*_union_statement_maps(tables, max_columns))


def save_unioned_years(
    spark: SparkSession,
    output: str,
    base: str = STATEMENTS,
    max_columns: int | None = None,
) -> DataFrame:
    """Save the union of the complete yearly tables in ``output`` as ``{base}_stacked``."""
    tables = list(read_years(spark, output, base).values()) or [
        statements.create_empty_statements(spark)
    ]
    with temporary_stages(spark):
        return _save_wide(
            *_union_statement_maps(tables, max_columns), output, f"{base}_stacked"
        )
