"""Queries for XBRL reports, the financial statements built from them, and statement analytics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.analytics import accounts, control, finance, productivity, references
from firmlake.concurrency import map_concurrently
from firmlake.operators import filings, statements, xbrl
from firmlake.operators.relational import union_all
from firmlake.plans import reports
from firmlake.plans.amendments import AmendedStatements
from firmlake.plans.filing_index import save_filings
from firmlake.plans.statements import (
    read_total_cells,
    save_combined_years,
    save_year,
    save_years,
)
from firmlake.queries.defaults import REPORT_YEAR, STATEMENT_YEARS
from firmlake.sources.landing import read_table
from firmlake.sources.reports import ReportArchive
from firmlake.storage.parquet import save_table
from firmlake.storage.scratch import new_folder


def _read_report_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "report_files")


def _read_filing_hits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "filing_hits")


def _read_report_links(spark: SparkSession, folder: str) -> DataFrame:
    return filings.deduplicate_report_links(
        filings.extract_annual_reports(_read_filing_hits(spark, folder))
    )


def read_figures(spark: SparkSession, folder: str, tags: Sequence[str]) -> DataFrame:
    """Read the statements for all report years in a landing folder, with ``tags`` as numeric columns."""
    return statements.figures(
        _read_report_links(spark, folder), _read_report_files(spark, folder), tags
    )


def report_fetch_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch each linked annual report once from the archived responses and return the outcome per URL."""
    fetched_reports = reports.FetchedReports(spark, new_folder(spark, "reports"))
    archive = ReportArchive(read_table(spark, folder, "report_files"))
    fetched_reports.fetch(
        filings.extract_annual_reports(_read_filing_hits(spark, folder)), archive
    )
    return fetched_reports.outcomes().drop("report_year")


def xbrl_contexts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the entity and period of each XBRL context in the valid reports."""
    return xbrl.contexts(_read_report_files(spark, folder))


def xbrl_long_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Save and return all facts from the valid reports, joined to their contexts."""
    return reports.save_facts(
        _read_report_files(spark, folder), new_folder(spark, "facts")
    )


def xbrl_numeric_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each numeric fact with its parsed value, unit and dimensions."""
    return xbrl.extract_numeric_facts(_read_report_files(spark, folder))


def xbrl_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid reports and list them with their rejection reasons."""
    quarantined_df = reports.quarantine_reports(
        _read_report_files(spark, folder), new_folder(spark, "quarantine")
    )
    return quarantined_df.select(
        "url", "reason", "filer_key", "http_status", "byte_count"
    )


def statements_job(spark: SparkSession, folder: str) -> DataFrame:
    """Save the 2023 wide statement table and return each statement's common tags and total tag count."""
    output_dir = new_folder(spark, "statements")
    filings_df = save_filings(_read_filing_hits(spark, folder), output_dir)
    statements_df = save_year(
        filings_df,
        ReportArchive(_read_report_files(spark, folder)),
        output_dir,
        REPORT_YEAR,
    )
    summary_df = statements.as_wide_table(statements_df).summary(
        statements.KEY, statements.COMMON_TAGS, "tag_count"
    )
    return summary_df.select("identifier", *statements.COMMON_TAGS, "tag_count", "Year")


def statements_year_range(spark: SparkSession, folder: str) -> DataFrame:
    """Save the wide statement tables for 2017 to 2024 and return them in long format. Failed years are logged."""
    output_dir = new_folder(spark, "statements")
    filings_df = save_filings(_read_filing_hits(spark, folder), output_dir)
    run_report = save_years(
        filings_df,
        ReportArchive(_read_report_files(spark, folder)),
        output_dir,
        STATEMENT_YEARS[0],
        STATEMENT_YEARS[-1],
    )
    return union_all(
        map_concurrently(
            spark, run_report.tables(spark), statements.cells_of_wide
        ).values()
    )


def statements_company_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Save yearly statements built from non-dimensional facts and show which cells this corrects."""
    output_dir = new_folder(spark, "totals")
    filings_df = filings.extract_report_columns(_read_filing_hits(spark, folder))
    save_years(
        filings_df,
        ReportArchive(_read_report_files(spark, folder)),
        output_dir,
        totals=True,
    ).raise_failures()
    return read_total_cells(spark, output_dir).drop("first_value")


def statements_amendment_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert filings into the statements, with each amended report fully replacing the earlier version."""
    amended_statements = AmendedStatements(spark, new_folder(spark, "amended"))
    amended_statements.merge(
        _read_filing_hits(spark, folder),
        ReportArchive(_read_report_files(spark, folder)),
    )
    cells = F.col(statements.CELLS)
    return amended_statements.statements().select(
        *(*statements.KEY, "url", "report_count"),
        F.size(cells).alias("tag_count"),
        *(cells[tag].alias(tag) for tag in ("ProfitLoss", "Equity", "Assets")),
    )


def tag_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Save the statements for all years as one wide table and return coverage by tag and year."""
    cells_df = save_combined_years(
        _read_report_links(spark, folder),
        _read_report_files(spark, folder),
        new_folder(spark, "statements"),
    )
    return accounts.tag_coverage(cells_df)


def statement_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return statement cells with conflicting candidate values."""
    return accounts.find_conflicting_values(
        _read_report_links(spark, folder), _read_report_files(spark, folder)
    )


def balance_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Return statements whose balance sheet does not reconcile."""
    return accounts.find_balance_violations(
        _read_report_links(spark, folder), _read_report_files(spark, folder)
    )


def restated_comparatives(spark: SparkSession, folder: str) -> DataFrame:
    """Return key figures that were restated in the following year's report."""
    return accounts.find_restatements(
        _read_report_links(spark, folder), _read_report_files(spark, folder)
    )


def approx_figure_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles for each numeric tag by year."""
    cells_df = statements.build_statement_cells(
        _read_report_links(spark, folder),
        xbrl.read_reports(_read_report_files(spark, folder)),
    )
    return accounts.figure_quantiles(cells_df)


def financial_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each statement's key financial ratios, growth and rank within its year."""
    return finance.compute_financial_ratios(
        read_figures(spark, folder, finance.RATIO_TAGS)
    )


def research_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Save and return each statement joined to the company register as of that year's end."""
    figures_df = read_figures(spark, folder, list(finance.RESEARCH_FIGURES))
    research_df = finance.build_research_dataset(
        figures_df, read_table(spark, folder, "company_hits")
    )
    return save_table(
        research_df,
        new_folder(spark, "research"),
        "research_dataset",
        partition_by="Year",
    )


def industry_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute market concentration by industry division and year."""
    figures_df = read_figures(spark, folder, ["GrossProfitLoss"])
    return finance.compute_market_concentration(
        figures_df, read_table(spark, folder, "company_hits")
    )


def group_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Sum headcount and company totals by ultimate parent, using each year's ownership structure."""
    tags = list(finance.RESEARCH_FIGURES)
    totals_df = statements.figures(
        _read_report_links(spark, folder),
        _read_report_files(spark, folder),
        tags,
        totals=True,
    )
    return control.aggregate_group_accounts(
        totals_df, read_table(spark, folder, "company_hits")
    )


def company_productivity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate a production function per industry division and each statement's productivity relative to its peers."""
    figures_df = read_figures(spark, folder, productivity.TAGS)
    return productivity.estimate_productivity(
        figures_df, read_table(spark, folder, "company_hits")
    )


def dataset_link_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check companies, filings and reports for references to a missing company or to another company's report."""
    company_hits_df = read_table(spark, folder, "company_hits")
    return references.find_broken_references(
        company_hits_df,
        _read_filing_hits(spark, folder),
        _read_report_files(spark, folder),
    )
