"""Queries that build the filing index and analyse filing behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmlake.analytics import compliance
from firmlake.operators import filings
from firmlake.operators.hits import filing_schema, decode_readable_hits
from firmlake.plans import filing_index
from firmlake.plans.filing_refresh import refresh_filings
from firmlake.queries.defaults import STUDY_YEARS
from firmlake.sources.landing import read_table
from firmlake.storage.parquet import table_path
from firmlake.storage.scratch import new_folder

_COMMON_URL_COLUMNS = (
    "AARSRAPPORT_xml",
    "AARSRAPPORT_pdf",
    "AARSRAPPORT_html",
    "AARSRAPPORT_tiff",
    "HALVAARSRAPPORT_pdf",
    "UNKNOWN_pdf",
    "UNKNOWN_xml",
)


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "filing_hits")


def filing_index_job(spark: SparkSession, folder: str) -> DataFrame:
    """Save the flattened filing table, and return it with the common URL columns and the total link count."""
    filings_df = filing_index.save_filings(
        _raw(spark, folder), new_folder(spark, "filings")
    )
    wide_table = filings.as_wide(filings_df)
    return wide_table.summary(
        wide_table.other_columns, _COMMON_URL_COLUMNS, "link_count"
    )


def filing_index_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Save the deduplicated filings, refresh them from the recorded responses, and return the action taken on each."""
    output = new_folder(spark, "filings")
    filing_index.save_filings(_raw(spark, folder), output, once=True)
    filings_df, changes_df, _ = refresh_filings(
        spark, table_path(folder, "filing_pages"), output
    )
    columns = (
        "_id",
        "cvrNummer",
        filings.PUBLISHED,
        filings.PERIOD_START,
        filings.PERIOD_END,
    )
    summary_df = filings.as_wide(filings_df).summary(
        columns, ["AARSRAPPORT_xml", "AARSRAPPORT_pdf"], "link_count"
    )
    outcomes_df = summary_df.join(changes_df, "_id", "left").fillna(
        {"action": "kept", "report_changed": False}
    )
    return outcomes_df.select(
        "_id", "action", *summary_df.columns[1:], "report_changed"
    )


def filing_index_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Save a flattened table for each year in which an accounting period starts or ends, and return their rows."""
    output = new_folder(spark, "yearly-filings")
    filing_index.backfill_filings(_raw(spark, folder), output)
    yearly_df = filing_index.read_filing_years(spark, output)
    return yearly_df.selectExpr(
        *("year", "hit_no", "_id", "cvrNummer"),
        f"{filings.PERIOD_START} AS startDato",
        f"{filings.PERIOD_END} AS slutDato",
        *filings.as_wide(yearly_df).cells(["AARSRAPPORT_xml", "AARSRAPPORT_pdf"]),
    )


def filing_years_stack(spark: SparkSession, folder: str) -> DataFrame:
    """Save the yearly tables, union and deduplicate them, and return each filing with its copy count and year range."""
    output = new_folder(spark, "yearly-filings")
    filing_index.backfill_filings(_raw(spark, folder), output)
    filings_df = filing_index.union_filing_years(spark, output)
    return filings_df.selectExpr(
        *("_id", "hit_no", "cvrNummer", "copies", "first_year", "last_year"),
        *filings.as_wide(filings_df).cells(
            ["AARSRAPPORT_xml", "AARSRAPPORT_html", "AARSRAPPORT_tiff"]
        ),
    )


def filing_document_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return each filing hit's links by document type and file format, in long format."""
    return filings.extract_document_links(
        decode_readable_hits(_raw(spark, folder), filing_schema("dokumenter"))
    )


def annual_report_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct annual report URLs to process for each year, in order of first appearance."""
    return filing_index.list_annual_reports(
        _raw(spark, folder), new_folder(spark, "work-list")
    )


def filing_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Return the delay between the end of the accounting period and publication, by year."""
    return compliance.filing_delays(_raw(spark, folder))


def missing_annual_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Find limited companies that did not file a required annual report for a year from 2015 to 2024."""
    company_hits_df = read_table(spark, folder, "company_hits")
    return compliance.missing_annual_reports(
        company_hits_df, _raw(spark, folder), STUDY_YEARS
    )
