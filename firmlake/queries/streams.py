"""Queries that run the streaming jobs until all available data in a landing folder is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmlake.concurrency import map_concurrently
from firmlake.operators.counts import count_by_table, with_empty_tables
from firmlake.operators.panel import PANEL_TABLES, union_company_numbers
from firmlake.sources.landing import stream_table
from firmlake.storage.scratch import new_folder
from firmlake.streaming.companies import AppendedPanel, LatestRecords, StatusChanges
from firmlake.streaming.filings import (
    StreamingStatements,
    WeeklyFilingCounts,
    union_filings_and_reports,
)


def _stream_company_updates(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, folder, "company_updates")


def stream_company_current(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest update and the update count for each company."""
    latest_records = LatestRecords(spark, new_folder(spark, "stream")).catch_up(
        _stream_company_updates(spark, folder)
    )
    return latest_records.companies().select(
        "cvrNummer", "update_no", "updated_at", "name", "status", "update_count"
    )


def stream_panel_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append each parseable update to the 22 panel tables exactly once and return row and update counts per table."""
    panel = AppendedPanel(spark, new_folder(spark, "stream")).catch_up(
        _stream_company_updates(spark, folder)
    )
    panel_rows_df = union_company_numbers(
        map_concurrently(spark, PANEL_TABLES, panel.table), carry=["update_no"]
    )
    return with_empty_tables(
        count_by_table(panel_rows_df, "update_no", "update_count"), PANEL_TABLES
    )


def stream_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return company status changes, such as bankruptcies, from the update stream."""
    return (
        StatusChanges(spark, new_folder(spark, "stream"))
        .catch_up(_stream_company_updates(spark, folder))
        .changes()
    )


def stream_filing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count published filings per week, including late arrivals and ignoring duplicate deliveries."""
    weekly_counts = WeeklyFilingCounts(spark, new_folder(spark, "stream"))
    return weekly_counts.catch_up(stream_table(spark, folder, "filing_hits")).weeks()


def stream_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Build statements by matching the filing stream with the stream of fetched reports."""
    events_df = union_filings_and_reports(
        stream_table(spark, folder, "filing_hits"),
        stream_table(spark, folder, "report_files"),
    )
    streaming_statements = StreamingStatements(
        spark, new_folder(spark, "stream")
    ).catch_up(events_df)
    return streaming_statements.statements().select(
        "identifier", "Year", "Revenue", "ProfitLoss", "Assets", "Equity", "tag_count"
    )
