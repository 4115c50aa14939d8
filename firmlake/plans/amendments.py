"""Incrementally maintain statements as filings arrive. An amended report fully replaces the earlier one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.values import instant
from firmlake.operators import statements, xbrl
from firmlake.operators.filings import PUBLISHED, extract_annual_reports
from firmlake.operators.relational import latest_per_key
from firmlake.plans.incremental import (
    lookup_rows_by_key,
    get_new_rows,
    union_with_existing_rows,
)
from firmlake.sources.reports import ReportSource
from firmlake.storage.commits import Indexed, Keyed, TableSet
from firmlake.storage.scratch import stage, temporary_stages

_LINK_KEYS = ("url", "Year")
_TABLES = {
    "links": Keyed(_LINK_KEYS),
    "reports": Keyed(("url",)),
    "statements_by_url": Indexed(("url",)),
    "supplies": Indexed(statements.KEY),
    "statements": Keyed(statements.KEY),
}
_RETRYABLE_REASONS = ("missing", "fetch_failed", "empty")


def _get_earliest_links(links_df: DataFrame) -> DataFrame:
    agg_exprs = [
        F.min("rank").alias("rank"),
        F.min_by("published_at", "rank").alias("published_at"),
    ]
    return links_df.groupBy(*_LINK_KEYS).agg(*agg_exprs)


class AmendedStatements:
    """Maintains one statement per identifier and year, taking all values from the latest published report.

    A report's publication time comes from the first hit that links to it, so a redelivered old filing never overwrites
    a newer report. The values of every report are stored, so the latest can be reselected without rereading reports.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._tables = TableSet(spark, f"{output}/amended_statements", _TABLES)

    def merge(self, filings_df: DataFrame, source: ReportSource) -> None:
        """Merge a batch of raw filing hits, retrying reports that couldn't be fetched in earlier runs."""
        tables = self._tables
        hits_df = extract_annual_reports(filings_df).withColumns(
            {"Year": F.col("report_year"), "published_at": instant(PUBLISHED)}
        )
        with temporary_stages(tables.spark), tables.commit():
            batch_links_df = stage(_get_earliest_links(hits_df))
            links_df = tables.write(
                "links",
                _get_earliest_links(
                    union_with_existing_rows(
                        tables, "links", batch_links_df, _LINK_KEYS
                    )
                ),
            )
            report_values_df = self._load_reports(batch_links_df, source)
            tables.write(
                "statements_by_url", report_values_df.select("url", *statements.KEY)
            )

            if tables.commits:
                pending_snapshot = tables.as_of(tables.commits + 1)
                urls_df = batch_links_df.select("url").union(
                    report_values_df.select("url")
                )
                affected_keys_df = stage(
                    lookup_rows_by_key(
                        pending_snapshot, "statements_by_url", urls_df, ["url"]
                    )
                )
                report_values_df = stage(
                    lookup_rows_by_key(
                        pending_snapshot, "supplies", affected_keys_df, statements.KEY
                    )
                )
                links_df = lookup_rows_by_key(
                    pending_snapshot, "links", report_values_df, _LINK_KEYS
                )
            candidates_df = report_values_df.join(links_df, list(_LINK_KEYS))
            latest_df = latest_per_key(
                candidates_df,
                statements.KEY,
                ["published_at", "rank"],
                report_count=F.count("*"),
            )
            tables.write("statements", latest_df)

    def _load_reports(self, links_df: DataFrame, source: ReportSource) -> DataFrame:
        """Parse the reports that haven't been loaded yet and return their statement values."""
        tables = self._tables
        pending_urls_df = get_new_rows(
            tables, "reports", links_df.select("url"), ["url"]
        )
        if tables.commits:
            pending_urls_df = pending_urls_df.union(
                tables.read("reports")
                .filter(F.col("reason").isin(*_RETRYABLE_REASONS))
                .select("url")
            )
        parsed_df = stage(
            xbrl.parse_reports(source.answers(pending_urls_df)).select(
                "url", "reason", "contexts"
            )
        )
        tables.write(
            "reports", xbrl.with_reject_reason(pending_urls_df.distinct(), parsed_df)
        )
        return tables.write(
            "supplies", statements.build_report_maps(xbrl.get_valid_reports(parsed_df))
        )

    def statements(self) -> DataFrame:
        """Return each statement with its ``url``, values by tag and number of candidate reports (``report_count``)."""
        return self._tables.read("statements")
