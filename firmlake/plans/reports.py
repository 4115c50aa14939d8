"""Archive annual reports, save their XBRL facts and quarantine invalid files."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.operators import xbrl
from firmlake.operators.relational import collect_distinct_years
from firmlake.sources.reports import ReportArchive, ReportSource
from firmlake.storage.commits import Keyed, TableSet
from firmlake.storage.parquet import save_table
from firmlake.storage.scratch import stage, temporary_stages

log = logging.getLogger(__name__)

FETCHED, MISSING = "fetched", "missing"


@dataclass(frozen=True)
class _YearPartitionedArchive(ReportArchive):
    """Fetched ``files`` partitioned by report year. ``outcomes`` records each URL's partition or failure status."""

    outcomes: DataFrame

    def answers(self, urls_df: DataFrame, exact: bool = True) -> DataFrame:
        outcomes_df = stage(
            self.outcomes.join(urls_df.select("url"), "url", "left_semi")
        )
        files_df = self.files.filter(
            F.col("report_year").isin(
                collect_distinct_years(outcomes_df, "report_year")
            )
        )
        failures_df = outcomes_df.filter(
            ~F.col("outcome").isin(FETCHED, MISSING)
        ).select("url", "http_status")
        return (
            ReportArchive(files_df)
            .answers(urls_df, exact)
            .unionByName(failures_df, allowMissingColumns=True)
        )


class FetchedReports:
    """Store of fetched reports, holding the raw bytes and the latest request outcome for each URL."""

    def __init__(self, spark: SparkSession, output: str):
        self._tables = TableSet(
            spark, f"{output}/annual_reports", {"outcomes": Keyed(("url",))}
        )

    @property
    def exists(self) -> bool:
        """Whether the store has at least one commit."""
        return self._tables.commits > 0

    def fetch(self, links_df: DataFrame, source: ReportSource) -> None:
        """Fetch every ``url`` that hasn't been saved yet, retrying previous failures.

        Reports are partitioned by the earliest ``report_year`` that links to them. HTTP responses are committed in
        batches, so an interruption loses at most one batch of requests.
        """
        tables = self._tables
        pending_df = links_df.groupBy("url").agg(
            F.coalesce(F.min("report_year"), F.lit(0)).alias("report_year")
        )
        if tables.commits:
            pending_df = pending_df.join(
                self.outcomes().filter(F.col("outcome") == FETCHED), "url", "left_anti"
            )
        with temporary_stages(tables.spark):
            pending_df = stage(pending_df)
            num_batches = source.portions(pending_df.count())
            # Salt with the commit count, or URLs left by an interrupted run would all hash to the last batches.
            batch_col = F.pmod(F.xxhash64("url", F.lit(tables.commits)), num_batches)
            for batch_id in range(num_batches):
                self._fetch_portion(pending_df.filter(batch_col == batch_id), source)

        failure_counts = dict(self.failures().groupBy("outcome").count().collect())
        if failure_counts:
            log.warning("Some reports could not be fetched: %s", failure_counts)

    def _fetch_portion(self, urls_df: DataFrame, source: ReportSource) -> None:
        outcome = (
            F.when(F.col("http_status").isNull(), "no_answer")
            .when(~F.col("http_status").between(200, 299), "http_error")
            .when(F.coalesce(F.length("content"), F.lit(0)) == 0, "empty")
            .otherwise(FETCHED)
        )
        with temporary_stages(self._tables.spark), self._tables.commit():
            responses_df = (
                source.with_answers(urls_df)
                .withColumn("outcome", outcome)
                .withColumn(
                    "content", F.when(F.col("outcome") == FETCHED, F.col("content"))
                )
                .withColumns(
                    {
                        "byte_count": F.length("content").cast("bigint"),
                        "sha256": F.sha2("content", 256),
                    }
                )
            )
            saved_df = self._tables.write(
                "answers", responses_df, partition_by="report_year"
            )
            metadata_df = saved_df.select(
                "url", "outcome", "http_status", "byte_count", "sha256"
            )
            self._tables.write(
                "outcomes",
                urls_df.join(metadata_df, "url", "left").fillna(MISSING, ["outcome"]),
            )

    def outcomes(self) -> DataFrame:
        """Return each URL's outcome: 'fetched' (with size and checksum), 'missing', 'no_answer', 'http_error' or 'empty'."""
        return self._tables.read("outcomes")

    def failures(self) -> DataFrame:
        """Return the failed URLs, which the next run would retry."""
        return self.outcomes().filter(F.col("outcome") != FETCHED)

    def archive(self) -> ReportArchive:
        """Return the fetched reports as a source for the statement jobs, with partition pruning by year."""
        return _YearPartitionedArchive(
            self._tables.read("answers").filter(F.col("outcome") == FETCHED),
            self.outcomes(),
        )


def save_facts(files_df: DataFrame, output: str) -> DataFrame:
    """Save the facts from all valid reports as the table ``xbrl_facts``."""
    return save_table(xbrl.extract_long_facts(files_df), output, "xbrl_facts")


def quarantine_reports(files_df: DataFrame, output: str) -> DataFrame:
    """Save invalid files, with their raw bytes and rejection reason, as the table ``xbrl_quarantine``."""
    return save_table(xbrl.get_rejected_reports(files_df), output, "xbrl_quarantine")
