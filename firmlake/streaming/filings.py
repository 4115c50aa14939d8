"""Streaming sinks for raw filing hits and fetched reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.concurrency import map_concurrently
from firmlake.functions.values import instant, utc_date
from firmlake.operators import statements, xbrl
from firmlake.operators.filings import deduplicate_report_links, extract_annual_reports
from firmlake.operators.hits import filing_schema, decode_readable_hits
from firmlake.operators.relational import union_all
from firmlake.plans.incremental import (
    lookup_rows_by_key,
    get_existing_rows,
    get_new_rows,
    union_with_existing_rows,
)
from firmlake.storage.commits import Indexed, Keyed
from firmlake.storage.scratch import stage
from firmlake.streaming.sink import StreamingTableSink

_WEEKLY_FILING_KEY = ("week_start", "_id")
_IS_LATE = "unix_micros(fetched_at) - unix_micros(published_at) > 24 * 3600 * 1000000L"
_COUNT_COLUMNS = ("deliveries", "filings", "amendments", "late_deliveries")


class WeeklyFilingCounts(StreamingTableSink):
    """Counts of deliveries, distinct filings and distinct amendments per publication week (starting Monday, UTC)."""

    NAME = "weekly_filing_counts"
    DECLARED = {"filings": Keyed(_WEEKLY_FILING_KEY), "weeks": Keyed(("week_start",))}

    def write(self, batch_df: DataFrame) -> None:
        """Add the batch's deliveries and any previously uncounted filings and amendments to the weekly totals."""
        batch_filings = stage(self._by_filing(batch_df))
        existing = get_existing_rows(
            self.tables,
            "filings",
            batch_filings.select(*_WEEKLY_FILING_KEY, "amended"),
            _WEEKLY_FILING_KEY,
        )
        joined = batch_filings.join(
            existing.withColumnRenamed("amended", "was_amended"),
            list(_WEEKLY_FILING_KEY),
            "left",
        )
        deltas = joined.selectExpr(
            "*",
            "bigint(was_amended IS NULL) AS filings",
            "bigint(amended AND was_amended IS NOT TRUE) AS amendments",
        )
        self.tables.write(
            "filings",
            deltas.filter("filings + amendments > 0").select(
                *_WEEKLY_FILING_KEY, "amended"
            ),
        )
        partial_counts = union_with_existing_rows(
            self.tables,
            "weeks",
            deltas.select("week_start", *_COUNT_COLUMNS),
            ["week_start"],
        )
        self.tables.write(
            "weeks",
            partial_counts.groupBy("week_start").agg(
                *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
            ),
        )

    @staticmethod
    def _by_filing(batch_df: DataFrame) -> DataFrame:
        published_on = utc_date("published_at")
        return (
            decode_readable_hits(
                batch_df, filing_schema("offentliggoerelsesTidspunkt", "omgoerelse")
            )
            .withColumn("published_at", instant("_source.offentliggoerelsesTidspunkt"))
            .filter("_id IS NOT NULL AND published_at IS NOT NULL")
            .groupBy(
                F.date_sub(published_on, F.weekday(published_on)).alias("week_start"),
                "_id",
            )
            .agg(
                F.expr("count(*) AS deliveries"),
                F.expr(f"count_if({_IS_LATE}) AS late_deliveries"),
                F.expr("bool_or(_source.omgoerelse IS TRUE) AS amended"),
            )
        )

    def weeks(self) -> DataFrame:
        """Return the counts per ``week_start``. A delivery is late if fetched over 24 hours after publication."""
        return self.tables.read("weeks")


def union_filings_and_reports(
    filing_hits: DataFrame, report_files: DataFrame
) -> DataFrame:
    """Union the two streams so that a single checkpoint tracks the offsets of both."""
    return union_all(
        [
            filing_hits.select("hit_no", "hit"),
            report_files.select("url", "http_status", "content"),
        ]
    )


class StreamingStatements(StreamingTableSink):
    """Statements built from ``union_filings_and_reports``. A report may arrive any time before or after its filing.

    A value can only be replaced by one that ranks earlier, so each batch only needs to merge its new join results into
    the stored cells, and the result is independent of arrival order.
    """

    NAME = "live_statements"
    DECLARED = {
        "links": Indexed(("url",)),
        "report_cells": Indexed(("url",)),
        "cells": Keyed(statements.KEY),
        "statements": Keyed(statements.KEY),
    }

    def write(self, batch_df: DataFrame) -> None:
        """Store the new links and report cells, join them incrementally, and upsert the affected statements."""
        tables = self.tables
        new_files = get_new_rows(
            tables, "report_cells", batch_df.filter("url IS NOT NULL"), ["url"]
        )
        new_rows = {
            "links": deduplicate_report_links(
                extract_annual_reports(
                    batch_df.filter("hit IS NOT NULL").select("hit_no", "hit")
                )
            ),
            "report_cells": statements.report_cells(xbrl.read_reports(new_files)),
        }
        new_links, new_cells = map_concurrently(
            tables.spark, new_rows, lambda table: tables.write(table, new_rows[table])
        ).values()

        candidates = self._matches(new_links, new_cells)
        if tables.commits:
            existing_links = lookup_rows_by_key(tables, "links", new_cells, ["url"])
            existing_cells = lookup_rows_by_key(
                tables, "report_cells", new_links, ["url"]
            )
            late_candidates = [
                self._matches(existing_links, new_cells),
                self._matches(new_links, existing_cells),
            ]
            candidates = stage(union_all([candidates, *late_candidates]))

        top_ranked_cells = (
            union_with_existing_rows(tables, "cells", candidates, statements.KEY)
            .groupBy(*statements.KEY, "tag")
            .agg(F.min(F.struct("rank", "fact_pos", "value")).alias("first"))
            .select(*statements.KEY, "tag", "first.*")
        )
        common_tag_columns = [
            F.expr(f"max(if(tag = '{tag}', value, NULL)) AS {tag}")
            for tag in statements.COMMON_TAGS
        ]
        updated_statements = (
            tables.write("cells", top_ranked_cells)
            .groupBy(*statements.KEY)
            .agg(*common_tag_columns, F.expr("int(count(*)) AS tag_count"))
        )
        tables.write("statements", updated_statements)

    @staticmethod
    def _matches(links: DataFrame, cells: DataFrame) -> DataFrame:
        return cells.join(
            links.withColumnRenamed("report_year", "Year"), ["url", "Year"]
        ).drop("url")

    def statements(self) -> DataFrame:
        """Return one row per statement, with the common tags pivoted to columns and the total tag count."""
        return self.tables.read("statements")

    def cells(self) -> DataFrame:
        """Return all statement values in long format."""
        return self.tables.read("cells").drop("rank", "fact_pos")
