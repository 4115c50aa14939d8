"""Incrementally maintain the current version of every company, as full documents or as a panel.

A merge upserts only the companies that changed. It commits atomically, and its result is the same however the updates
are ordered, batched or duplicated.

Documents are shuffled once, to find the latest per company. The number of ``buckets`` is fixed by the initial load,
and aligns with that shuffle if it is a divisor or a multiple of the session's shuffle partition count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.concurrency import map_concurrently, run_concurrently
from firmlake.operators.companies import (
    VERSION_COLUMNS,
    build_merge_target,
    get_rejected_updates,
    get_update_versions,
    get_updates_to_apply,
)
from firmlake.operators.counts import with_empty_tables
from firmlake.operators.panel import (
    PANEL_TABLES,
    union_company_numbers,
    get_cvr_column,
    build_panel_table,
)
from firmlake.plans.incremental import get_new_rows
from firmlake.storage.commits import (
    WRITTEN_IN,
    Indexed,
    Keyed,
    TableSet,
    get_aligned_bucket_count,
)
from firmlake.storage.scratch import stage, temporary_stages

_KEYED_BY_COMPANY = Keyed(("cvrNummer",))


class CurrentCompanies:
    """Maintains the latest full document for each company."""

    def __init__(self, spark: SparkSession, output: str, buckets: int | None = None):
        table_specs = {
            "companies": _KEYED_BY_COMPANY,
            "set_aside": Indexed(("update_no",)),
        }
        self._tables = TableSet(
            spark,
            f"{output}/current_companies",
            table_specs,
            buckets or get_aligned_bucket_count(spark),
        )

    def load(self, hits_df: DataFrame) -> None:
        """Run the initial load from the bulk download. This is a no-op after the first commit."""
        tables = self._tables
        if not tables.commits:
            with tables.commit():
                tables.write("companies", build_merge_target(hits_df), is_shuffled=True)

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert the updates that are newer than the stored version, and quarantine those that identify no company."""
        tables = self._tables

        def upsert_companies() -> None:
            upserts_df = get_updates_to_apply(
                updates_df,
                tables.read("companies", near=get_update_versions(updates_df)),
            )
            tables.write("companies", upserts_df, is_shuffled=True)

        def quarantine_rejected_updates() -> None:
            rejected_df = get_rejected_updates(updates_df)
            new_rejected_df = (
                get_new_rows(tables, "set_aside", rejected_df, ["update_no"])
                if tables.commits > 1
                else rejected_df
            )
            tables.write("set_aside", new_rejected_df)

        with tables.commit():
            run_concurrently(
                tables.spark, upsert_companies, quarantine_rejected_updates
            )

    def companies(self) -> DataFrame:
        """Return each company's hit with ``updated_at`` and the lineage columns ``source_no`` and ``action``."""
        return self._tables.read("companies")

    def set_aside(self) -> DataFrame:
        """Return the quarantined updates with their raw text and ``verdict``."""
        return self._tables.read("set_aside")


class CurrentPanel:
    """Maintains the 22 panel tables for the current hits. An update replaces all its company's rows in every table."""

    def __init__(self, spark: SparkSession, output: str, buckets: int | None = None):
        panel_specs = {
            table: Keyed((get_cvr_column(table),), named_by="versions")
            for table in PANEL_TABLES
        }
        table_specs = {"versions": _KEYED_BY_COMPANY, **panel_specs}
        self._tables = TableSet(
            spark,
            f"{output}/current_panel",
            table_specs,
            buckets or get_aligned_bucket_count(spark),
        )

    def load(self, hits_df: DataFrame) -> None:
        """Run the initial load from the bulk download. This is a no-op after the first commit."""
        if not self._tables.commits:
            self._replace(build_merge_target(hits_df))

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert the updates that are at least as recent as the stored version."""
        self._replace(
            get_updates_to_apply(
                updates_df,
                self._tables.read("versions", near=get_update_versions(updates_df)),
            )
        )

    def _replace(self, companies_df: DataFrame) -> None:
        tables = self._tables
        with temporary_stages(tables.spark), tables.commit():
            companies_df = stage(companies_df)

            def write_table(table: str) -> None:
                df = (
                    companies_df.select(*VERSION_COLUMNS)
                    if table == "versions"
                    else build_panel_table(companies_df, table)
                )
                tables.write(table, df, replaced=companies_df, is_shuffled=True)

            map_concurrently(tables.spark, [*PANEL_TABLES, "versions"], write_table)

    def table(self, name: str) -> DataFrame:
        """Read a panel table by name."""
        return self._tables.read(name)

    def last_change(self) -> DataFrame:
        """Per table, the rows before and after the last merge, and how many of them it deleted and inserted."""
        current_snapshot = self._tables
        previous_snapshot = current_snapshot.as_of(current_snapshot.commits - 1)
        changed_df = (
            current_snapshot.read("versions")
            .exceptAll(previous_snapshot.read("versions"))
            .selectExpr("cvrNummer", "true AS changed")
        )

        def read_row_keys(snapshot: TableSet, is_after: bool) -> DataFrame:
            keys_df = union_company_numbers(
                map_concurrently(snapshot.spark, PANEL_TABLES, snapshot.history),
                carry=[WRITTEN_IN],
            )
            return snapshot.drop_replaced("versions", keys_df).withColumn(
                "is_after", F.lit(is_after)
            )

        counts_df = (
            read_row_keys(previous_snapshot, False)
            .union(read_row_keys(current_snapshot, True))
            .groupBy("table_name", "cvrNummer")
            .agg(
                F.expr("count_if(NOT is_after) AS old_rows"),
                F.expr("count_if(is_after) AS new_rows"),
            )
            .join(changed_df, "cvrNummer", "left")
            .groupBy("table_name")
            .agg(
                F.expr("sum(old_rows) AS rows_before"),
                F.expr("sum(if(changed, old_rows, 0)) AS rows_deleted"),
                F.expr("sum(if(changed, new_rows, 0)) AS rows_inserted"),
                F.expr("sum(new_rows) AS rows_after"),
            )
        )
        return with_empty_tables(counts_df, PANEL_TABLES)
