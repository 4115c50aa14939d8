"""Streaming table sinks for raw company updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.concurrency import map_concurrently, run_concurrently
from firmlake.operators.companies import deduplicate_updates, get_update_versions
from firmlake.operators.hits import decode_hits
from firmlake.operators.ordered import with_previous_values
from firmlake.operators.panel import PANEL_TABLES, build_panel_table
from firmlake.operators.relational import latest_per_key
from firmlake.plans.incremental import get_new_rows, union_with_existing_rows
from firmlake.schemas import COMPANY_HIT
from firmlake.storage.commits import Indexed, Keyed
from firmlake.storage.scratch import stage
from firmlake.streaming.sink import StreamingTableSink

_BY_COMPANY = Keyed(("cvrNummer",))
_BY_NUMBER = Indexed(("update_no",))


class LatestRecords(StreamingTableSink):
    """Maintains the latest update per company. Late-arriving older versions are counted but never overwrite it."""

    NAME = "newest_records"
    DECLARED = {"companies": _BY_COMPANY, "hits": _BY_COMPANY, "seen": _BY_NUMBER}

    def write(self, batch_df: DataFrame) -> None:
        """Upsert companies from previously unseen updates, without reading any stored documents."""
        unseen_df = deduplicate_updates(
            get_new_rows(self.tables, "seen", batch_df, ["update_no"])
        )
        updates_df = stage(
            get_update_versions(unseen_df, "name", "status").selectExpr(
                "*", "1L AS update_count"
            )
        )
        candidates_df = union_with_existing_rows(
            self.tables, "companies", updates_df.drop("hit"), ["cvrNummer"]
        )
        latest_df = latest_per_key(
            candidates_df,
            ["cvrNummer"],
            ["updated_at", "update_no"],
            update_count=F.sum("update_count"),
        )
        latest_ids_df = self.tables.write("companies", latest_df).select("update_no")
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.tables.write(
                "hits",
                updates_df.join(latest_ids_df, "update_no").select(
                    "cvrNummer", "update_no", "hit"
                ),
            ),
            lambda: self.tables.write("seen", updates_df.select("update_no")),
        )

    def companies(self) -> DataFrame:
        """Return each company's latest update number, timestamp, name and status, along with its ``update_count``."""
        return self.tables.read("companies")

    def hits(self) -> DataFrame:
        """Return each company's latest update number and that update's raw JSON, ``hit``."""
        return self.tables.read("hits")


class AppendedPanel(StreamingTableSink):
    """Appends every parseable update to the 22 panel tables, deduplicating by ``update_no``."""

    NAME = "appended_panel"
    DECLARED = {"seen": _BY_NUMBER}

    def write(self, batch_df: DataFrame) -> None:
        """Decode the new updates once and append to all tables concurrently."""
        unseen_df = deduplicate_updates(
            get_new_rows(self.tables, "seen", batch_df, ["update_no"])
        )
        decoded_df = stage(
            decode_hits(unseen_df, COMPANY_HIT).withColumn(
                "hit", F.when(~F.col("readable"), F.col("hit"))
            )
        )
        valid_df = decoded_df.filter("readable")
        malformed_df = decoded_df.filter("NOT readable")
        auxiliary_dfs = {
            "seen": decoded_df.select("update_no"),
            "quarantine": malformed_df.select(*batch_df.columns),
        }

        def append_to_table(table: str) -> None:
            self.tables.write(
                table,
                (
                    auxiliary_dfs[table]
                    if table in auxiliary_dfs
                    else build_panel_table(valid_df, table, ["update_no"])
                ),
            )

        map_concurrently(
            batch_df.sparkSession, [*PANEL_TABLES, *auxiliary_dfs], append_to_table
        )

    def table(self, name: str) -> DataFrame:
        """Return the panel table ``name``, including ``update_no``."""
        return self.tables.read(name)

    def quarantine(self) -> DataFrame:
        """Return the malformed updates as they were received."""
        return self.tables.read("quarantine")


class StatusChanges(StreamingTableSink):
    """Tracks status changes between a company's versions, ordered by update time rather than arrival time."""

    NAME = "status_changes"
    DECLARED = {
        "versions": Keyed(("cvrNummer", "updated_at")),
        "changes": Keyed(("cvrNummer", "changed_at"), named_by="versions"),
    }

    def write(self, batch_df: DataFrame) -> None:
        """Recompute changes for the batch's companies, as a late-arriving version can add, alter or remove a change."""
        updates_df = stage(get_update_versions(batch_df, "status").drop("hit").dropna())
        candidates_df = union_with_existing_rows(
            self.tables, "versions", updates_df, ["cvrNummer"]
        )
        versions_df = self.tables.write(
            "versions",
            latest_per_key(candidates_df, ["cvrNummer", "updated_at"], ["update_no"]),
        )
        changes_df = (
            with_previous_values(
                versions_df, ["cvrNummer"], ["updated_at"], ["status"], "previous"
            )
            .filter("previous.status != status")
            .select("cvrNummer", "updated_at", "previous.status", "status")
            .toDF("cvrNummer", "changed_at", "old_status", "new_status")
        )
        self.tables.write("changes", changes_df, replaced=versions_df)

    def changes(self) -> DataFrame:
        """Return the status changes, with columns ``cvrNummer``, ``changed_at``, ``old_status`` and ``new_status``."""
        return self.tables.read("changes")
