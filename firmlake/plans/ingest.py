"""Decode raw company updates, saving valid ones as typed hits and quarantining the rest with a rejection reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.concurrency import map_concurrently
from firmlake.functions import company
from firmlake.operators.companies import OK, inspect_updates, get_rejected_updates
from firmlake.operators.joins import deduplicate_by_key
from firmlake.plans.incremental import get_new_rows
from firmlake.schemas import COMPANY_HITS_TABLE
from firmlake.storage.commits import Indexed, TableSet

_METRIC_COLUMNS = ("history_items", "mistyped_lists")


def _summary_columns() -> list[Column | str]:
    return [
        company.field("cvrNummer").alias("cvrNummer"),
        company.updated_at().alias("updated_at"),
        company.latest_view_field("name").alias("latest_name"),
        *_METRIC_COLUMNS,
    ]


class IngestedUpdates:
    """Hits and quarantine tables that together hold each ``update_no`` exactly once, even if it is redelivered."""

    def __init__(self, spark: SparkSession, output: str):
        self._tables = TableSet(
            spark, f"{output}/ingested_updates", {"seen": Indexed(("update_no",))}
        )

    def ingest(self, updates_df: DataFrame) -> None:
        """Append the updates that haven't been ingested yet."""
        tables = self._tables
        new_df = get_new_rows(tables, "seen", updates_df, ["update_no"])
        hits_df = new_df.withColumnsRenamed(
            {"update_no": "hit_no", "received_at": "fetched_at"}
        )
        valid_df = inspect_updates(deduplicate_by_key(hits_df, ["hit_no"])).filter(
            F.col("verdict") == OK
        )
        rejected_df = get_rejected_updates(new_df).drop("verdict")
        outputs = {
            "hits": valid_df.select(*COMPANY_HITS_TABLE.names, *_METRIC_COLUMNS),
            "quarantine": inspect_updates(rejected_df).select(
                *updates_df.columns, "verdict", *_summary_columns()
            ),
        }
        with tables.commit():
            accepted_df, quarantined_df = map_concurrently(
                tables.spark, outputs, lambda name: tables.write(name, outputs[name])
            ).values()
            tables.write(
                "seen",
                quarantined_df.select("update_no").union(accepted_df.select("hit_no")),
            )

    def hits(self) -> DataFrame:
        """Return the valid updates in the bulk download schema, with ``update_no`` as their ``hit_no``."""
        return self._tables.read("hits").select(*COMPANY_HITS_TABLE.names)

    def quarantine(self) -> DataFrame:
        """Return the rejected updates with their raw payload and ``verdict``."""
        return self._tables.read("quarantine")

    def receipts(self) -> DataFrame:
        """Return one audit row per update, accepted or quarantined, with its verdict and summary columns."""
        accepted_df = self._tables.read("hits").select(
            F.col("hit_no").alias("update_no"),
            F.lit(OK).alias("verdict"),
            *_summary_columns(),
        )
        return accepted_df.unionByName(self.quarantine().select(*accepted_df.columns))
