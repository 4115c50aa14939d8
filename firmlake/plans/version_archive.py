"""Bitemporal history tables that record when each row was known, so that analyses can avoid look-ahead bias.

The register makes retroactive corrections: a later version of a company may add, change or drop periods of any age. A
row is known from the update time of the version that adds it until that of the first version that omits it.

A company may have any number of versions, so they are never collected. Instead, each version emits a start event for
its rows at its own update time and an end event at the next version's. A row opens or closes at the timestamps that
have only one of the two events.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.concurrency import map_concurrently
from firmlake.operators.companies import ensure_decoded, get_company_versions
from firmlake.operators.flatten import serialize_cells, deserialize_cells
from firmlake.operators.joins import LookupTable
from firmlake.operators.ordered import with_previous_values, with_running_total
from firmlake.operators.panel import HISTORY_LISTS, build_panel_table
from firmlake.operators.relational import union_all
from firmlake.plans.naming import COMPANIES
from firmlake.storage.parquet import load_table, save_table
from firmlake.storage.scratch import stage, temporary_stages

_SOURCE_KEYS = ["is_update", "source_no"]
_VALIDITY_COLUMNS = ["known_from", "known_to"]


def _with_known_to(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Add ``known_to`` as the next ``known_from`` within each partition."""
    sortable_df = df.withColumn("backwards", -F.unix_micros("known_from"))
    with_next_df = with_previous_values(
        sortable_df, partition_cols, ["backwards"], ["known_from"], "following"
    )
    return with_next_df.selectExpr(*df.columns, "following.known_from AS known_to")


def _build_version_intervals(hits: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the ``_source`` of each deduplicated version, with the interval during which it is the latest."""
    bulk_df = ensure_decoded(hits).selectExpr(
        "false AS is_update", "hit_no AS source_no", "_source"
    )
    updates_df = stage(
        ensure_decoded(updates).selectExpr(
            "true AS is_update", "update_no AS source_no", "_source"
        )
    )
    key_dfs = [
        get_company_versions(df).selectExpr(
            "cvrNummer", "updated_at AS known_from", *_SOURCE_KEYS
        )
        for df in (bulk_df, updates_df)
    ]
    by_update_time = (
        union_all(key_dfs)
        .filter("known_from IS NOT NULL")
        .groupBy("cvrNummer", "known_from")
    )
    deduplicated_df = by_update_time.agg(F.max(F.struct(*_SOURCE_KEYS)).alias("source"))
    interval_lookup = LookupTable(
        stage(
            _with_known_to(deduplicated_df, ["cvrNummer"]).select(
                "source.*", *_VALIDITY_COLUMNS
            )
        ),
        _SOURCE_KEYS,
    )
    return stage(
        interval_lookup.onto(bulk_df.unionByName(updates_df)).drop(*_SOURCE_KEYS)
    )


def _build_row_intervals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name``, ``cells`` and the validity interval for each run of consecutive versions with a row."""
    serialized_df = union_all(
        table.select(
            F.lit(name).alias("table_name"),
            serialize_cells(table.drop(*_VALIDITY_COLUMNS).schema).alias("cells"),
            *_VALIDITY_COLUMNS,
        )
        for name, table in tables.items()
    )
    transitions_df = (
        serialized_df.selectExpr(
            "table_name",
            "cells",
            "stack(2, known_from, true, known_to, false) AS (known_from, is_there)",
        )
        .filter("known_from IS NOT NULL")
        .groupBy("table_name", "cells", "known_from")
        .agg(
            F.bool_or("is_there").alias("is_there"),
            F.expr("bool_or(NOT is_there) AS was_there"),
        )
        .filter("is_there != was_there")
    )
    return (
        _with_known_to(transitions_df, ["table_name", "cells"])
        .filter("is_there")
        .select("table_name", "cells", *_VALIDITY_COLUMNS)
    )


class VersionArchive:
    """The 21 tables ``{base}_archive_{table}``, each with the panel's columns, ``known_from`` and ``known_to``."""

    def __init__(self, spark: SparkSession, output: str, base: str = COMPANIES):
        self._spark = spark
        self._output = output
        self._base = f"{base}_archive"

    def build(self, hits: DataFrame, updates: DataFrame) -> None:
        """Build the archive from the bulk download ``hits`` and the raw ``updates``, overwriting any existing one.

        Versions are ordered by update time, never by arrival, and are skipped if they lack that time or a company
        number. On ties, an update takes precedence over the bulk download, and then the later delivery wins. Identical
        rows are deduplicated, and a row that reappears starts a new validity interval.
        """
        with temporary_stages(self._spark):
            versions_df = _build_version_intervals(hits, updates)
            tables = map_concurrently(
                self._spark,
                HISTORY_LISTS,
                lambda name: build_panel_table(
                    versions_df, name, carry=_VALIDITY_COLUMNS
                ),
            )
            intervals_df = stage(
                _build_row_intervals(tables), partition_by="table_name"
            )

            def save_archive_table(name: str) -> None:
                columns = deserialize_cells(
                    "cells", tables[name].drop(*_VALIDITY_COLUMNS).schema
                )
                archive_df = intervals_df.filter(
                    F.col("table_name") == name
                ).selectExpr(*columns, *_VALIDITY_COLUMNS)
                save_table(archive_df, self._output, f"{self._base}_{name}")

            map_concurrently(self._spark, HISTORY_LISTS, save_archive_table)

    def tables(self) -> dict[str, DataFrame]:
        """Load the saved tables, keyed by name. ``known_to`` is null for rows present in the latest version."""
        spark = self._spark
        return map_concurrently(
            spark,
            HISTORY_LISTS,
            lambda name: load_table(spark, self._output, f"{self._base}_{name}"),
        )

    def known_at(self, as_of: datetime) -> dict[str, DataFrame]:
        """Return the history tables as they were known at ``as_of``, which must be timezone-aware."""
        if as_of.tzinfo is None:
            raise ValueError(f"{as_of} has no time zone.")
        is_known = (F.col("known_from") <= as_of) & ~(
            F.col("known_to") <= as_of
        ).eqNullSafe(True)
        return {
            name: table.filter(is_known).drop(*_VALIDITY_COLUMNS)
            for name, table in self.tables().items()
        }

    def revisions(self) -> DataFrame:
        """Count the rows opened, closed and known afterwards, per company, table and version that changed the table."""
        unpivot_expr = "stack(2, known_from, 1, known_to, -1) AS (known_at, change)"
        event_dfs = (
            df.selectExpr(f"'{name}' AS table_name", "cvrNummer", unpivot_expr)
            for name, df in self.tables().items()
        )
        agg_exprs = (
            "count_if(change > 0) AS rows_opened",
            "count_if(change < 0) AS rows_closed",
            "sum(change) AS change",
        )
        by_version = (
            union_all(event_dfs)
            .filter("known_at IS NOT NULL")
            .groupBy("cvrNummer", "known_at", "table_name")
        )
        changes_df = by_version.agg(*map(F.expr, agg_exprs))
        return with_running_total(
            changes_df,
            ["cvrNummer", "table_name"],
            ["known_at"],
            "change",
            "rows_known",
        ).drop("change")
