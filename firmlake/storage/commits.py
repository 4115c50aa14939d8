"""Atomic, sequentially numbered commits across multiple Parquet tables.

A commit writes only new data, to ``{table}/commit_no=N``, and then creates the marker ``_commits/N``. Readers ignore
anything beyond the latest marker, so an interrupted commit leaves all tables unchanged and a retry rewrites commit N.
Concurrent writers are not supported.

Tables used for lookups are bucketed by key, by default with one bucket per core of the first writer.
The marker lists the commits that hold a part of each bucket, so a batch reads and compacts only the buckets it touches.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from copy import copy
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmlake.functions.nested import quoted
from firmlake.schemas import INT
from firmlake.storage import files
from firmlake.storage.parquet import write_parquet

COMMIT = "commit_no"
# The commit that first wrote a row. Compaction moves the row to a later commit's directory but preserves this column.
WRITTEN_IN = "written_in"
# Maximum parts per bucket. A commit that would exceed it compacts the bucket's smaller parts into its own part.
MAX_PARTS = 16

_BUCKET = "bucket"
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

Parts = Mapping[str, list[int]]


@dataclass(frozen=True)
class Indexed:
    """Declares an append-only table, bucketed for lookups by the first of ``columns``."""

    columns: tuple[str, ...]


@dataclass(frozen=True)
class Keyed(Indexed):
    """Declares an indexed table with upsert semantics: a commit replaces all earlier rows for the keys it updates.

    By default, these are the keys of the rows it writes. If a commit can delete all rows for a key, set ``named_by``
    to another table in the same commit that has a row for every replaced key.
    """

    named_by: str | None = None


def get_aligned_bucket_count(spark: SparkSession) -> int:
    """Return the smallest bucket count that divides the shuffle partition count without reducing parallelism."""
    num_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))
    min_buckets = min(spark.sparkContext.defaultParallelism, num_partitions)
    return next(
        buckets
        for buckets in range(min_buckets, num_partitions + 1)
        if num_partitions % buckets == 0
    )


class TableSet:
    """Tables in ``folder`` that are committed together. Those not in ``declared`` are append-only and read in full.

    A new set created with an explicit ``buckets`` count uses Spark's shuffle hash, so a key's data type must never
    change. Rows that were just shuffled by key can then be bucketed without a second shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        declared: Mapping[str, Indexed] | None = None,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self._declared = declared or {}
        self._buckets = buckets or spark.sparkContext.defaultParallelism
        self._like_shuffle = buckets is not None
        self._written: dict[str, dict] = {}
        markers = files.list_file_sizes(spark, f"{folder}/_commits")
        self._load(
            1 + max((int(name) for name in markers if name.isdecimal()), default=-1)
        )

    def _load(self, num_commits: int) -> None:
        marker = (
            json.loads(
                files.read_text_file(
                    self.spark, f"{self.folder}/_commits/{num_commits - 1}"
                )
            )
            if num_commits
            else {}
        )
        self.commits = num_commits
        if marker:
            self._buckets, self._like_shuffle = marker["buckets"], marker.get(
                "like_shuffle", False
            )
        self._saved: dict[str, dict] = marker.get("tables", {})

    @contextmanager
    def commit(self) -> Iterator[None]:
        """Atomically commit all writes made inside the block."""
        self._written = {}
        yield
        table_metadata = self._saved | self._written
        marker = json.dumps(
            {
                "buckets": self._buckets,
                "like_shuffle": self._like_shuffle,
                "tables": table_metadata,
            }
        )
        files.write_text_file_atomically(
            self.spark, f"{self.folder}/_commits/{self.commits}", marker
        )
        self._saved = table_metadata
        self.commits += 1

    def as_of(self, num_commits: int) -> TableSet:
        """Return a snapshot after ``num_commits`` commits. Pass ``self.commits + 1`` to include the open commit."""
        snapshot = copy(self)
        if num_commits > self.commits:
            snapshot.commits, snapshot._saved = num_commits, self._saved | self._written
        else:
            snapshot._load(num_commits)
        return snapshot

    def open_path(self, table: str) -> str:
        """Return the output path of ``table`` in the open commit."""
        return f"{self.folder}/{table}/{COMMIT}={self.commits}"

    def write(
        self,
        table: str,
        rows: DataFrame,
        replaced: DataFrame | None = None,
        partition_by: str | None = None,
        is_shuffled: bool = False,
    ) -> DataFrame:
        """Add ``rows`` to the open commit and return them as read back from storage.

        For a table declared with ``named_by``, pass the referenced table's new rows as ``replaced``. An undeclared
        table can be partitioned by the column ``partition_by``. Set ``is_shuffled`` if the rows still have the
        partitioning of a shuffle by their key.
        """
        path, parts = self.open_path(table), {}
        if table in self._declared:
            bucketed_df = self._dealt(
                table, rows.withColumn(WRITTEN_IN, F.lit(self.commits)), is_shuffled
            )
            written_df = write_parquet(bucketed_df, path, _BUCKET).drop(
                WRITTEN_IN, _BUCKET
            )
            parts = self._compact(table, written_df if replaced is None else replaced)
        else:
            written_df = write_parquet(rows, path, partition_by)
        self._written[table] = {"schema": written_df.schema.jsonValue(), "parts": parts}
        return written_df

    def read(self, table: str, near: DataFrame | None = None) -> DataFrame:
        """Read the table as of the latest commit.

        Pass rows with a declared table's first key column as ``near`` to prune the scan to their buckets and key range.
        """
        if table not in self._declared:
            df = self.spark.read.schema(self._schema(table).add(COMMIT, INT)).parquet(
                f"{self.folder}/{table}"
            )
            return df.filter(F.col(COMMIT) < self.commits).drop(COMMIT)
        parts = self._parts(table)
        key = self._declared[table].columns[0]
        if near is None:
            return self._current(table, parts).drop(WRITTEN_IN)
        buckets, min_key, max_key = near.agg(
            F.collect_set(self._bucket(key)), F.min(key), F.max(key)
        ).first()
        df = self._current(
            table,
            {bucket: parts[bucket] for bucket in map(str, buckets) if bucket in parts},
        )
        return df.filter(F.col(key).between(F.lit(min_key), F.lit(max_key))).drop(
            WRITTEN_IN
        )

    def history(self, table: str) -> DataFrame:
        """Return all rows in a declared table's current parts, including superseded rows, with ``WRITTEN_IN``."""
        return self._rows(table, self._parts(table))

    def drop_replaced(
        self, table: str, history: DataFrame, since: Mapping[str, int] | None = None
    ) -> DataFrame:
        """Drop rows of ``history`` that a later commit superseded, matching on the keys of ``table``.

        ``since`` maps each bucket the rows come from to a commit up to which none of them was superseded.
        """
        spec = self._declared[table]
        if not isinstance(spec, Keyed):
            return history
        key_table = spec.named_by or table
        parts = self._parts(key_table)
        since = dict.fromkeys(parts, 0) if since is None else since
        later_parts = {
            bucket: [
                commit for commit in parts.get(bucket, ()) if commit > since[bucket]
            ]
            for bucket in since
        }
        if not any(later_parts.values()):
            return history
        updated_keys_df = self._named_keys(
            spec, self._rows(key_table, later_parts), WRITTEN_IN
        )
        latest_commits_df = updated_keys_df.groupBy(*spec.columns).agg(
            F.max(WRITTEN_IN).alias("_newest")
        )
        # An anti join would also work, but Spark doesn't prune nested columns through one.
        joined_df = history.join(latest_commits_df, list(spec.columns), "left")
        return joined_df.filter(f"{WRITTEN_IN} >= nvl(_newest, 0)").selectExpr(
            *map(quoted, history.columns)
        )

    def _compact(self, table: str, replaced: DataFrame) -> Parts:
        """Merge small parts into the new part for buckets over ``MAX_PARTS``, and return all the table's parts."""
        path = self.open_path(table)
        parts = dict(self._parts(table))
        spec = self._declared[table]
        written_buckets = [
            name.partition("=")[2]
            for name in files.list_file_sizes(self.spark, path)
            if name.startswith(_BUCKET)
        ]
        buckets_to_compact = [
            bucket
            for bucket in written_buckets
            if len(parts.get(bucket, ())) >= MAX_PARTS
        ]
        parts_to_merge = {
            bucket: self._small_parts(table, bucket) for bucket in buckets_to_compact
        }
        if parts_to_merge:
            df = self._current(table, parts_to_merge)
            if isinstance(spec, Keyed):
                unchanged_df = df.join(
                    self._named_keys(spec, replaced), list(spec.columns), "left_anti"
                )
                df = unchanged_df.selectExpr(*map(quoted, df.columns))
            self._dealt(table, df).write.mode("append").parquet(
                path, partitionBy=_BUCKET
            )
        for bucket in written_buckets:
            retained_commits = [
                commit
                for commit in parts.get(bucket, ())
                if commit not in parts_to_merge.get(bucket, ())
            ]
            parts[bucket] = [*retained_commits, self.commits]
        return parts

    def _small_parts(self, table: str, bucket: str) -> list[int]:
        """Select parts to compact. Skip old ones larger than all later ones combined, to avoid rewriting bulk loads."""
        commits = self._parts(table)[bucket]
        sizes = [
            sum(
                files.list_file_sizes(
                    self.spark, self._path(table, commit, bucket)
                ).values()
            )
            for commit in commits
        ]
        num_skipped = 0
        while num_skipped < MAX_PARTS // 2 and sizes[num_skipped] > sum(
            sizes[num_skipped + 1 :]
        ):
            num_skipped += 1
        return commits[num_skipped:]

    def _current(self, table: str, parts: Parts) -> DataFrame:
        return self.drop_replaced(
            table,
            self._rows(table, parts),
            {bucket: min(parts[bucket]) for bucket in parts},
        )

    def _rows(self, table: str, parts: Parts) -> DataFrame:
        paths = [
            self._path(table, commit, bucket)
            for bucket in parts
            for commit in parts[bucket]
        ]
        return self.spark.read.schema(self._schema(table).add(WRITTEN_IN, INT)).parquet(
            *paths
        )

    def _dealt(
        self, table: str, rows: DataFrame, is_shuffled: bool = False
    ) -> DataFrame:
        key = self._declared[table].columns[0]
        num_partitions = int(self.spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))
        is_aligned = self._like_shuffle and 0 in (
            num_partitions % self._buckets,
            self._buckets % num_partitions,
        )
        bucketed_df = rows.withColumn(_BUCKET, self._bucket(key))
        partitioned_df = (
            bucketed_df
            if is_shuffled and is_aligned
            else bucketed_df.hint("rebalance", _BUCKET)
        )
        return partitioned_df.sortWithinPartitions(_BUCKET, key)

    def _bucket(self, key: str) -> Column:
        key_hash = (
            F.hash(key) if self._like_shuffle else F.xxhash64(F.col(key).cast("string"))
        )
        return F.pmod(key_hash, F.lit(self._buckets))

    def _named_keys(self, spec: Keyed, source_df: DataFrame, *carry: str) -> DataFrame:
        source_columns = (
            self._declared[spec.named_by].columns if spec.named_by else spec.columns
        )
        return source_df.select(*source_columns, *carry).toDF(*spec.columns, *carry)

    def _path(self, table: str, commit: int, bucket: str) -> str:
        return f"{self.folder}/{table}/{COMMIT}={commit}/{_BUCKET}={bucket}"

    def _parts(self, table: str) -> Parts:
        return self._saved.get(table, {}).get("parts", {})

    def _schema(self, table: str) -> StructType:
        if table not in self._saved:
            raise FileNotFoundError(
                f"No table {table} has been committed in {self.folder}."
            )
        return StructType.fromJson(self._saved[table]["schema"])
