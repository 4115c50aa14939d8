"""Joins that tolerate heavy skew, such as one key with a third of all rows, without dropping or duplicating matches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from firmlake.functions.nested import quoted
from firmlake.operators.flatten import leaves
from firmlake.storage.scratch import checkpoint

BROADCAST_BYTES = 64 << 20
PART_ROWS = 50_000
TILE_ROWS = 2_000

_BYTES_PER_FIELD = 16
_FILTER_WORDS, _KEYS_PER_WORD = 1 << 21, 4
# Maximum number of hot keys to salt. Less frequent keys have too small a share of the rows to cause skew.
_HOT_KEYS = 10_000


def _estimate_size_bytes(frame: DataFrame) -> int:
    """Estimate the in-memory size of a DataFrame in bytes by scanning its rows. All leaf types must be atomic."""
    size_exprs = []
    for path, dtype in leaves(frame.schema):
        if not isinstance(dtype, AtomicType):
            raise TypeError(f"The size of {'.'.join(path)} can't be measured.")
        size_exprs.append(str(_BYTES_PER_FIELD))
        if isinstance(dtype, (StringType, BinaryType)):
            size_exprs.append(f"nvl(octet_length({'.'.join(map(quoted, path))}), 0)")
    return frame.selectExpr(f"nvl(sum({' + '.join(size_exprs)}), 0)").first()[0]


class LookupTable:
    """A lookup table with one or a few rows per key, for joining to data that may be skewed.

    The table is sized eagerly and read again for each join, so it should be checkpointed or staged. A small table is
    broadcast. Otherwise the other side's hot keys are salted, and their lookup rows are replicated for every salt.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.table = table
        self._keys = list(keys)
        size_bytes = _estimate_size_bytes(table)
        self.is_empty = size_bytes == 0
        self.is_small = size_bytes <= BROADCAST_BYTES

    def onto(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Return ``rows.join(table, keys, how)`` for an inner, left, semi or anti join. Salting scans the keys twice."""
        if self.is_small:
            return rows.join(F.broadcast(self.table), self._keys, how)

        join_key = F.struct(*self._keys)
        salt_counts = rows.groupBy(join_key.alias("_hot")).agg(
            F.ceil(F.count("*") / PART_ROWS).alias("_salts")
        )
        hot_keys = F.broadcast(
            checkpoint(
                salt_counts.filter("_salts > 1")
                .orderBy(F.desc("_salts"))
                .limit(_HOT_KEYS)
            )
        )

        def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
            joined_df = df.join(hot_keys, join_key == F.col("_hot"), "left")
            return joined_df.selectExpr("*", f"{salt_expr} AS _salt").drop(
                "_hot", "_salts"
            )

        # Salting by partition ID spreads even identical rows and, unlike a random salt, is stable across task retries.
        salted_rows = add_salt(rows, "pmod(spark_partition_id(), nvl(_salts, 1))")
        salted_lookup = add_salt(self.table, "explode(sequence(0, nvl(_salts, 1) - 1))")
        return salted_rows.join(
            salted_lookup.hint("merge"), [*self._keys, "_salt"], how
        ).drop("_salt")


class KeyBloomFilter:
    """A Bloom filter that splits rows by whether their key may occur in ``wanted``, without shuffling them.

    The filter is stored as a table: each key sets four bits in one of at most two million ``words``, which bounds the
    broadcast size. The false positive rate is under 1% at four keys per word and rises beyond that.
    """

    def __init__(
        self, wanted: DataFrame, keys: Sequence[str], words: int | None = None
    ):
        key_hash = f"xxhash64({', '.join(map(quoted, keys))})"
        word_index = (
            f"pmod({key_hash} >> 24, {min(words or _FILTER_WORDS, _FILTER_WORDS)})"
        )
        bitmask = " | ".join(
            f"(1L << int(({key_hash} >> {shift}) & 63))" for shift in (0, 6, 12, 18)
        )
        bitset_df = wanted.groupBy(F.expr(f"{word_index} AS _word")).agg(
            F.expr(f"bit_or({bitmask}) AS _bits")
        )
        self._words = F.broadcast(checkpoint(bitset_df))
        self._has_bits = F.expr(f"_word = {word_index} AND (({bitmask}) & ~_bits) = 0")

    def likely(self, frame: DataFrame) -> DataFrame:
        """Return every row whose key occurs in ``wanted``, plus any false positives."""
        return frame.join(self._words, self._has_bits, "left_semi")

    def others(self, frame: DataFrame) -> DataFrame:
        """Return the rows that ``likely`` excludes, whose keys are definitely not in ``wanted``."""
        return frame.join(self._words, self._has_bits, "left_anti")


def having_keys(frame: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join ``frame`` to ``wanted``. If the keys are too large to broadcast, apply a Bloom filter before shuffling."""
    lookup = LookupTable(checkpoint(wanted.select(*keys).distinct()), keys)
    return lookup.onto(
        frame if lookup.is_small else KeyBloomFilter(lookup.table, keys).likely(frame),
        "left_semi",
    )


def probably_having_keys(
    frame: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows of ``frame`` whose key occurs in ``wanted``, with a false positive rate under 1%.

    Reads ``wanted`` twice to size the filter by key count. Rows are shuffled only if that exceeds the maximum capacity.
    """
    num_words = wanted.count() // _KEYS_PER_WORD + 1
    return (
        KeyBloomFilter(wanted, keys, num_words).likely(frame)
        if num_words <= _FILTER_WORDS
        else having_keys(frame, wanted, keys)
    )


def split_unique_and_duplicates(
    frame: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split into rows with unique keys and possible duplicates. Only keys are shuffled, but each part scans ``frame``."""
    duplicate_filter = KeyBloomFilter(
        frame.groupBy(*keys).agg(F.count("*").alias("_rows")).filter("_rows > 1"), keys
    )
    return duplicate_filter.others(frame), duplicate_filter.likely(frame)


def deduplicate_by_key(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, shuffling only possible duplicates. Intended for large rows that are rarely duplicated."""
    unique_df, possible_duplicates_df = split_unique_and_duplicates(frame, keys)
    return unique_df.unionByName(possible_duplicates_df.dropDuplicates(list(keys)))


def _join_tiles(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    # A tile's input is small relative to its output, so adaptive execution must not coalesce the partitions by size.
    spark = left.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    tile_keys = [*keys, "_row", "_column"]
    return left.repartition(num_partitions, *tile_keys).join(
        right.repartition(num_partitions, *tile_keys).hint("merge"), tile_keys
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner-join on keys that may be skewed on both sides. Each side is read twice, so materialize both first.

    The matches for a hot key are split into tiles of about ``tile_rows`` by ``tile_rows``, which are distributed
    across the cluster.
    """
    keys = list(keys)
    tagged_keys = left.selectExpr(*keys, "1 AS _left", "0 AS _right").union(
        right.selectExpr(*keys, "0", "1")
    )
    grid_dims = [
        F.ceil(F.sum("_left") / tile_rows).alias("_rows"),
        F.ceil(F.sum("_right") / tile_rows).alias("_columns"),
    ]
    grid_lookup = LookupTable(
        checkpoint(
            tagged_keys.groupBy(*keys).agg(*grid_dims).filter("_rows * _columns > 1")
        ),
        keys,
    )
    if grid_lookup.is_empty:
        return left.join(right, keys)

    def assign_tiles(df: DataFrame, hash_axis: str, replication_axis: str) -> DataFrame:
        return (
            grid_lookup.onto(df, "left")
            .fillna(1, ["_rows", "_columns"])
            .withColumn(
                hash_axis, F.pmod(F.xxhash64(*df.columns), F.col(f"{hash_axis}s"))
            )
            .withColumn(
                replication_axis,
                F.explode(F.sequence(F.lit(0), F.col(f"{replication_axis}s") - 1)),
            )
            .drop("_rows", "_columns")
        )

    return _join_tiles(
        assign_tiles(left, "_row", "_column"),
        assign_tiles(right, "_column", "_row"),
        keys,
    ).drop("_row", "_column")


def tiled_self_join(
    rows: DataFrame, keys: Sequence[str], member_col: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return each unordered pair of a key's distinct ``member_col`` values once, as ``lower`` and ``higher``.

    The join is tiled as in ``tiled_join``, but only tiles on or above the diagonal are generated.
    """
    block_counts = (
        rows.groupBy(*keys)
        .agg(F.ceil(F.count("*") / tile_rows).alias("_blocks"))
        .filter("_blocks > 1")
    )
    sized_df = (
        LookupTable(checkpoint(block_counts), keys)
        .onto(rows, "left")
        .fillna(1, ["_blocks"])
    )
    blocked_df = sized_df.withColumn(
        "_block", F.pmod(F.xxhash64(member_col), F.col("_blocks"))
    )
    later_blocks = "explode(sequence(_block, _blocks - 1))"
    earlier_blocks = "explode(sequence(0, _block))"
    left = blocked_df.selectExpr(
        *keys, f"{member_col} AS _left", "_block AS _row", f"{later_blocks} AS _column"
    )
    right = blocked_df.selectExpr(
        *keys,
        f"{member_col} AS _right",
        f"{earlier_blocks} AS _row",
        "_block AS _column",
    )
    pairs = _join_tiles(left, right, keys).filter("_row < _column OR _left < _right")
    return pairs.selectExpr(
        *keys, "least(_left, _right) AS lower", "greatest(_left, _right) AS higher"
    )
