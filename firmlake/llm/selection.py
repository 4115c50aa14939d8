"""Find the k-th smallest key by distributed selection, without a global sort or shuffle.

Each partition computes the median of its remaining keys. The pivot is the median of those medians, weighted by key
count. At least a quarter of the remaining keys lie on either side of it, so each round discards a quarter or more
(Saukas and Song, "Efficient selection algorithms on distributed memory computers", 1998). Only the medians are
collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.storage.scratch import stage, temporary_stages

Key = tuple[int, ...]

# Tasks treat each chunk of this many keys as a partition to bound memory use. The guarantee holds for any partitioning.
PARTITION_KEYS = 1 << 21
# Restage the remaining keys once they shrink by this factor, so that total reads stay linear in the input size.
_SHRINK_FACTOR = 16
_BELOW, _AT, _ABOVE = -1, 0, 1


class PartitionMedian(NamedTuple):
    """The median ``key`` of ``size`` keys in one partition."""

    key: Key
    size: int


def key_to_struct(key: Key, columns: list[str]) -> Column:
    """Convert the key to a struct literal that is comparable with a struct of ``columns``."""
    return F.struct(
        *(
            F.lit(value).cast("bigint").alias(name)
            for name, value in zip(columns, key, strict=True)
        )
    )


def weighted_median(medians: list[PartitionMedian]) -> Key:
    """Return the smallest median at which the cumulative size reaches half of the total."""
    sorted_medians = sorted(medians)
    total = _size(medians)
    cumulative_sizes = accumulate(median.size for median in sorted_medians)
    return next(
        median.key
        for median, size in zip(sorted_medians, cumulative_sizes)
        if 2 * size >= total
    )


def _size(medians: list[PartitionMedian]) -> int:
    return sum(median.size for median in medians)


def _buffer_batches(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= chunk_size:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _medians_by_side(
    keys: DataFrame, side_expr: Column
) -> dict[int, list[PartitionMedian]]:
    """Return each partition's median on each side of a pivot.

    A single pass provides both the count on each side and the candidates for the next pivot.
    """
    sort_keys = [(name, "ascending") for name in keys.columns]
    chunk_size = PARTITION_KEYS

    def compute_medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partition in _buffer_batches(batches, chunk_size):
            for side in pc.unique(partition["_side"]):
                rows = partition.filter(pc.equal(partition["_side"], side))
                median_row = rows.take(
                    pc.sort_indices(rows, sort_keys).slice((len(rows) - 1) // 2, 1)
                )
                yield from median_row.append_column("_size", [[len(rows)]]).to_batches()

    with_side = keys.withColumn("_side", side_expr.cast("bigint"))
    schema = ", ".join(f"{name} bigint" for name in (*with_side.columns, "_size"))
    medians: dict[int, list[PartitionMedian]] = {_BELOW: [], _AT: [], _ABOVE: []}
    for *key, side, size in with_side.mapInArrow(compute_medians, schema).collect():
        medians[side].append(PartitionMedian(tuple(key), size))
    return medians


def iter_selection_rounds(keys: DataFrame, place: int) -> Iterator[tuple[int, Key]]:
    """Yield (remaining key count, pivot) for each round. The last pivot is the key at 1-based rank ``place``."""
    key = F.struct(*keys.columns)
    medians = _medians_by_side(keys, F.lit(_AT))[_AT]
    n_staged = _size(medians)
    if not 1 <= place <= n_staged:
        raise ValueError(f"There is no place {place} among {n_staged} keys.")
    while True:
        pivot = weighted_median(medians)
        yield _size(medians), pivot
        pivot_struct = key_to_struct(pivot, keys.columns)
        sides = _medians_by_side(
            keys,
            F.when(key < pivot_struct, _BELOW)
            .when(key > pivot_struct, _ABOVE)
            .otherwise(_AT),
        )
        n_at_or_below = _size(sides[_BELOW]) + _size(sides[_AT])
        if place <= _size(sides[_BELOW]):
            keys = keys.filter(key < pivot_struct)
            medians = sides[_BELOW]
        elif place > n_at_or_below:
            keys = keys.filter(key > pivot_struct)
            medians = sides[_ABOVE]
            place = place - n_at_or_below
        else:
            return
        if _size(medians) * _SHRINK_FACTOR <= n_staged:
            keys = stage(keys.hint("rebalance"))
            n_staged = _size(medians)


def select_kth_key(keys: DataFrame, place: int) -> Key:
    """Return the row at 1-based rank ``place`` in ``keys`` ordered by all columns, which must be non-null bigints.

    Duplicate keys are ranked separately. ``keys`` is scanned multiple times, so it should be staged.
    """
    with temporary_stages(keys.sparkSession):
        *_, (_, pivot) = iter_selection_rounds(keys, place)
    return pivot
