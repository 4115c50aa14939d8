"""Running totals, row numbers and lagged values for groups too large for one task.

A plain window sends a whole group, such as a year, to one task. Here the rows are range-partitioned into slices of
about equal size. Windows run within each slice, and per-slice summaries carry state across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlake.storage.scratch import checkpoint

_SLICE = "_slice"
_CARRY = "_carry"


def _assign_slices(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Range-partition the rows and add a slice ID. The boundaries are sampled, so a checkpoint keeps them stable."""
    return checkpoint(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            _SLICE, F.spark_partition_id()
        )
    )


def _with_carry(
    df: DataFrame, summaries: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    # Only one group can span each boundary, so there is at most one carry value per slice to broadcast.
    carry_df = summaries.filter(F.col(_CARRY).isNotNull()).select(
        F.struct(*group_cols, _SLICE).alias("_at"), _CARRY
    )
    return df.join(
        F.broadcast(carry_df), F.struct(*group_cols, _SLICE) == F.col("_at"), "left"
    ).drop("_at")


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the cumulative sum of ``value_col`` within each group, including the current row.

    ``order_cols`` are sorted ascending and must uniquely identify the rows within a group.
    """
    sliced_df = _assign_slices(df, group_cols, order_cols)
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries = (
        sliced_df.groupBy(*group_cols, _SLICE)
        .agg(F.sum(value_col).alias("_total"))
        .withColumn(_CARRY, F.sum("_total").over(preceding_window))
    )
    running_window = (
        Window.partitionBy(*group_cols, _SLICE)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = F.sum(value_col).over(running_window) + F.coalesce(_CARRY, F.lit(0))
    return (
        _with_carry(sliced_df, summaries, group_cols)
        .withColumn(output_col, total)
        .drop(_SLICE, _CARRY)
    )


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``: a consecutive row number within each group, starting at 1."""
    return with_running_total(
        df.withColumn("_one", F.lit(1)), group_cols, order_cols, "_one", output_col
    ).drop("_one")


def with_previous_values(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: a struct of ``value_cols`` from the group's previous row, or null for its first row."""
    sliced_df = _assign_slices(df, group_cols, order_cols)
    values = F.struct(*value_cols)
    summaries = (
        sliced_df.groupBy(*group_cols, _SLICE)
        .agg(F.max_by(values, F.struct(*order_cols)).alias("_last"))
        .withColumn(
            _CARRY, F.lag("_last").over(Window.partitionBy(*group_cols).orderBy(_SLICE))
        )
    )
    lag_in_slice = F.lag(values).over(
        Window.partitionBy(*group_cols, _SLICE).orderBy(*order_cols)
    )
    return (
        _with_carry(sliced_df, summaries, group_cols)
        .withColumn(output_col, F.coalesce(lag_in_slice, _CARRY))
        .drop(_SLICE, _CARRY)
    )
