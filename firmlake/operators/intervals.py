"""Compare and merge spells (date intervals) that have been exploded into rows of ``starts``, ``pos`` and ``ends``.

The keys must include the company. Each group is then bounded by the size of one document's array, and rows from
``get_current_companies`` are already partitioned for these windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_gaps(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``gap_days``: the number of uncovered days since the latest end date of all preceding spells.

    It is null for the first spell, 0 for an adjacent spell, and negative for an overlapping one.
    """
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("starts", "pos")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    follows_open_spell = F.bool_or(F.isnull("ends")).over(preceding_window)
    gap_days = F.datediff("starts", F.max("ends").over(preceding_window)) - 1
    return df.withColumn("gap_days", F.when(follows_open_spell, -1).otherwise(gap_days))


def merge_spells(df: DataFrame, keys: Sequence[str], **aggregates: Column) -> DataFrame:
    """Merge each run of overlapping or adjacent spells into one row with ``starts``, ``ends`` and ``aggregates``."""
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("starts", "pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        with_gaps(df, keys)
        .withColumn("stretch", F.count_if(F.col("gap_days") > 0).over(running_window))
        .groupBy(*keys, "stretch")
        .agg(
            F.min("starts").alias("starts"),
            F.when(F.bool_and(F.isnotnull("ends")), F.max("ends")).alias("ends"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
        .drop("stretch")
    )
