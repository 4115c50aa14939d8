"""Relational helpers: latest row per key, unions, and distinct years."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.functions.nested import quoted


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``order_by`` (nulls rank lowest), plus any per-key ``aggregates``.

    Uses an aggregation instead of a window, so each task shuffles only its own latest row for a key.
    """
    value_cols = [
        quoted(name)
        for name in df.columns
        if name not in keys and name not in aggregates
    ]
    latest = F.expr(
        f"max_by(struct({', '.join(value_cols)}), struct({', '.join(map(quoted, order_by))})) AS _latest"
    )
    aggregated = df.groupBy(*keys).agg(
        latest, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return aggregated.select(*keys, "_latest.*", *aggregates)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("There is nothing to stack.")
    if len(dfs) == 1:
        return dfs[0]
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(
        union_all(dfs[mid:]), allowMissingColumns=True
    )


def union_inferred(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with separately inferred schemas, casting columns with conflicting types to string.

    By default, Spark would cast the strings to the other type and fail on the first invalid value.
    """
    dfs, types_by_column = list(dfs), defaultdict(set)
    for df in dfs:
        for name, dtype in df.dtypes:
            types_by_column[name.lower()].add(
                "number" if dtype in ("int", "bigint", "double") else dtype
            )

    def align_types(df: DataFrame) -> DataFrame:
        conflicts = [
            name for name in df.columns if len(types_by_column[name.lower()]) > 1
        ]
        return (
            df.withColumns(
                {name: F.col(quoted(name)).cast("string") for name in conflicts}
            )
            if conflicts
            else df
        )

    return union_all(map(align_types, dfs))


def prevent_inlining(column: Column) -> Column:
    """Prevent the optimizer from inlining an expensive column into filters. Use at most once per ``select``."""
    return F.explode(F.array(column))


def collect_distinct_years(df: DataFrame, year_col: Column | str) -> list[int]:
    """Collect the distinct non-null four-digit years in ascending order."""
    return sorted(
        row.year
        for row in df.select(year_col).toDF("year").dropna().distinct().collect()
    )
