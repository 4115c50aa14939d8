"""Row and value counts for profiling saved tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.functions.nested import quoted
from firmlake.operators.relational import union_all

# Maximum columns per aggregation, because query planning time is quadratic in the number of columns read.
COUNTS_AT_ONCE = 2_000


def count_by_table(
    rows: DataFrame, distinct_column: str, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count`` and the non-null distinct count of ``distinct_column`` per ``by`` and ``table_name``.

    The distinct count is returned in the column ``name``.
    """
    return rows.groupBy(*by, "table_name").agg(
        F.count("*").alias("row_count"), F.count_distinct(distinct_column).alias(name)
    )


def with_empty_tables(
    counts: DataFrame, tables: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add a row of zeros for each of ``tables`` that has no row in ``counts``."""
    metric_columns = [
        name for name in counts.columns if name not in (*by, "table_name")
    ]
    by_table = F.map_from_entries(
        F.collect_list(F.struct("table_name", F.struct(*metric_columns)))
    )
    return (
        counts.groupBy(*by)
        .agg(by_table.alias("by_table"))
        .withColumn("table_name", F.explode(F.lit(list(tables))))
        .selectExpr(
            *by,
            "table_name",
            *(
                f"nvl(by_table[table_name].{name}, 0) AS {name}"
                for name in metric_columns
            ),
        )
    )


def count_filled_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the non-null values in each column, omitting columns that have none.

    Returns ``table_name``, ``column_name``, ``row_count`` and ``filled_count``.
    """

    def count_non_nulls(name: str, columns: Sequence[str]) -> DataFrame:
        count_exprs = (
            f"string(X'{column.encode().hex()}'), count({quoted(column)})"
            for column in columns
        )
        by_column = F.expr(f"map({', '.join(count_exprs)}) AS by_column")
        return tables[name].agg(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count"), by_column
        )

    count_entries = F.explode("by_column").alias("column_name", "filled_count")
    batches = [
        (name, batch)
        for name, table in tables.items()
        for batch in batched(table.columns, COUNTS_AT_ONCE)
    ]
    column_counts = union_all(count_non_nulls(*batch) for batch in batches).select(
        "*", count_entries
    )
    return column_counts.filter("filled_count > 0").select(
        "table_name", "column_name", "row_count", "filled_count"
    )
