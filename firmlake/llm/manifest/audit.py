"""Reconcile a full copy of a dataset against its manifest.

An inclusion proof shows that a row belongs to the dataset, but can't detect missing rows or extra duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.functions.nested import quoted
from firmlake.llm.manifest.tree import LEAVES, leaf_hash, read_summary
from firmlake.storage.parquet import load_table

MISSING = "missing"
ADDED = "added"
CHANGED = "changed"


def diff_against_manifest(df: DataFrame, folder: str) -> DataFrame:
    """Return each ``key`` whose rows differ from the manifest in ``folder``. The result is empty for an intact copy.

    ``n_missing`` counts the key's leaves with no matching row and ``n_added`` its rows with no matching leaf, so
    duplicate counts must match too. ``difference`` is 'missing' or 'added' if only that count is positive, and
    'changed' otherwise.

    Null is treated as a regular key, and either side may be empty. Values are hashed in full, and columns that the
    manifest doesn't cover are not read. Only keys, hashes and partial counts are shuffled.
    """
    summary = read_summary(df.sparkSession, folder)
    expected = load_table(df.sparkSession, folder, LEAVES).selectExpr(
        "key", "hash", "-1 AS surplus"
    )
    actual = df.select(
        quoted(summary["key"]), leaf_hash(df, summary["fields"]), F.lit(1)
    )
    net_counts = (
        expected.union(actual)
        .groupBy("key", "hash")
        .agg(F.sum("surplus").alias("surplus"))
    )
    count_exprs = F.expr("sum(greatest(-surplus, 0)) AS n_missing"), F.expr(
        "sum(greatest(surplus, 0)) AS n_added"
    )
    difference = (
        F.when(F.col("n_added") == 0, MISSING)
        .when(F.col("n_missing") == 0, ADDED)
        .otherwise(CHANGED)
    )
    return (
        net_counts.filter("surplus != 0")
        .groupBy("key")
        .agg(*count_exprs)
        .withColumn("difference", difference)
    )
