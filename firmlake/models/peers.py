"""Cluster financial statements into peer groups by size, solvency and profitability."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.functions.values import clamp, safe_ratio
from firmlake.operators.statements import KEY
from firmlake.storage.scratch import checkpoint

TAGS = ("Assets", "Equity", "ProfitLoss")


def assign_peer_groups(
    financials: DataFrame, num_groups: int = 8, seed: int = 1
) -> DataFrame:
    """Assign each statement a ``peer_group`` by running k-means on three standardised features."""
    features = {
        "log_assets": F.log("Assets"),
        "equity_ratio": clamp(safe_ratio("Equity", "Assets"), -1, 1),
        "return_on_assets": clamp(safe_ratio("ProfitLoss", "Assets"), -1, 1),
    }
    valid_statements = financials.filter(
        "Assets > 0 AND Equity IS NOT NULL AND ProfitLoss IS NOT NULL"
    )
    examples = checkpoint(
        valid_statements.withColumns(features).select(*KEY, *features)
    )
    count, *moments = examples.selectExpr(
        "count(*)", *(f"(avg({name}), stddev_pop({name}))" for name in features)
    ).first()
    if not count:
        return examples.withColumn("peer_group", F.lit(0))

    scaled = [
        (F.col(name) - mean) / (stddev or 1)
        for name, (mean, stddev) in zip(features, moments)
    ]
    featurized = examples.withColumn("features", array_to_vector(F.array(*scaled)))
    model = KMeans(k=num_groups, seed=seed, tol=0.01, predictionCol="peer_group").fit(
        featurized
    )
    return model.transform(featurized).drop("features")
