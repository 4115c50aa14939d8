"""Impute revenue for the many financial statements that omit it."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.functions.values import clamp, safe_ratio
from firmlake.models.fit import FitResult, feature_vector, number_array
from firmlake.operators.statements import KEY
from firmlake.storage.scratch import checkpoint

_SCALED_TAGS = ("Assets", "EmployeeExpense", "CurrentAssets", "CurrentLiabilities")
TAGS = ("Revenue", "GrossProfitLoss", "ProfitLoss", *_SCALED_TAGS)

# Bound on log values so that exp() neither overflows a double nor underflows to zero.
_LOG_LIMIT = 700


def impute_revenue(financials: DataFrame, test_from: int) -> FitResult:
    """Predict revenue where gross profit and assets are positive, training on the years before ``test_from``.

    The model is log-linear, with every amount normalised by gross profit. This makes it robust to statements that use
    the wrong unit throughout.
    """
    log_gross = F.log("GrossProfitLoss")
    features = [
        *(clamp(F.log(tag) - log_gross, -4, 4) for tag in _SCALED_TAGS),
        clamp(safe_ratio("ProfitLoss", "GrossProfitLoss"), -2, 2),
    ]
    revenue = F.when(F.col("Revenue") > 0, F.col("Revenue"))
    examples = checkpoint(
        financials.filter("GrossProfitLoss > 0 AND Assets > 0").select(
            *KEY,
            F.when(revenue.isNull(), "fill")
            .when(F.col("Year") >= test_from, "test")
            .otherwise("train")
            .alias("split"),
            revenue.alias("revenue"),
            log_gross.alias("log_gross"),
            clamp(F.log(revenue) - log_gross, -2, 6).alias("label"),
            number_array(features).alias("inputs"),
        )
    ).withColumn("features", feature_vector("inputs"))

    train = examples.filter("split = 'train'")
    if train.isEmpty():
        scored = examples.withColumn("prediction", F.lit(None).cast("double"))
    else:
        scored = (
            LinearRegression(solver="normal", regParam=0.001)
            .fit(train)
            .transform(examples)
        )
    predicted = F.exp(
        clamp(F.col("log_gross") + F.col("prediction"), -_LOG_LIMIT, _LOG_LIMIT)
    )
    result = scored.select(
        *KEY, "split", "revenue", predicted.alias("predicted_revenue")
    )

    median_error = result.filter("split = 'test'").selectExpr(
        "percentile_approx(abs(ln(predicted_revenue / revenue)), 0.5)"
    )
    return FitResult(
        "revenue", result, "median absolute log error", median_error.first()[0]
    )
