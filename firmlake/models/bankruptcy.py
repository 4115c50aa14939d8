"""Predict the risk that a company goes bankrupt within two years of a financial statement."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.analytics.finance import join_companies, prior_year_value
from firmlake.functions import company
from firmlake.functions.spells import earliest_start, value_as_of
from firmlake.functions.values import clamp, safe_ratio, year_end
from firmlake.models.fit import FitResult, feature_vector, number_array
from firmlake.storage.scratch import checkpoint

TAGS = ("Assets", "Equity", "ProfitLoss", "Cash", "CurrentLiabilities")


def build_examples(financials: DataFrame, hits: DataFrame, test_year: int) -> DataFrame:
    """Build ``split``, ``label`` and ``inputs`` for each statement. Features are point-in-time to avoid leakage."""
    year = F.col("Year")
    bankruptcy_year = F.year("bankrupt_on")
    age = year - F.year("born")
    # Clip the asset ratios, because the reports contain arbitrarily large errors.
    features = [
        *(clamp(safe_ratio(tag, "Assets"), -1, 1) for tag in TAGS[1:]),
        clamp(F.log10("Assets") - 6, -6, 6),
        clamp(F.log(safe_ratio("Assets", "earlier_assets")), -1, 1),
        F.col("Equity") < 0,
        F.col("ProfitLoss") < 0,
        F.when(age >= 0, F.log1p(age)),
        F.log1p(company.employment_for_year("employment", year)["staff"]),
        value_as_of("statuses", year_end(year)) == company.ACTIVE,
        (bankruptcy_year <= year).eqNullSafe(True),
    ]
    joined = join_companies(
        financials.withColumn("earlier_assets", prior_year_value("Assets")),
        hits,
        born=earliest_start(company.lifetime_spells()),
        bankrupt_on=company.first_bankruptcy_date(),
        statuses=company.history("status"),
        employment=company.employment(),
    )
    return joined.select(
        "cvrNummer",
        "Year",
        F.when(year < test_year, "train")
        .when(year == test_year, "test")
        .otherwise("score")
        .alias("split"),
        F.when(
            year <= test_year,
            (bankruptcy_year - year).isin(1, 2).eqNullSafe(True).cast("int"),
        ).alias("label"),
        number_array(features).alias("inputs"),
    )


def predict(financials: DataFrame, hits: DataFrame, test_year: int) -> FitResult:
    """Train a logistic regression on the years before ``test_year`` and predict ``risk`` for every statement.

    Years after ``test_year`` are unlabelled because their two-year outcome window is still open.
    """
    examples = checkpoint(build_examples(financials, hits, test_year)).withColumn(
        "features", feature_vector("inputs")
    )
    counts = {
        (row.split, row.label): row["count"]
        for row in examples.groupBy("split", "label").count().collect()
    }
    num_negatives, num_positives = (counts.get(("train", label), 0) for label in (0, 1))
    if num_negatives and num_positives:
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(
            examples.filter("split = 'train'")
        )
        scored = model.transform(examples).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    else:
        # Fall back to a smoothed base rate when the training set has fewer than two classes.
        scored = examples.withColumn(
            "risk", F.lit((num_positives + 1) / (num_negatives + num_positives + 2))
        )

    auc = None
    if ("test", 0) in counts and ("test", 1) in counts:
        auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(
            scored.filter("split = 'test'")
        )
    return FitResult(
        "bankruptcy",
        scored.select("cvrNummer", "Year", "split", "label", "risk"),
        "area under ROC",
        auc,
    )
