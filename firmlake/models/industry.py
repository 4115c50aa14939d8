"""Predict a company's industry division from the text of its stated purpose."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.functions import company
from firmlake.functions.nested import last_item
from firmlake.models.fit import FitResult
from firmlake.operators.companies import get_current_companies
from firmlake.storage.scratch import checkpoint

UNSPECIFIED_INDUSTRY = "980000"

# The model has one weight per hash bucket and division (the first two digits of an industry code).
_WORD_BUCKETS = 1 << 15


def predict(hits: DataFrame) -> FitResult:
    """Train naive Bayes on 80% of the companies with a known division, and classify every company with a purpose."""
    industry_code = company.latest_view_field("industry_code")
    companies = get_current_companies(
        hits,
        purpose=last_item(
            F.array_compact(company.attribute_values(company.PURPOSE)["vaerdi"])
        ),
        division=F.when(
            industry_code != UNSPECIFIED_INDUSTRY, industry_code.substr(1, 2)
        ),
    )
    split_expr = "CASE WHEN division IS NULL THEN 'fill' WHEN cvrNummer % 5 = 0 THEN 'test' ELSE 'train' END AS split"
    tokenizer = RegexTokenizer(
        inputCol="purpose",
        outputCol="words",
        pattern=r"[\p{L}\p{M}\p{Nd}]+",
        gaps=False,
    )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=_WORD_BUCKETS, binary=True
    )
    featurized = hashing_tf.transform(
        tokenizer.transform(companies.filter("purpose IS NOT NULL"))
    )
    examples = checkpoint(
        featurized.selectExpr("cvrNummer", split_expr, "division", "features")
    )

    train = examples.filter("split = 'train'")
    known_divisions = sorted(
        row.division for row in train.select("division").distinct().collect()
    )
    if known_divisions:
        divisions = F.lit(known_divisions)
        model = NaiveBayes().fit(
            train.withColumn(
                "label", F.array_position(divisions, F.col("division")) - 1
            )
        )
        scored = model.transform(examples).withColumn(
            "predicted_division", divisions[F.col("prediction").cast("int")]
        )
    else:
        scored = examples.withColumn("predicted_division", F.lit(None).cast("string"))

    accuracy = (
        scored.filter("split = 'test'")
        .selectExpr("avg(int(predicted_division = division))")
        .first()[0]
    )
    return FitResult(
        "industry",
        scored.select("cvrNummer", "split", "division", "predicted_division"),
        "accuracy",
        accuracy,
    )
