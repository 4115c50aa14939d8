"""Fit a production function per industry and measure each company's output relative to it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.analytics.finance import join_companies
from firmlake.functions import company
from firmlake.functions.values import year_end
from firmlake.operators.joins import LookupTable
from firmlake.storage.scratch import checkpoint, stage

TAGS = ("GrossProfitLoss", "Assets")

# Elasticities are not identifiable when the inputs have near-zero variance or are collinear.
_MIN_MEAN_SQUARE = 1e-9
_MAX_SQUARED_CORRELATION = 0.9999


def _log_inputs(financials: DataFrame, hits: DataFrame) -> DataFrame:
    """Return log output ``y``, log capital ``k`` and log labour ``l`` for statements where all three are defined."""
    company_columns = {
        "industries": company.history("industry_code"),
        "employment": company.employment(),
    }
    headcount = company.employment_for_year("employment", F.col("Year"))["staff"]
    valid = join_companies(
        financials.filter("GrossProfitLoss > 0 AND Assets > 0"), hits, **company_columns
    ).filter(headcount > 0)
    log_columns = (
        F.ln("GrossProfitLoss").alias("y"),
        F.ln("Assets").alias("k"),
        F.ln(headcount).alias("l"),
    )
    division = company.division_as_of("industries", year_end("Year")).alias("division")
    return valid.select("cvrNummer", "Year", division, *log_columns)


def _estimate_elasticities(centred: DataFrame) -> DataFrame:
    """Solve each division's two normal equations. The five moments are simple averages, so no rows are collected."""
    moments = (
        F.avg(F.col(left) * F.col(right)).alias(left + right)
        for left, right in ("kk", "ll", "kl", "ky", "ly")
    )
    can_solve = f"least(kk, ll) >= {_MIN_MEAN_SQUARE} AND kl * kl <= {_MAX_SQUARED_CORRELATION}D * kk * ll"
    return (
        centred.groupBy("division")
        .agg(F.count("*").alias("observations"), *moments)
        .withColumn("determinant", F.expr(f"if({can_solve}, kk * ll - kl * kl, NULL)"))
        .selectExpr(
            "division",
            "observations",
            "(ky * ll - ly * kl) / determinant AS capital_elasticity",
            "(ly * kk - ky * kl) / determinant AS labour_elasticity",
        )
    )


def estimate_productivity(financials: DataFrame, hits: DataFrame) -> DataFrame:
    """Fit a Cobb-Douglas model of gross profit on assets and headcount by least squares, per industry division.

    Log values are centred within division and year to control for prices and the business cycle. ``productivity`` is
    the ratio of actual to fitted gross profit, so its geometric mean within a division and year is 1. Productivity and
    the elasticities are null for divisions with near-constant or collinear inputs. Outliers are not removed.
    """
    inputs = stage(_log_inputs(financials, hits))
    means = inputs.groupBy("division", "Year").agg(
        F.struct(*(F.avg(name).alias(name) for name in "ykl")).alias("mean")
    )
    with_means = LookupTable(checkpoint(means), ["division", "Year"]).onto(inputs)
    centred = with_means.withColumns(
        {name: F.col(name) - F.col("mean")[name] for name in "ykl"}
    )
    estimates = checkpoint(_estimate_elasticities(centred))
    relative_output = (
        "exp(y - capital_elasticity * k - labour_elasticity * l) AS productivity"
    )
    return (
        LookupTable(estimates, ["division"])
        .onto(centred)
        .selectExpr("cvrNummer", "Year", *estimates.columns, relative_output)
    )
