"""Train and apply the machine learning models on a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmlake.models import anomalies, bankruptcy, industry, peers, revenue
from firmlake.queries.statements import read_figures
from firmlake.sources.landing import read_table
from firmlake.storage.scratch import new_folder


def bankruptcy_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the two-year bankruptcy risk for each statement, training on data up to 2021 and testing on 2022."""
    figures_df = read_figures(spark, folder, bankruptcy.TAGS)
    hits_df = read_table(spark, folder, "company_hits")
    return (
        bankruptcy.predict(figures_df, hits_df, test_year=2022)
        .report(new_folder(spark, "model"))
        .rows
    )


def industry_from_purpose(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each company's industry division from its stated purpose."""
    return (
        industry.predict(read_table(spark, folder, "company_hits"))
        .report(new_folder(spark, "model"))
        .rows
    )


def revenue_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each statement's revenue from its other figures, testing on 2024 and later."""
    figures_df = read_figures(spark, folder, revenue.TAGS)
    return (
        revenue.impute_revenue(figures_df, test_from=2024)
        .report(new_folder(spark, "model"))
        .rows
    )


def financial_peer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the statements into eight peer groups by size, solvency and profitability."""
    return peers.assign_peer_groups(read_figures(spark, folder, peers.TAGS))


def statement_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Score each statement against the company's other years and its peers, and identify what is anomalous."""
    figures_df = read_figures(spark, folder, anomalies.TAGS)
    hits_df = read_table(spark, folder, "company_hits")
    return anomalies.score_statements(figures_df, hits_df)
