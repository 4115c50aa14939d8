"""Test the models' output rows, holdout metrics and protection against temporal data leakage."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from firmlake.models import anomalies, bankruptcy, industry, peers, revenue
from firmlake.operators.statements import COMMON_TAGS
from firmlake.queries import models as queries
from firmlake.queries.statements import read_figures
from firmlake.sources.landing import read_table
from firmlake.storage.scratch import stage
from tests.brute_force import get, items, get_valid_start_dates
from tests.compare import assert_rows_equal
from tests.documents import company_hits, make_spell


@pytest.fixture(scope="module")
def hits(spark, data_dir):
    return read_table(spark, str(data_dir / "sf0.1"), "company_hits")


@pytest.fixture(scope="module")
def figures(spark, data_dir):
    return stage(read_figures(spark, str(data_dir / "sf0.1"), COMMON_TAGS))


def test_bankruptcy_rows(spark, folder, register):
    expected = []
    for identifier, year in register.statements:
        if company := register.by_identifier.get(identifier):
            bankruptcy_spells = [
                item
                for item in items(company, "virksomhedsstatus")
                if get(item, "status") == "UNDER KONKURS"
            ]
            bankrupt_within_horizon = min(
                get_valid_start_dates(bankruptcy_spells), default=date.min
            ).year - year in (1, 2)
            split = "train" if year < 2022 else "test" if year == 2022 else "score"
            expected.append(
                (
                    int(identifier),
                    year,
                    split,
                    None if split == "score" else int(bankrupt_within_horizon),
                )
            )
    result_df = queries.bankruptcy_prediction(spark, folder)
    assert_rows_equal(result_df.where("risk BETWEEN 0 AND 1").drop("risk"), expected)


def test_bankruptcy_auc_on_test_year(figures, hits):
    fit = bankruptcy.predict(figures, hits, test_year=2022)
    test_pdf = fit.rows.where("split = 'test'").toPandas()
    positive_scores, negative_scores = (
        test_pdf.risk[test_pdf.label == label].to_numpy() for label in (1, 0)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores[None, :]).mean() + 1) / 2
    assert auc > 0.85
    assert fit.score == pytest.approx(auc, abs=0.01)


def test_bankruptcy_features_do_not_leak_future_data(spark):
    schema = "identifier string, Year int, " + ", ".join(
        f"{tag} double" for tag in bankruptcy.TAGS
    )
    historical_rows = [
        ("1", 2020, 9.0, 1.0, 1.0, 1.0, None),
        ("2", 2020, 9.0, 1.0, 1.0, 1.0, None),
    ]
    statements_df = spark.createDataFrame(
        [*historical_rows, ("2", 2021, 1.0, -5.0, -5.0, 0.0, 6.0)], schema
    )
    solvent_company = {
        "livsforloeb": [make_spell("2010-01-01")],
        "virksomhedsstatus": [make_spell("2010-01-01", status="NORMAL")],
    }
    bankrupt_company = {
        "livsforloeb": [make_spell("2010-01-01", "2022-01-01")],
        "virksomhedsstatus": [
            make_spell("2010-01-01", "2021-02-01", status="NORMAL"),
            make_spell("2021-02-02", status="UNDER KONKURS"),
        ],
        "aarsbeskaeftigelse": [{"aar": 2021, "antalAnsatte": 0}],
        "virksomhedMetadata": {"sammensatStatus": "UNDER KONKURS"},
    }
    hits_df = company_hits(
        spark, {"cvrNummer": 1, **solvent_company}, {"cvrNummer": 2, **bankrupt_company}
    )
    solvent_row, bankrupt_row = (
        bankruptcy.build_examples(statements_df, hits_df, 2022)
        .where("Year = 2020")
        .orderBy("cvrNummer")
        .collect()
    )
    assert (solvent_row.label, bankrupt_row.label) == (0, 1)
    assert solvent_row.inputs == bankrupt_row.inputs


def test_industry_rows(spark, folder, register):
    expected, purposes = [], {}
    for key, company in register.companies.items():
        purpose_attributes = [
            a for a in items(company, "attributter") if get(a, "type") == "FORMÅL"
        ]
        texts = [
            v["vaerdi"]
            for a in purpose_attributes
            for v in items(a, "vaerdier")
            if get(v, "vaerdi") is not None
        ]
        code = get(company, "virksomhedMetadata.nyesteHovedbranche.branchekode")
        if texts:
            purposes[key] = texts[-1].lower()
            expected.append(
                (key, "fill", None)
                if code in (None, "980000")
                else (key, "train" if key % 5 else "test", code[:2])
            )
    result_df = queries.industry_from_purpose(spark, folder)
    assert_rows_equal(result_df.drop("predicted_division"), expected)

    predictions = {
        (purposes[row.cvrNummer], row.predicted_division) for row in result_df.collect()
    }
    assert len(predictions) == len(set(purposes.values()))
    assert {division for _, division in predictions} <= {
        division for _, split, division in expected if split == "train"
    }


def test_industry_classifier_accuracy(hits):
    fit = industry.predict(hits)
    test_pdf = fit.rows.where("split = 'test'").toPandas()
    assert fit.score == pytest.approx(
        (test_pdf.division == test_pdf.predicted_division).mean()
    )
    assert fit.score > 0.75


def test_revenue_rows(spark, folder, register):
    expected = []
    for (identifier, year), figures in register.figures.items():
        if (figures["GrossProfitLoss"] or 0) > 0 and (figures["Assets"] or 0) > 0:
            has_revenue = (figures["Revenue"] or 0) > 0
            split = "fill" if not has_revenue else "test" if year >= 2024 else "train"
            expected.append(
                (identifier, year, split, figures["Revenue"] if has_revenue else None)
            )
    result_df = queries.revenue_imputation(spark, folder)
    assert_rows_equal(
        result_df.where("predicted_revenue BETWEEN 1e-300 AND 1e300").drop(
            "predicted_revenue"
        ),
        expected,
    )


def test_revenue_imputation_is_accurate_and_does_not_leak_test_labels(figures):
    fit = revenue.impute_revenue(figures, test_from=2024)
    test_pdf = fit.rows.where("split = 'test'").toPandas()
    assert fit.score == pytest.approx(
        np.log(test_pdf.predicted_revenue / test_pdf.revenue).abs().median(), abs=0.01
    )
    assert fit.score < 0.2

    perturbed_df = figures.withColumn(
        "Revenue", F.expr("if(Year >= 2024, Revenue * 50, Revenue)")
    )
    assert_rows_equal(
        revenue.impute_revenue(perturbed_df, test_from=2024).rows.drop("revenue"),
        fit.rows.drop("revenue").collect(),
    )


def test_peer_groups(spark, folder, register):
    expected = [
        (
            *key,
            math.log(f["Assets"]),
            *(
                max(-1.0, min(1.0, f[tag] / f["Assets"]))
                for tag in ("Equity", "ProfitLoss")
            ),
        )
        for key, f in register.figures.items()
        if (f["Assets"] or 0) > 0 and None not in (f["Equity"], f["ProfitLoss"])
    ]
    result_df = queries.financial_peer_groups(spark, folder)
    assert_rows_equal(
        result_df.where("peer_group BETWEEN 0 AND 7").drop("peer_group"), expected
    )

    result_pdf = result_df.toPandas()
    features = result_pdf[["log_assets", "equity_ratio", "return_on_assets"]]
    standardized = (features - features.mean()) / features.std()
    within_cluster_sse = (
        (
            (
                standardized
                - standardized.groupby(result_pdf.peer_group).transform("mean")
            )
            ** 2
        )
        .to_numpy()
        .sum()
    )
    assert within_cluster_sse < 0.35 * (standardized**2).to_numpy().sum()


def test_every_statement_gets_an_anomaly_score(spark, folder, register):
    scores_df = queries.statement_anomalies(spark, folder).where(
        "score BETWEEN 0 AND 1e6"
    )
    assert_rows_equal(scores_df.select("identifier", "Year"), register.statements)


def test_unit_scale_errors_get_high_anomaly_scores(figures, hits):
    # The injected errors are synthetic. They preserve every sum and ratio, so rule-based checks would miss them.
    is_corrupted = F.expr("pmod(hash(identifier, Year), 100) = 0")
    monetary_tags = [tag for tag in anomalies.TAGS if tag != "AverageEmployees"]
    perturbed_df = figures.withColumns(
        {
            tag: F.col(tag) * F.when(is_corrupted, 1000).otherwise(1)
            for tag in monetary_tags
        }
    )
    scores_pdf = (
        anomalies.score_statements(perturbed_df, hits)
        .withColumn("spoiled", is_corrupted)
        .toPandas()
    )
    assert (
        scores_pdf.score[scores_pdf.spoiled] > scores_pdf.score.quantile(0.96)
    ).mean() > 0.9


def test_models_handle_empty_or_constant_training_data(spark, figures, hits):
    figures_2024_df = figures.where("Year = 2024")
    assert_rows_equal(
        bankruptcy.predict(figures_2024_df, hits, test_year=2022)
        .rows.select("risk")
        .distinct(),
        [(0.5,)],
    )
    assert_rows_equal(
        revenue.impute_revenue(figures_2024_df, test_from=2024)
        .rows.select("predicted_revenue")
        .distinct(),
        [(None,)],
    )
    unlabeled_df = company_hits(
        spark,
        {
            "cvrNummer": 1,
            "attributter": [{"type": "FORMÅL", "vaerdier": [{"vaerdi": "Handel"}]}],
        },
    )
    assert_rows_equal(industry.predict(unlabeled_df).rows, [(1, "fill", None, None)])
    assert peers.assign_peer_groups(figures_2024_df.limit(0)).isEmpty()
    constant_df = figures_2024_df.withColumns({tag: F.lit(0.1) for tag in peers.TAGS})
    assert_rows_equal(
        peers.assign_peer_groups(constant_df).select("peer_group").distinct(), [(0,)]
    )
