"""Test the toxicity model's scoring and held-out accuracy. The insults are synthetic."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from firmlake.llm import queries, toxicity
from firmlake.llm.arrays import splitmix64_mix
from firmlake.llm.factorization import FactorizationMachine, SparseRows
from firmlake.llm.toxicity import ToxicityModel, TrainingConfig, fit, with_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents,
    make_df,
    generate_text,
)

LABELLED_SCHEMA = "text string, toxic int"


def accuracy(spark, model, rows):
    scored_rows = with_toxicity(make_df(spark, rows, LABELLED_SCHEMA), model).collect()
    return np.mean([row.predicted == row.toxic for row in scored_rows])


def test_score_matches_explicit_sum_of_pairwise_interactions():
    parameters = np.random.default_rng(1).normal(0, 0.4, (4, 6)).astype(np.float32)
    features = np.array([0, 2, 3, 5])
    values = np.array([1, 0.5, 2, 0.3], dtype=np.float32)
    columns = list((parameters[:, features] * values).T)
    log_odds = (
        -1
        + sum(column[0] for column in columns)
        + sum(a[1:] @ b[1:] for a, b in combinations(columns, 2))
    )
    predicted = FactorizationMachine(-1.0, parameters).predict(
        SparseRows(np.array([0, 4, 0]), features, values)
    )
    assert predicted == pytest.approx(1 / (1 + np.exp([1, -log_odds, 1])), rel=1e-5)


def test_every_term_contributes_to_score(spark):
    def hash_term(term, is_stem):
        digest = np.array([xxhash.xxh3_64_intdigest(term.encode())], np.uint64)
        return int((splitmix64_mix(digest) if is_stem else digest).astype(np.int32)[0])

    parameters = np.random.default_rng(2).normal(0, 0.3, (3, 1_000)).astype(np.float32)
    slots = pd.Index(np.array([hash_term("rude", False) >> 8], np.int32))
    model = ToxicityModel(
        slots, np.array([2], np.float32), FactorizationMachine(-0.5, parameters)
    )
    texts = [None, "Rude, RUDE; rudeness!", f"{generate_text(1, 60)} rude ærø"]
    for row in with_toxicity(make_documents(spark, enumerate(texts)), model).collect():
        words = set(re.findall(r"\w+", (row.text or "").lower()))
        stems = {
            word[:length]
            for word in words
            for length in (4, 5, 6)
            if len(word) >= length
        }
        terms = [*((word, False) for word in words), *((stem, True) for stem in stems)]
        values = {
            term: len(terms) ** -0.5 + 2 * (term == ("rude", False)) for term in terms
        }
        columns = [
            parameters[:, hash_term(*term) % 1_000].astype(float) * value
            for term, value in values.items()
        ]
        log_odds = (
            -0.5
            + sum(column[0] for column in columns)
            + sum(a[1:] @ b[1:] for a, b in combinations(columns, 2))
        )
        assert row.score == pytest.approx(1 / (1 + np.exp(-log_odds)), rel=1e-4)


def test_learns_interactions_that_linear_model_cannot(spark):
    def generate_rows(seeds):
        """Yield labelled rows in which each phrase is toxic for one subject and non-toxic for the other."""
        for seed in seeds:
            subject, phrase = Random(-seed).choices([0, 1], k=2)
            suffix = f"{['elves', 'weeds'][subject]} {['uproot', 'feed'][phrase]}"
            yield f"{generate_text(seed, 10, vocabulary=100)} {suffix}", int(
                subject == phrase
            )

    train_df = make_df(spark, generate_rows(range(1200)), LABELLED_SCHEMA)
    test_rows = list(generate_rows(range(2000, 2300)))
    assert (
        accuracy(
            spark, fit(train_df, training=TrainingConfig(shard_examples=400)), test_rows
        )
        > 0.95
    )
    assert (
        accuracy(
            spark,
            fit(train_df, training=TrainingConfig(factors=0, rounds=1)),
            test_rows,
        )
        < 0.8
    )


def test_handles_edge_case_rows_and_flags_insult_at_end_of_long_text(spark):
    rows = [
        (
            generate_text(seed, 30) + " You GRUMBLEFOOT!" * (seed % 5 == 0),
            int(seed % 5 == 0),
        )
        for seed in range(300)
    ]
    rows += [*rows[:50], (None, 0), ("no label", None), ("both", 0), ("both", 1)]
    model = fit(
        make_df(spark, rows, LABELLED_SCHEMA),
        training=TrainingConfig(max_examples=250, rounds=1),
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(1, 100_000),
        generate_text(1, 100_000) + " grumblefoots",
    ]
    scored_rows = with_toxicity(
        make_documents(spark, [(None, text) for text in texts]), model
    ).collect()
    assert_columns_preserved(scored_rows)
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert [row.predicted for row in scored_rows] == [0] * (len(texts) - 1) + [1]


@pytest.mark.parametrize("rows", [[], [("kind words", 0), ("more kind words", 0)]])
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, rows):
    model = fit(
        make_df(spark, rows, LABELLED_SCHEMA), training=TrainingConfig(rounds=1)
    )
    assert accuracy(spark, model, [("kind", 0), ("unknown", 0), (None, 0)]) == 1
    assert with_toxicity(make_documents(spark, []), model).collect() == []


def test_held_out_accuracy(spark, data_dir):
    labels_df = spark.read.parquet(str(data_dir / "sf0.1/labels.parquet"))
    rows = (
        queries.toxicity_scores(spark, str(data_dir / "sf0.1"))
        .where("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert np.mean([row.predicted for row in rows if row.toxic]) > 0.85
    assert np.mean([row.predicted for row in rows if not row.toxic]) < 0.02


def test_model_is_independent_of_held_out_labels_and_partitioning(spark, data_dir):
    docs, labels_df = (
        spark.read.parquet(str(data_dir / f"sf0.001/{name}.parquet"))
        for name in ("documents", "labels")
    )
    flipped_df = labels_df.withColumn(
        "toxic",
        F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic")),
    )
    baseline = queries.train_toxicity_model(docs, labels_df)
    retrained = queries.train_toxicity_model(docs.repartition(3), flipped_df)
    assert np.array_equal(baseline.machine.parameters, retrained.machine.parameters)


@pytest.mark.parametrize(("copies", "shuffles"), [(0, 1), (2, 1), (200, 2)])
def test_sharding_deduplicates_and_adds_shuffle_only_for_many_duplicates(
    spark, monkeypatch, copies, shuffles
):
    plans = []
    original_checkpoint = toxicity.checkpoint

    def record_plan_and_checkpoint(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_checkpoint(df)

    monkeypatch.setattr(toxicity, "checkpoint", record_plan_and_checkpoint)
    distinct_rows = [
        (None, 0),
        ("both", 0),
        ("both", 1),
        ("", 1),
        *((generate_text(seed, 5), seed % 2) for seed in range(26)),
    ]
    labelled_df = spark.createDataFrame(
        [*distinct_rows, ("no label", None), *distinct_rows[:2] * copies],
        LABELLED_SCHEMA,
    )
    shards_df = toxicity._build_training_shards(
        labelled_df, "text", "toxic", TrainingConfig(shard_examples=10)
    )
    assignments = shards_df.select(
        "key", F.spark_partition_id().alias("shard")
    ).collect()
    assert (
        len(assignments) == len({row.key for row in assignments}) == len(distinct_rows)
    )
    assert all(row.shard == row.key % 3 for row in assignments)
    after_hashing, before_hashing = plans[0].split("ArrowEvalPython")
    assert (before_hashing.count("Exchange"), after_hashing.count("Exchange")) == (
        shuffles,
        0,
    )
