"""Test importance resampling against a row-by-row reference, and k-th key selection against a full sort."""

import hashlib
import math
import re
import zlib
from collections import Counter
from fractions import Fraction
from itertools import pairwise
from random import Random

import pytest

from firmlake.llm import queries, selection
from firmlake.llm.resampling import filter_sampled, resample
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents,
    make_df,
    generate_text,
)


def tokenise(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def buckets(text):
    return [
        zlib.crc32(feature.encode()) % 10_000
        for feature in (*tokenise(text), *map(" ".join, pairwise(tokenise(text))))
    ]


def brute_force_scores(docs, target_texts):
    """Return the expected ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of each document."""
    corpus_counts = Counter(bucket for _, text in docs for bucket in buckets(text))
    target_counts = Counter(bucket for text in target_texts for bucket in buckets(text))
    totals = corpus_counts.total() + 10_000, target_counts.total() + 10_000
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * totals[0]
                / ((corpus_counts[b] + 1) * totals[1])
            )
        )
        for b in corpus_counts
    }
    eligible, ineligible = [], []
    for doc_id, text in docs:
        feature_weights = [log_ratios[bucket] for bucket in buckets(text)]
        weight = sum(feature_weights) // max(len(feature_weights), 1)
        id_hash = int(
            hashlib.sha256(
                f"7:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        score = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        (eligible if len(tokenise(text)) >= 20 else ineligible).append(
            (doc_id, len(feature_weights), weight, score)
        )
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0] or 0))
    ranked = [
        (*row, rank if 4 * rank <= len(eligible) else None)
        for rank, row in enumerate(eligible, 1)
    ]
    return Counter([*ranked, *((*row, None) for row in ineligible)])


def test_weights_scores_and_ranks_match_brute_force(spark):
    stress_texts = [
        "Ünï CÖDE_x{y}`z@A[B]/0:9",
        f"a {'b' * 63} {'é' * 32} {'c' * 5_000} d",
        generate_text(1, 19),
        generate_text(1, 300_000),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *stress_texts,
        *(
            generate_text(seed, 20 + seed % 9, 40 if seed % 3 else 5_000)
            for seed in range(150)
        ),
    ]
    docs = [
        *enumerate(texts, -5),
        *[(3_000, generate_text(2, 30, 40))] * 70,
        *[(None, generate_text(3, 30, 40))] * 2,
    ]
    target_texts = [
        None,
        "",
        *(generate_text(seed, 200, 40).upper() for seed in range(20)),
    ]
    result = resample(
        make_documents(spark, docs),
        make_df(spark, [(text,) for text in target_texts], "text string"),
    )
    assert Counter(map(tuple, result.drop("n_words").collect())) == brute_force_scores(
        docs, target_texts
    )


def test_sample_has_exact_size_with_duplicates_and_favours_target(spark):
    target_df = make_df(spark, [(generate_text(1, 50_000, 30),)], "text string")
    duplicates_df = resample(
        make_documents(spark, [(1, generate_text(1, 30))] * 10),
        target_df,
        share=Fraction(1, 3),
    )
    assert Counter(row.rank for row in duplicates_df.collect()) == {
        1: 1,
        2: 1,
        3: 1,
        None: 7,
    }

    docs = make_documents(
        spark,
        [
            (seed, generate_text(seed, 200, 30 if seed < 20 else 50_000))
            for seed in range(200)
        ],
    )
    sampled_rows = filter_sampled(
        docs, resample(docs, target_df, share=Fraction(1, 10))
    ).collect()
    assert_columns_preserved(sampled_rows)
    assert len(sampled_rows) == 20
    assert sum(row.doc_id < 20 for row in sampled_rows) >= 12


def test_resample_handles_empty_inputs_and_rejects_invalid_share(spark):
    empty_df = make_documents(spark, [])
    assert resample(empty_df, empty_df).collect() == []
    docs = [(1, generate_text(1, 30)), (2, None)]
    result = resample(make_documents(spark, docs), empty_df).drop("n_words")
    assert Counter(map(tuple, result.collect())) == brute_force_scores(docs, [])
    with pytest.raises(ValueError, match="share"):
        resample(empty_df, empty_df, share=Fraction(2))


@pytest.mark.parametrize("place", [1, 777, 1_500])
def test_each_selection_round_prunes_at_least_a_quarter_of_keys(
    spark, configure, monkeypatch, place
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    monkeypatch.setattr(selection, "PARTITION_KEYS", 120)
    rng = Random(place)
    keys = (
        sorted(
            (rng.randrange(-9, 9), rng.randrange(-(2**62), 2**62)) for _ in range(1_000)
        )
        + [(3, 0)] * 500
    )
    rounds = list(
        selection.iter_selection_rounds(
            make_df(spark, keys, "first bigint, second bigint"), place
        )
    )
    assert rounds[-1][1] == sorted(keys)[place - 1]
    assert all(4 * after <= 3 * before for (before, _), (after, _) in pairwise(rounds))


def test_select_kth_key_rejects_out_of_range_rank(spark):
    with pytest.raises(ValueError, match="no place"):
        selection.select_kth_key(spark.range(3), 4)


def test_query_matches_brute_force(spark, data_dir):
    dataset_dir = data_dir / "sf0.01"
    docs = (
        spark.read.parquet(str(dataset_dir / "documents.parquet"))
        .select("doc_id", "text")
        .collect()
    )
    target_texts = [
        row.text
        for row in spark.read.parquet(str(dataset_dir / "benchmark.parquet")).collect()
    ]
    assert Counter(
        map(tuple, queries.resampled_documents(spark, str(dataset_dir)).collect())
    ) == brute_force_scores(docs, target_texts)
