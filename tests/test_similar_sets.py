"""Candidate generation prunes large dissimilar sets without dropping any similar pair."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from firmlake.operators import similarity
from tests.compare import assert_rows_equal


def make_sets_df(spark, sets):
    rows = [(set_id, sorted(tokens)) for set_id, tokens in enumerate(sets)]
    return spark.createDataFrame(rows, "set_id bigint, tokens array<bigint>").coalesce(
        2
    )


def test_dissimilar_large_sets_are_pruned_before_pairs_are_shuffled(spark):
    rng = random.Random(3)
    sets = [
        set(rng.sample(range(3000), size))
        for size in [18] * 300 + [280] * 80 + [1000] * 20
    ]
    sets.append(sets[300] | {-1})
    assert_rows_equal(
        similarity._generate_candidate_pairs(
            make_sets_df(spark, sets), Fraction(4, 5), similarity.MAX_BLOCK_SIZE
        ),
        [(300, 400)],
    )


@pytest.mark.parametrize(("threshold", "file_sets"), [(0.8, 1000), (0.6, 4)])
def test_similar_sets_match_across_signature_widths(spark, threshold, file_sets):
    sets = [
        set(range(size))
        for size in (
            16,
            20,
            25,
            32,
            33,
            58,
            64,
            72,
            73,
            80,
            90,
            116,
            144,
            145,
            180,
            232,
            290,
        )
    ]
    all_pairs = [
        (a, b, len(sets[a]) / len(sets[b]))
        for a, b in combinations(range(len(sets)), 2)
    ]
    result = similarity.find_similar_sets(
        make_sets_df(spark, sets), threshold, file_sets
    )
    assert_rows_equal(result, [pair for pair in all_pairs if pair[2] >= threshold])
