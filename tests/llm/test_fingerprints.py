"""Test that the fingerprint collision rate estimates the generalised Jaccard similarity of two texts."""

import math
from collections import Counter

from pyspark.sql import functions as F

from firmlake.llm.fingerprints import fingerprint, estimate_similarity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents,
    make_df,
    get_physical_plan,
    generate_text,
    split_words,
)


def generalised_jaccard(left, right):
    left = Counter(split_words(left.lower()))
    right = Counter(split_words(right.lower()))
    return (left & right).total() / (left | right).total()


def test_collision_rate_approximates_generalised_jaccard_similarity(spark):
    samples = 4096
    pairs = [
        ("a", "a a a a"),
        ("a " * 90 + "b " * 10, "a " * 10 + "b " * 90),
        ("a " * 1000, "A " * 900),
        (generate_text(1, 300), generate_text(1, 150) + " " + generate_text(2, 150)),
        (generate_text(3, 500, vocabulary=40), generate_text(4, 700, vocabulary=40)),
        (
            generate_text(5, 20_000, vocabulary=900),
            generate_text(5, 10_000, vocabulary=900),
        ),
        ("x y z", "z y x"),
        ("left", "right"),
    ]
    pairs_df = make_df(spark, pairs, "one string, other string")
    fingerprints_df = pairs_df.withColumns(
        {"a": fingerprint("one", samples), "b": fingerprint("other", samples)}
    )
    for row in fingerprints_df.select(
        "one", "other", estimate_similarity(F.col("a"), F.col("b")).alias("near")
    ).collect():
        exact = generalised_jaccard(row.one, row.other)
        assert abs(row.near - exact) <= 4 * math.sqrt(exact * (1 - exact) / samples)


def test_fingerprint_depends_only_on_text(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 50), generate_text(2, 300_000)]
    docs_df = make_documents(spark, [(None, text) for text in texts * 2]).withColumn(
        "print", fingerprint("text")
    )
    assert "Exchange" not in get_physical_plan(docs_df)
    rows = docs_df.collect()
    assert_columns_preserved(rows)
    subset_df = make_documents(spark, [(1, generate_text(1, 50)), (2, None)]).select(
        "text", fingerprint("text").alias("print")
    )
    fingerprints = {(row.text, row.print) for row in rows + subset_df.collect()}
    assert len(rows) == 2 * len(fingerprints) == 2 * len(texts)
    assert {text for text, digits in fingerprints if set(digits) == {"0"}} == set(
        EDGE_CASE_TEXTS[:3]
    )


def test_no_documents(spark):
    assert make_documents(spark, []).select(fingerprint("text")).collect() == []
