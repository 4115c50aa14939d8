"""Test code lengths against a reference PPM coder, and language identification accuracy on held-out texts."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from firmlake.llm import queries
from firmlake.llm.languages import grams
from firmlake.llm.languages.counting import build_context_trees
from firmlake.llm.languages.model import ContextTree, LanguageModel, with_language
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents,
    make_df,
    get_physical_plan,
)

LABELLED_SCHEMA = "text string, lang string"
ENGLISH = "the cat sat on the mat with the other cat"
DANISH = "rødgrød med fløde på en ø"
GREEK = "η γάτα και το γάλα"
EXAMPLES = [
    (ENGLISH, "en"),
    ("that is the thing", "en"),
    (DANISH, "da"),
    ("på", "da"),
    (GREEK, "el"),
    ("z", "zz"),
]


def reference_code_length(training_texts, text, order=4):
    """Compute the PPM code length in bits, byte by byte, excluding bytes ruled out by longer contexts."""
    counts = defaultdict(Counter)
    for example in map(str.encode, training_texts):
        for pos, byte in enumerate(example):
            for length in range(min(pos, order) + 1):
                counts[example[pos - length : pos]][byte] += 1
    bits, content = 0.0, (text or "").encode()
    for pos, byte in enumerate(content):
        excluded = set()
        for length in range(min(pos, order), -1, -1):
            if byte_counts := counts.get(content[pos - length : pos]):
                total = sum(
                    count
                    for symbol, count in byte_counts.items()
                    if symbol not in excluded
                ) + len(byte_counts)
                bits += math.log2(total / (byte_counts[byte] or len(byte_counts)))
                if byte in byte_counts:
                    break
                excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def trees(spark):
    return build_context_trees(
        make_df(
            spark,
            [*EXAMPLES * 2, (None, "en"), ("", "xx"), ("no label", None)],
            LABELLED_SCHEMA,
        )
    )


def test_code_lengths_match_reference(spark, trees):
    model = LanguageModel(trees)
    texts = [*EDGE_CASE_TEXTS, ENGLISH, "the other thing på øen", GREEK[::-1], "zzz"]
    assert model.languages == ["da", "el", "en", "zz"]
    training_sets = [
        [text for text, lang in EXAMPLES if lang == language]
        for language in model.languages
    ]
    for text, bits in (
        make_documents(spark, enumerate(texts))
        .select("text", model.code_lengths("text"))
        .collect()
    ):
        assert bits == pytest.approx(
            [reference_code_length(examples, text) for examples in training_sets],
            rel=1e-12,
        )


@pytest.mark.parametrize("context", [b"", b"t", b"the ", b" cat", b"xyth", b"????"])
def test_next_byte_probabilities_sum_to_one(trees, context):
    packed = [
        len(context) + 1 << grams.LENGTH_SHIFT | int.from_bytes(context) << 8 | byte
        for byte in range(256)
    ]
    tree = ContextTree(trees.filter("lang = 'en'").toArrow())
    assert np.exp2(-tree.bits(np.array(packed))).sum() == pytest.approx(1)


def test_window_size_does_not_change_ngrams(monkeypatch):
    texts = pa.array(["skipped", ENGLISH, "", "ab", GREEK])[1:]
    ((expected_indices, expected_ngrams),) = grams.text_grams(texts, grams.MAX_ORDER)
    monkeypatch.setattr(grams, "WINDOW_BYTES", 3)
    text_indices, ngrams = map(
        np.concatenate, zip(*grams.text_grams(texts, grams.MAX_ORDER))
    )
    assert (text_indices.tolist(), ngrams.tolist()) == (
        expected_indices.tolist(),
        expected_ngrams.tolist(),
    )


def test_edge_cases_and_long_mixed_language_text(spark, trees):
    expected = {
        None: "und",
        "": "und",
        " 12 + 3! 😀": "und",
        "the mat": "en",
        ENGLISH * 30_000 + DANISH * 99_000: "da",
    }
    docs_df = make_documents(spark, [(None, text) for text in expected] * 2).withColumn(
        "score", F.lit("old")
    )
    result = with_language(docs_df, LanguageModel(trees))
    assert "Exchange" not in get_physical_plan(result)
    rows = result.collect()
    assert_columns_preserved(rows)
    assert [row.lang_pred for row in rows] == [*expected.values()] * 2
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in rows
    )


def test_ties_empty_inputs_and_oversized_trees(spark, trees):
    def train_and_predict(examples):
        model = LanguageModel(
            build_context_trees(
                make_df(spark, examples, LABELLED_SCHEMA), bytes_per_language=None
            )
        )
        assert with_language(make_documents(spark, []), model).collect() == []
        return (
            with_language(make_documents(spark, [(1, "same")]), model)
            .select("lang_pred", "score")
            .first()
        )

    assert train_and_predict([("same words", "b"), ("same words", "a")]) == ("a", 0.5)
    assert train_and_predict([]) == ("und", 0)
    with pytest.raises(ValueError, match="lower order"):
        LanguageModel(trees, max_rows=10)


def test_sample_is_bounded_per_language_without_truncating_texts(spark):
    rows = [
        *((chr(65 + i) * 100, "common") for i in range(26)),
        ("r" * 999 + "!", "rare"),
    ]
    trees = build_context_trees(
        make_df(spark, rows, LABELLED_SCHEMA), order=0, bytes_per_language=250
    )
    assert dict(trees.filter("NOT is_escape").groupBy("lang").count().collect()) == {
        "common": 3,
        "rare": 2,
    }


def test_held_out_accuracy(spark, data_dir, tmp_path):
    docs_df = spark.read.parquet(str(data_dir / "sf0.01/documents.parquet"))
    masked_lang = F.when(queries.is_held_out(fold=1, folds=3), "unseen").otherwise(
        F.col("lang")
    )
    docs_df.withColumn("lang", masked_lang).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = (
        queries.document_languages(spark, str(tmp_path))
        .join(docs_df.select("doc_id", "lang"), "doc_id")
        .collect()
    )
    assert len(rows) == docs_df.count()
    assert "unseen" not in {row.lang_pred for row in rows}
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98
