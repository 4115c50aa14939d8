"""Test that result columns overwrite input columns of the same name."""

import pytest

from firmlake.llm.line_frequency import remove_frequent_lines
from firmlake.llm.pii.surrogates import replace_entities
from firmlake.llm.similarity.join import similarity_classes
from firmlake.llm.toxicity import fit, with_toxicity
from tests.llm.corpus import (
    assert_stale_columns_replaced,
    assert_columns_preserved,
    make_documents,
    generate_text,
    with_stale_columns,
)


@pytest.mark.parametrize(
    ("operator", "results"),
    [
        (
            lambda docs: remove_frequent_lines(docs, "source"),
            ("kept", "n_words", "depleted"),
        ),
        (lambda docs: replace_entities(docs, b"made up"), ("spans", "n_replaced")),
        (similarity_classes, ("class_id", "n_links")),
        (
            lambda docs: with_toxicity(
                docs, fit(docs.selectExpr("text", "0 AS toxic"))
            ),
            ("score", "predicted"),
        ),
    ],
)
def test_result_columns_overwrite_existing_columns(spark, operator, results):
    result = operator(
        with_stale_columns(make_documents(spark, [(1, generate_text(1, 20))]), *results)
    )
    assert_stale_columns_replaced(result, *results)
    (row,) = result.collect()
    assert_columns_preserved([row])
