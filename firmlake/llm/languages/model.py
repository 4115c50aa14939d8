"""Prediction by partial matching (PPM): compute a text's exact code length under each language's static context tree.

A byte is encoded in the longest context in which it was seen in training, plus the escape cost of each longer context
(Cleary and Witten, "Data compression using adaptive coding and partial string matching", 1984). The model is not
adaptive, so each distinct n-gram in a slice of texts is scored only once. Scoring needs no shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.llm.arrays import list_array, struct_array
from firmlake.llm.columns import pack_row, make_text_udf, unpack_row
from firmlake.llm.languages.grams import (
    gram_contexts,
    gram_suffixes,
    gram_lengths,
    text_grams,
)

UNDETERMINED = "und"
# Every Python worker holds the trees in memory, at 16 bytes per row.
MAX_TREE_ROWS = 16_000_000


class _BitCostTable(NamedTuple):
    """A lookup table from sorted ``keys`` to their cost in ``bits``."""

    keys: np.ndarray
    bits: np.ndarray

    def of(self, lookup_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the ``lookup_keys`` that were found, and their bit costs (0 for missing keys)."""
        indices = np.minimum(
            np.searchsorted(self.keys, lookup_keys), len(self.keys) - 1
        )
        found = self.keys[indices] == lookup_keys
        return found, np.where(found, self.bits[indices], 0)


class ContextTree:
    """One language's context tree, loaded from its rows of the ``build_context_trees`` output."""

    def __init__(self, rows: pa.Table):
        parts = (
            rows.filter(pc.equal(rows["is_escape"], flag)).sort_by("key")
            for flag in (False, True)
        )
        self._bytes, self._escapes = (
            _BitCostTable(part["key"].to_numpy(), part["bits"].to_numpy())
            for part in parts
        )
        self.order = int(gram_lengths(self._escapes.keys[-1]))

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length of each n-gram's last byte. Unseen contexts are skipped with no escape cost."""
        total_bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        while len(grams):
            found, bits = self._bytes.of(grams)
            total_bits[pending] += bits
            grams, pending = grams[~found], pending[~found]
            total_bits[pending] += self._escapes.of(gram_contexts(grams))[1]
            has_context = gram_lengths(grams) > 1
            grams = gram_suffixes(grams, gram_lengths(grams) - 1)[has_context]
            pending = pending[has_context]
        return total_bits


def _code_lengths(trees: list[ContextTree], texts: pa.Array) -> np.ndarray:
    """Return a matrix of code lengths in bits, with one row per text and one column per tree."""
    lengths = np.zeros((len(texts), len(trees)))
    for text_indices, grams in text_grams(
        texts, max((tree.order for tree in trees), default=0)
    ):
        encoded = pa.array(grams).dictionary_encode()
        unique_grams, inverse = np.unique(
            encoded.dictionary.to_numpy(), return_inverse=True
        )
        gram_indices = inverse[encoded.indices.to_numpy()]
        for tree_index, tree in enumerate(trees):
            lengths[:, tree_index] += np.bincount(
                text_indices, tree.bits(unique_grams)[gram_indices], len(texts)
            )
    return lengths


class LanguageModel:
    """A language classifier that broadcasts the ``build_context_trees`` output to the executors.

    Raises ``ValueError`` before collecting the table if it has more than ``max_rows`` rows.
    """

    def __init__(self, trees_df: DataFrame, max_rows: int = MAX_TREE_ROWS):
        if (n_rows := trees_df.count()) > max_rows:
            raise ValueError(
                f"The context trees have {n_rows:,} rows, and workers may hold {max_rows:,}. "
                "Count them with a lower order or fewer bytes per language, or raise max_rows."
            )
        table = trees_df.toArrow()
        self.languages: list[str] = sorted(pc.unique(table["lang"]).to_pylist())
        trees = [
            ContextTree(table.filter(pc.equal(table["lang"], lang)))
            for lang in self.languages
        ]
        self._trees = trees_df.sparkSession.sparkContext.broadcast(trees)

    def code_lengths(self, text: Column | str) -> Column:
        """Return the UTF-8 text's code length in bits for each of the ``languages``. Null or empty text costs 0."""
        trees = self._trees

        def compute_code_lengths(texts: pa.Array) -> pa.Array:
            return list_array(
                _code_lengths(trees.value, texts).ravel(),
                np.full(len(texts), len(trees.value)),
            )

        return make_text_udf(lambda: compute_code_lengths, "array<double>")(text)

    def guess(self, text: Column | str) -> Column:
        """Return a struct of the ``lang`` with the shortest code and its ``score``, the posterior with equal priors."""
        trees = self._trees
        labels = pa.array(self.languages or [UNDETERMINED])

        def predict_language(texts: pa.Array) -> pa.Array:
            bits = (
                _code_lengths(trees.value, texts)
                if trees.value
                else np.zeros((len(texts), 1))
            )
            score = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
            scorable = pc.and_(
                pc.match_substring_regex(texts, r"\pL"), bool(trees.value)
            )
            best = labels.take(bits.argmin(axis=1))
            return struct_array(
                lang=pc.if_else(scorable, best, UNDETERMINED),
                score=pc.if_else(scorable, score, 0.0),
            )

        return make_text_udf(
            lambda: predict_language, "struct<lang: string, score: double>"
        )(text)


def with_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace the ``lang_pred`` and ``score`` (0 to 1) columns, predicted from the full text alone.

    Text that is null, empty or has no letters gets 'und' with score 0, as does all text if the model has no languages.
    Ties go to the first language alphabetically. Duplicate rows are preserved, and empty input gives empty output.
    """
    predictions = pack_row(docs, guess=model.guess(text_col))
    return unpack_row(
        predictions, lang_pred=F.col("guess.lang"), score=F.col("guess.score")
    )
