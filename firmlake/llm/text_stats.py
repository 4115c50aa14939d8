"""Per-text statistics: word, symbol and repetition counts."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from firmlake.llm.arrays import (
    items,
    splitmix64_mix,
    offsets,
    parent_indices,
    concat_ranges,
)
from firmlake.llm.words import TokenizedTexts, split_words, hash_windows

METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 5


def _sum_per_text(values: np.ndarray, words: TokenizedTexts) -> np.ndarray:
    return np.diff(offsets(values)[offsets(words.counts)])


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    text_word_hashes = splitmix64_mix(
        parent_indices(words.counts).astype(np.uint64) << 32
        | words.codes.astype(np.uint64)
    )
    ngram_hashes, ngram_counts = hash_windows(
        text_word_hashes, words.counts, REPEAT_WORDS
    )
    is_repeated = pd.Index(ngram_hashes).duplicated(keep=False) & np.repeat(
        words.counts > REPEAT_WORDS, ngram_counts
    )
    starts = concat_ranges(offsets(words.counts)[:-1], ngram_counts)[is_repeated]
    in_repeated_ngram = np.zeros(len(words.codes), dtype=bool)
    for shift in range(REPEAT_WORDS):
        in_repeated_ngram[starts + shift] = True
    return _sum_per_text(in_repeated_ngram, words)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute ``METRICS`` for each text.

    ``word_chars`` counts the code points in words. ``n_dup_lines`` counts non-blank lines that duplicate an earlier
    line. ``n_repeat_words`` counts the words covered by any 5-gram that occurs more than once in the text.
    """
    words = split_words(texts)
    encoded_texts = items(texts.cast(pa.binary()))
    return {
        "n_words": words.counts,
        "word_chars": _sum_per_text(
            pc.utf8_length(words.distinct).to_numpy()[words.codes], words
        ),
        "n_symbols": np.array(
            [len(text) - len(text.translate(None, SYMBOLS)) for text in encoded_texts]
        ),
        "n_dup_lines": np.array(
            [_count_duplicate_lines(text) for text in encoded_texts]
        ),
        "n_repeat_words": _count_repeated_words(words),
    }
