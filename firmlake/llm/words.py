"""Word tokenization, string hashing and sliding-window hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from firmlake.llm.arrays import (
    GOLDEN_RATIO,
    items,
    list_array,
    splitmix64_mix,
    offsets,
    concat_ranges,
)

MAX_CACHED_WORDS = 600_000


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts: ``counts`` is the word count per text, and ``codes`` indexes into ``distinct``."""

    counts: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    def joined(self, encodings: pa.Array) -> list[bytes]:
        """Concatenate the word encodings of each text. ``encodings`` has one entry per distinct word."""
        return items(
            pc.binary_join(list_array(encodings.take(self.codes), self.counts), b"")
        ).tolist()


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace and dictionary-encode the non-empty words."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    counts = np.diff(offsets(non_empty)[token_lists.offsets.to_numpy()])
    encoded = tokens.filter(non_empty).dictionary_encode()
    return TokenizedTexts(counts, encoded.indices.to_numpy(), encoded.dictionary)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, items(strings.cast(pa.binary()))),
        np.uint64,
        len(strings),
    )


def hash_windows(
    hashes: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each sliding window of ``width`` words, and the window count per text.

    A text with fewer than ``width`` words produces one window.
    """
    starts = offsets(counts + width)
    padded = np.zeros(starts[-1] + width, dtype=np.uint64)
    padded[concat_ranges(starts[:-1], counts)] = hashes
    window_hashes = np.zeros(starts[-1], dtype=np.uint64)
    for shift in range(width):
        window_hashes *= GOLDEN_RATIO
        window_hashes += padded[shift : shift + len(window_hashes)]
    window_counts = np.maximum(counts - width + 1, 1)
    return (
        splitmix64_mix(window_hashes[concat_ranges(starts[:-1], window_counts)]),
        window_counts,
    )


class WordCache:
    """Cache word encodings to avoid re-encoding within a task. The cache is cleared once it exceeds its capacity."""

    def __init__(
        self,
        encode: Callable[[list[str]], list[bytes]],
        capacity: int = MAX_CACHED_WORDS,
    ):
        self._encode = encode
        self._capacity = capacity
        self._known: dict[str, bytes] = {}

    def encode(self, words: pa.Array) -> pa.Array:
        """Return the encoding of each of the distinct ``words``, computing only the cache misses."""
        if len(self._known) > self._capacity:
            self._known.clear()
        distinct_words = items(words)
        encoded = pa.array(map(self._known.get, distinct_words), pa.binary())
        if encoded.null_count:
            is_miss = encoded.is_null()
            uncached_words = distinct_words[items(is_miss)].tolist()
            encodings = self._encode(uncached_words)
            self._known.update(zip(uncached_words, encodings, strict=True))
            encoded = pc.replace_with_mask(
                encoded, is_miss, pa.array(encodings, pa.binary())
            )
        return encoded
