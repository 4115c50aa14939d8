"""Byte n-grams: a byte and its preceding context, packed into one 64-bit integer.

The last byte is least significant, earlier bytes sit above it, and the most significant byte holds the length.
Contexts use the same encoding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from firmlake.llm.arrays import offsets, parent_indices, utf8_bytes

MAX_ORDER = 6
LENGTH_SHIFT = 56
_BYTES_MASK = (1 << LENGTH_SHIFT) - 1

# Texts are packed this many bytes at a time to keep working memory bounded for very long texts.
WINDOW_BYTES = 1 << 20


def gram_lengths(grams: np.ndarray) -> np.ndarray:
    """Return the length of each n-gram in bytes."""
    return grams >> LENGTH_SHIFT


def gram_suffixes(grams: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Truncate the n-grams to their last ``lengths`` bytes."""
    return lengths << LENGTH_SHIFT | grams & (1 << 8 * lengths) - 1


def gram_contexts(grams: np.ndarray) -> np.ndarray:
    """Return each n-gram's context by dropping its last byte."""
    return gram_lengths(grams) - 1 << LENGTH_SHIFT | (grams & _BYTES_MASK) >> 8


def gram_suffix_sql(gram: str, length: str) -> str:
    """Return the SQL expression equivalent to ``gram_suffixes``."""
    return f"((bigint({length}) << {LENGTH_SHIFT}) | ({gram} & ((1L << int(8 * ({length}))) - 1)))"


def gram_context_sql(gram: str) -> str:
    """Return the SQL expression equivalent to ``gram_contexts``."""
    return f"(((({gram} >> {LENGTH_SHIFT}) - 1) << {LENGTH_SHIFT}) | (({gram} & {_BYTES_MASK}) >> 8))"


def text_grams(texts: pa.Array, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per window, each byte's text index and its n-gram with up to ``order`` preceding bytes of that text."""
    content, sizes = utf8_bytes(texts)
    text_offsets = offsets(sizes)
    padded = np.concatenate([np.zeros(order, np.uint8), content])
    for start in range(0, len(content), WINDOW_BYTES):
        end = min(start + WINDOW_BYTES, len(content))
        grams = np.zeros(end - start, dtype=np.int64)
        for shift in range(order + 1):
            grams <<= 8
            grams |= padded[start + shift : end + shift]
        grams |= order + 1 << LENGTH_SHIFT
        text_indices = parent_indices(np.diff(np.clip(text_offsets, start, end)))
        positions = np.arange(start, end) - text_offsets[text_indices]
        prefix_indices = np.flatnonzero(positions < order)
        grams[prefix_indices] = gram_suffixes(
            grams[prefix_indices], positions[prefix_indices] + 1
        )
        yield text_indices, grams
