"""Convert texts to sets of hashed word shingles and fixed-size MinHash sketches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from firmlake.llm.arrays import list_array, offsets, random_numbers, runs
from firmlake.llm.words import split_words, hash_strings, hash_windows

SKETCH_TOKENS = 128


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    return hash_windows(hash_strings(words.distinct)[words.codes], words.counts, width)


def shingle_sets(texts: pa.Array, width: int) -> pa.Array:
    """Return each text's distinct hashed shingles of ``width`` words. A shorter or empty text yields one shingle."""
    hashes, counts = _hash_shingles(texts, width)
    sets = [
        runs(np.sort(text_hashes))[0]
        for text_hashes in np.split(hashes.view(np.int64), offsets(counts)[1:-1])
    ]
    return list_array(
        np.concatenate(sets), np.array([len(shingles) for shingles in sets])
    )


def sketches(texts: pa.Array, width: int, seed: int) -> pa.Array:
    """Return each text's MinHash sketch as 16-bit tokens. Token match probability equals the Jaccard similarity."""
    hashes, counts = _hash_shingles(texts, width)
    odd_hashes = hashes.astype(np.uint32) | 1
    starts = offsets(counts)[:-1]
    multipliers = random_numbers(seed, SKETCH_TOKENS).astype(np.uint32) | 1
    min_hashes = np.stack(
        [
            np.minimum.reduceat(odd_hashes * multiplier, starts)
            for multiplier in multipliers
        ],
        axis=1,
    )
    return pa.array(
        [sketch.tobytes() for sketch in (min_hashes >> 1).astype("<u2")], pa.binary()
    )


def sketch_matrix(packed_sketches: list[bytes] | np.ndarray) -> np.ndarray:
    """Unpack binary sketches into a token matrix with one row per sketch."""
    return np.frombuffer(b"".join(packed_sketches), "<u2").reshape(-1, SKETCH_TOKENS)
