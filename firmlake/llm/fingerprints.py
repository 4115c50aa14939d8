"""Document fingerprints using consistent weighted sampling (weighted MinHash).

A text is a bag of terms weighted by term frequency. Two fingerprints match in each sample with a probability equal to
the bags' generalised Jaccard similarity: the sum of the minimum weights over the sum of the maximum weights (Ioffe,
"Improved consistent sampling, weighted minhash and L1 sketching", 2010). Fingerprinting needs no shuffle.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from firmlake.llm.arrays import (
    splitmix64_mix,
    offsets,
    parent_indices,
    random_numbers,
    runs,
)
from firmlake.llm.columns import make_text_udf
from firmlake.llm.words import split_words, hash_strings

SAMPLES = 64

_DIGITS_PER_SAMPLE = 8
_UNIFORMS = 5
# Scales an odd 32-bit integer into the open interval (0, 1), even after rounding.
_TO_UNIT = np.float32(2.0**-32 * (1 - 2.0**-23))
_LEVEL_STEP = np.uint32(0x9E3779B9)
# Each (term, weight) pair is sampled once per slice, so larger slices repeat less work.
_SLICE_BYTES = 4 << 20


def _weighted_term_bags(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (term hash, weight) pairs, the texts' indices into them, and the pair count per text."""
    words = split_words(pc.utf8_lower(texts))
    entries, weights = runs(np.sort(parent_indices(words.counts) << 32 | words.codes))
    pair_indices, pairs = pd.factorize(weights << 32 | entries & 0xFFFFFFFF)
    term_hashes = hash_strings(words.distinct)[pairs & 0xFFFFFFFF]
    return (
        term_hashes,
        pairs >> 32,
        pair_indices,
        np.bincount(entries >> 32, minlength=len(texts)),
    )


def _sample_weighted_terms(
    uniforms: np.ndarray, log_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each weighted term's rank and quantised weight level. The term with the lowest rank is sampled."""
    step, scale = -np.log(uniforms[0] * uniforms[1]), -np.log(
        uniforms[2] * uniforms[3]
    )  # Both are Gamma(2, 1).
    shift = uniforms[4]
    level = np.floor(log_weights / step + shift)
    return scale * np.exp(step * (shift - level - 1)), level.astype(np.uint32)


def _compute_fingerprints(texts: pa.Array, samples: int, seed: int) -> pa.Array:
    term_hashes, weights, pair_indices, counts = _weighted_term_bags(texts)
    log_weights = np.log(weights).astype(np.float32)
    # The random numbers depend only on the term, the sample index and the seed, which makes sampling consistent.
    bases = (
        splitmix64_mix(term_hashes + random_numbers(seed, _UNIFORMS)[:, None]).astype(
            np.uint32
        )
        | 1
    )
    multipliers = (
        random_numbers(seed + 1, samples * _UNIFORMS)
        .astype(np.uint32)
        .reshape(samples, _UNIFORMS, 1)
        | 1
    )
    term_ids = term_hashes.astype(np.uint32)

    non_empty = counts > 0
    starts = offsets(counts)[:-1][non_empty]
    signatures = np.zeros((len(texts), samples), dtype=">u4")
    for sample, multiplier in enumerate(multipliers):
        rank, level = _sample_weighted_terms(
            (bases * multiplier).astype(np.float32) * _TO_UNIT, log_weights
        )
        # Positive floats sort like their bit patterns, so the minimum's low 32 bits encode the sampled term and level.
        packed = rank.view(np.uint32).astype(np.uint64) << 32 | (
            term_ids + level * _LEVEL_STEP
        )
        signatures[non_empty, sample] = (
            np.minimum.reduceat(packed.take(pair_indices), starts) & 0xFFFFFFFF
        )
    return pa.array(
        [signature.tobytes().hex() for signature in signatures], pa.string()
    )


def fingerprint(text: Column | str, samples: int = SAMPLES, seed: int = 0) -> Column:
    """Compute the text's fingerprint, encoded as eight hex digits per sample.

    All lowercased words are used as terms, with no length limit. Identical texts have identical fingerprints. A text
    that is null or has no words gets all zeros. Rows are processed independently, so empty input gives empty output.
    """
    kernel = partial(_compute_fingerprints, samples=samples, seed=seed)
    return make_text_udf(lambda: kernel, "string", _SLICE_BYTES)(text)


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the similarity of two texts as the fraction of matching samples in their fingerprints."""
    left, right = left.cast("binary"), right.cast("binary")
    starts = F.sequence(F.lit(1), F.length(left), F.lit(_DIGITS_PER_SAMPLE))

    def samples_match(start: Column) -> Column:
        return F.substring(left, start, _DIGITS_PER_SAMPLE) == F.substring(
            right, start, _DIGITS_PER_SAMPLE
        )

    return F.when(
        right.isNotNull(),
        F.array_size(F.filter(starts, samples_match)) / F.array_size(starts),
    )
