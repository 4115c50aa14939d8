"""Sample documents that resemble a target corpus, using importance resampling on hashed unigrams and bigrams.

This follows Xie, Santurkar, Ma and Liang, "Data selection for language models via importance resampling", 2023. The
first pass counts corpus and target features per hash bucket, and the second scores each text using the per-bucket log
ratios. Adding Gumbel noise to the weights gives a sample without replacement. The exact cutoff is then found by
distributed selection, so only the sampled rows are sorted. No text is shuffled.

Log ratios, weights and noise are fixed-point integers (natural log times 1,000), so summation order has no effect.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.llm.arrays import items, offsets, struct_array, utf8_bytes
from firmlake.llm.columns import make_text_udf, slice_text_batches, sanitize_text
from firmlake.llm.selection import key_to_struct, select_kth_key
from firmlake.llm.words import split_words
from firmlake.operators.joins import having_keys
from firmlake.operators.ordered import with_row_number
from firmlake.storage.scratch import stage

BUCKETS = 10_000
SCALE = 1_000

# Byte lookup table: lowercases ASCII letters, preserves digits and non-ASCII bytes, and maps all others to a space.
_WORD_BYTES = np.frombuffer(
    bytes(
        byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
    ).lower(),
    np.uint8,
)
_PRECOMPUTED_LENGTHS = 64
_SORT_KEY = ["shortfall", "id_order", "row_no"]


class NgramHasher:
    """Hashes word unigrams and bigrams into buckets using the CRC-32 of their UTF-8 bytes.

    Bigram strings are never materialized. CRC-32 is linear, so a bigram's checksum can be derived from its words'
    checksums and the second word's length: ``_carried[length, i, b]`` is the contribution of checksum byte ``i`` with
    value ``b`` after ``length`` more bytes.
    """

    def __init__(self, buckets: int = BUCKETS):
        self.buckets = buckets
        initial_crcs = [
            byte << shift for shift in (0, 8, 16, 24) for byte in range(256)
        ]
        paddings = map(bytes, range(_PRECOMPUTED_LENGTHS))
        shift_table = [
            [zlib.crc32(zeros, crc) ^ zlib.crc32(zeros) for crc in initial_crcs]
            for zeros in paddings
        ]
        self._carried = np.array(shift_table, np.uint32).reshape(
            _PRECOMPUTED_LENGTHS, 4, 256
        )

    def _joined(
        self, prefix_crc: np.ndarray, crc: np.ndarray | int, length: np.ndarray | int
    ) -> np.ndarray:
        for byte_index in range(4):
            crc = (
                crc
                ^ self._carried[length, byte_index, prefix_crc >> 8 * byte_index & 255]
            )
        return crc

    def of(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return (flattened bucket IDs, feature count per text) for unigrams and then for bigrams."""
        content, sizes = utf8_bytes(texts)
        buffers = pa.py_buffer(offsets(sizes).astype(np.int32)), pa.py_buffer(
            _WORD_BYTES[content]
        )
        words = split_words(pa.StringArray.from_buffers(len(texts), *buffers))
        vocabulary = items(words.distinct.cast(pa.binary()))
        unigram_crcs = np.fromiter(
            map(zlib.crc32, vocabulary), np.uint32, len(vocabulary)
        )[words.codes]

        has_previous_word = np.ones(len(unigram_crcs) + 1, dtype=bool)
        has_previous_word[offsets(words.counts)] = False
        second_indices = np.flatnonzero(has_previous_word)
        lengths = utf8_bytes(words.distinct)[1][words.codes[second_indices]]
        prefix_crcs = self._joined(
            unigram_crcs[second_indices - 1], zlib.crc32(b" "), 1
        )
        bigram_crcs = self._joined(
            prefix_crcs,
            unigram_crcs[second_indices],
            np.minimum(lengths, _PRECOMPUTED_LENGTHS - 1),
        )
        for i in np.flatnonzero(lengths >= _PRECOMPUTED_LENGTHS):
            bigram_crcs[i] = zlib.crc32(
                vocabulary[words.codes[second_indices[i]]], prefix_crcs[i]
            )
        return [
            (unigram_crcs % self.buckets, words.counts),
            (bigram_crcs % self.buckets, np.maximum(words.counts - 1, 0)),
        ]

    def counts(self, docs: DataFrame, text_col: str = "text") -> np.ndarray:
        """Count features per bucket across all texts. Each task pre-aggregates to one count per bucket."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(self.buckets, dtype=np.int64)
            for batch in slice_text_batches(batches):
                for buckets, _ in self.of(batch["text"]):
                    counts += np.bincount(buckets, minlength=self.buckets)
            yield pa.record_batch(
                {"bucket": np.flatnonzero(counts), "features": counts[counts > 0]}
            )

        partial_counts = docs.select(sanitize_text(text_col).alias("text")).mapInArrow(
            count_partition, "bucket bigint, features bigint"
        )
        bucket_counts = (
            partial_counts.groupBy("bucket")
            .agg(F.sum("features").alias("features"))
            .toArrow()
        )
        totals = np.zeros(self.buckets, dtype=np.int64)
        totals[bucket_counts["bucket"].to_numpy()] = bucket_counts[
            "features"
        ].to_numpy()
        return totals

    def weighed(self, text_col: Column | str, log_ratios: np.ndarray) -> Column:
        """Return a struct of ``n_words``, ``n_features`` and ``weight`` (floored mean log ratio, 0 if no features)."""

        def compute_weights(texts: pa.Array) -> pa.Array:
            (_, n_words), (_, n_bigrams) = ngrams = self.of(texts)
            total = sum(
                np.diff(offsets(log_ratios[buckets])[offsets(counts)])
                for buckets, counts in ngrams
            )
            n_features = n_words + n_bigrams
            return struct_array(
                n_words=n_words,
                n_features=n_features,
                weight=total // np.maximum(n_features, 1),
            )

        return make_text_udf(
            lambda: compute_weights,
            "struct<n_words: bigint, n_features: bigint, weight: bigint>",
        )(text_col)


def compute_log_ratios(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Compute each bucket's scaled target-to-corpus log probability ratio from its counts, with add-one smoothing."""
    ratios = (
        (target + 1.0)
        * float(corpus.sum() + len(corpus))
        / ((corpus + 1.0) * float(target.sum() + len(target)))
    )
    return np.array(
        [math.floor(SCALE * math.log(ratio)) for ratio in ratios], dtype=np.int64
    )


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Return Gumbel noise derived only from the seed and document ID, so that task retries are deterministic."""
    digest = F.sha2(F.concat_ws("", F.lit(f"{seed}:"), doc_id.cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(
        1 << 32
    )
    return F.floor(-SCALE * F.log(-F.log(uniform)))


def _with_ranks(scored: DataFrame, share: Fraction) -> DataFrame:
    candidates = scored.filter("eligible").select(*_SORT_KEY)
    null_rank = F.lit(None).cast("bigint")
    sample_size = math.floor(share * candidates.count())
    if not sample_size:
        return scored.withColumn("rank", null_rank)
    is_sampled = F.col("eligible") & (
        F.struct(*_SORT_KEY)
        <= key_to_struct(select_kth_key(candidates, sample_size), _SORT_KEY)
    )
    sampled = with_row_number(scored.filter(is_sampled), [], _SORT_KEY, "rank")
    return sampled.unionByName(scored.filter(~is_sampled).withColumn("rank", null_rank))


def resample(
    docs: DataFrame,
    target: DataFrame,
    share: Fraction = Fraction(1, 4),
    min_words: int = 20,
    seed: int = 7,
    buckets: int = BUCKETS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's integer ID, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``.

    A word is a run of digits, letters and non-ASCII characters, with ASCII letters lowercased. ``score`` is the weight
    plus Gumbel noise. Among documents with at least ``min_words`` words, the top ``share`` by score (rounded down) is
    sampled and ranked from 1, with ties broken by ascending ID. All other documents have a null rank.

    Null text is treated as empty, and texts are never truncated. Duplicate rows are counted, sampled and ranked
    separately. Null IDs all get the same noise and sort last in ties. An empty target is treated as a uniform
    distribution, and empty input produces empty output. Other columns are neither read nor returned, regardless of
    their names; use ``filter_sampled`` to retrieve the full rows.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"The share to draw must be from 0 to 1, not {share}.")
    hasher = NgramHasher(buckets)
    log_ratios = compute_log_ratios(
        hasher.counts(docs, text_col), hasher.counts(target, text_col)
    )
    weighted = docs.select(
        F.col(id_col).alias("id"), hasher.weighed(text_col, log_ratios).alias("weighed")
    )
    scored = weighted.select("id", "weighed.*").withColumn(
        "score", F.col("weight") + gumbel_noise(F.col("id"), seed)
    )
    sort_exprs = (
        -F.col("score"),
        F.coalesce("id", F.lit((1 << 63) - 1)),
        F.monotonically_increasing_id(),
    )
    keyed = scored.withColumns(
        dict(zip(_SORT_KEY, sort_exprs)) | {"eligible": F.col("n_words") >= min_words}
    )
    ranked = _with_ranks(stage(keyed), share)
    return ranked.select(
        F.col("id").alias(id_col), "n_words", "n_features", "weight", "score", "rank"
    )


def filter_sampled(
    docs: DataFrame, ranked: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Return the rows of ``docs`` whose ID has a non-null rank in ``ranked``, unchanged. Null IDs never match."""
    return having_keys(docs, ranked.filter("rank IS NOT NULL"), [id_col])
