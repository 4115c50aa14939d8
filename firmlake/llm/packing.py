"""Pack documents into training sequences so that each sequence contains similar documents.

Each document's hashed token counts are projected to a few dimensions, and the point's Hilbert curve index determines
its sort key (``place``). The documents are range-partitioned and sorted by that key, and their tokens are split into
sequences in that order. Texts are tokenised once and their ids shuffled once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.llm.arrays import random_numbers, struct_array
from firmlake.llm.columns import Kernel, map_rows, make_text_udf
from firmlake.llm.hilbert import hilbert_keys
from firmlake.llm.token_ids import TokenEncoder
from firmlake.operators.ordered import with_running_total
from firmlake.storage.scratch import stage

SEQUENCE_TOKENS = 2048
SHARD_SEQUENCES = 2048
# Shard size grows to stay within this count, which bounds the list of shard boundaries.
MAX_SHARDS = 200_000

DIMENSIONS, CELL_BITS = 5, 8

_BIN_BITS = 10
_TIE_BITS = 63 - DIMENSIONS * CELL_BITS
# The logistic function with this slope approximates the standard normal CDF.
_NORMAL_SLOPE = 1.702
# A word is looked up once per slice, so larger slices repeat less work.
_SLICE_BYTES = 4 << 20

_PIECE_INT_COLUMNS = (
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "curve_key",
)
_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        **dict.fromkeys(_PIECE_INT_COLUMNS, pa.int64()),
        "ids": pa.binary(),
    }
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "input_ids": pa.list_(pa.int32()),
        "piece_lengths": pa.list_(pa.int32()),
    }
)


def curve_keys(documents: list[np.ndarray]) -> np.ndarray:
    """Compute each document's Hilbert curve index from its token ids."""
    n_bins = 1 << _BIN_BITS
    hashed = ((ids * np.uint32(0x9E3779B9)) >> (32 - _BIN_BITS) for ids in documents)
    vectors = np.sqrt(
        [np.bincount(tokens, minlength=n_bins) for tokens in hashed], dtype=np.float32
    )
    # Mean-centre the vectors so that they reflect a text's topic more than its length.
    vectors -= vectors.mean(axis=1, keepdims=True)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    signs = (
        np.where(random_numbers(0, DIMENSIONS * n_bins) & 1, 1, -1)
        .astype(np.float32)
        .reshape(DIMENSIONS, n_bins)
    )
    points = np.stack(
        [(vectors * direction).sum(axis=1) for direction in signs], axis=1
    )
    cdf_values = 1 / (1 + np.exp(-_NORMAL_SLOPE * points))
    return hilbert_keys(
        np.minimum(cdf_values * (1 << CELL_BITS), (1 << CELL_BITS) - 1), CELL_BITS
    )


def _make_encode_kernel(definition: str, end: bytes) -> Kernel:
    encoder = TokenEncoder(definition)

    def encode(texts: pa.Array) -> pa.Array:
        encoded = encoder.encode(texts)
        keys = curve_keys([np.frombuffer(ids, encoder.dtype) for ids in encoded])
        return struct_array(
            curve_key=keys, ids=pa.array([ids + end for ids in encoded], pa.binary())
        )

    return encode


def _compute_shard_boundaries(
    encoded: DataFrame, length: int, shard_sequences: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split the curve into shards of similar token counts. Return each shard's first sort key and first sequence id."""
    total_tokens = encoded.agg(F.sum("doc_tokens")).first()[0] or 0
    shard_tokens = max(shard_sequences * length, total_tokens // MAX_SHARDS + 1)
    tokens_by_key = (
        encoded.groupBy("place")
        .agg(F.sum("doc_tokens").alias("tokens"))
        .withColumn("curve", F.lit(0))
    )
    running_totals = with_running_total(
        tokens_by_key, ["curve"], ["place"], "tokens", "so_far"
    )
    shards = running_totals.groupBy(F.expr(f"(so_far - tokens) div {shard_tokens}"))
    shard_stats = (
        shards.agg(F.min("place").alias("place"), F.sum("tokens").alias("tokens"))
        .toArrow()
        .sort_by("place")
    )
    sequence_counts = -(-shard_stats["tokens"].to_numpy() // length)
    return shard_stats["place"].to_numpy(), np.cumsum(sequence_counts) - sequence_counts


def _cut(
    along_curve: Iterator[tuple],
    first_sequences: list[int],
    length: int,
    dtype: np.dtype,
) -> Iterator[tuple]:
    for shard, documents in groupby(along_curve, itemgetter(0)):
        position = first_sequences[shard] * length
        for _, sort_key, doc_id, packed in documents:
            ids = np.frombuffer(packed, dtype).astype("<u4")
            start = 0
            while start < len(ids):
                sequence_id, offset = divmod(position, length)
                piece = ids[start : start + length - offset]
                yield doc_id, start, len(piece), len(
                    ids
                ), sequence_id, offset, sort_key >> _TIE_BITS, piece.tobytes()
                start += len(piece)
                position += len(piece)


def _assemble_sequences(
    pieces: Iterator[tuple], length: int, pad_id: int
) -> Iterator[tuple]:
    for sequence_id, sequence_pieces in groupby(
        pieces, itemgetter(_PIECE_SCHEMA.names.index("sequence_id"))
    ):
        parts = [np.frombuffer(piece[-1], "<i4") for piece in sequence_pieces]
        lengths = [len(part) for part in parts]
        yield sequence_id, np.concatenate(
            [*parts, np.full(length - sum(lengths), pad_id, np.int32)]
        ), lengths


class SequencePacker:
    """Tokenises documents, appends ``end_id`` to each, and packs them into sequences of ``length`` tokens.

    ``docs`` must have ``doc_id`` and ``text``; other columns are ignored. Every row is a document, including duplicates
    and rows with a null id. A null or empty text encodes to just ``end_id``, and a long one spans as many sequences as
    it needs. Documents in the same Hilbert cell, such as duplicates, are ordered by a hash of their id, so even a
    heavily skewed cell is spread across shards. Each shard has about ``shard_sequences`` sequences, of which only the
    last can be short. Sequences are numbered from 0 in curve order, regardless of input partitioning. Empty input
    produces no sequences.
    """

    def __init__(
        self,
        docs: DataFrame,
        tokenizer_file: str | Path,
        end_id: int,
        length: int = SEQUENCE_TOKENS,
        shard_sequences: int = SHARD_SEQUENCES,
    ):
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        dtype = TokenEncoder(definition).dtype
        kernel_factory = partial(
            _make_encode_kernel, definition, np.array([end_id], dtype).tobytes()
        )
        encode = make_text_udf(
            kernel_factory, "curve_key bigint, ids binary", _SLICE_BYTES
        )
        encoded = stage(
            docs.select(
                F.col("doc_id").cast("bigint"), encode("text").alias("tokens")
            ).selectExpr(
                f"(tokens.curve_key << {_TIE_BITS}) | pmod(xxhash64(doc_id), {1 << _TIE_BITS}) AS place",
                "doc_id",
                f"length(tokens.ids) div {dtype.itemsize} AS doc_tokens",
                "tokens.ids",
            )
        )
        lower_bounds, first_sequences = _compute_shard_boundaries(
            encoded, length, shard_sequences
        )

        @F.arrow_udf("int")
        def assign_shard(sort_keys: pa.Array) -> pa.Array:
            return pa.array(
                lower_bounds.searchsorted(sort_keys.to_numpy(), "right") - 1, pa.int32()
            )

        self._length = length
        self._cut = partial(
            _cut, first_sequences=first_sequences.tolist(), length=length, dtype=dtype
        )
        self._along_curve = (
            encoded.select(
                assign_shard("place").alias("shard"), "place", "doc_id", "ids"
            )
            .repartitionById(max(len(lower_bounds), 1), "shard")
            .sortWithinPartitions("place", "doc_id", "ids")
        )

    def pieces(self) -> DataFrame:
        """Return one row per piece, the contiguous span of a document that falls in one sequence.

        A piece covers ``length`` of the ``doc_tokens`` tokens of ``doc_id``, beginning at ``start``, and is located at
        ``offset`` in ``sequence_id``. ``ids`` holds its token ids as little-endian 32-bit integers, and ``curve_key``
        is the document's Hilbert cell.
        """
        return map_rows(self._along_curve, self._cut, _PIECE_SCHEMA)

    def sequences(self, pad_id: int = 0) -> DataFrame:
        """Return one row per sequence, with its padded ``input_ids`` and ``piece_lengths`` for an attention mask."""
        split_documents, length = self._cut, self._length
        return map_rows(
            self._along_curve,
            lambda documents: _assemble_sequences(
                split_documents(documents), length, pad_id
            ),
            _SEQUENCE_SCHEMA,
        )
