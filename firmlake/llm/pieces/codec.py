"""Column functions that encode text to SentencePiece ids and decode them back. Neither needs a shuffle."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from firmlake.llm.arrays import items, list_array, offsets, slices_by_size, struct_array
from firmlake.llm.columns import Kernel, make_text_udf
from firmlake.llm.pieces.viterbi import ViterbiEncoder
from firmlake.llm.pieces.vocabulary import SPACE_MARK, Vocabulary
from firmlake.llm.words import WordCache, TokenizedTexts

_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")
_MAX_IDS_PER_BATCH = 1 << 18


def _split_before_spaces(texts: list[bytes]) -> TokenizedTexts:
    """Split the texts before each run of spaces. No piece crosses such a boundary."""
    joined = b"".join(texts)
    text_offsets = offsets(np.array([len(text) for text in texts]))
    is_space = np.frombuffer(joined, np.uint8) == ord(" ")
    is_boundary = np.zeros(len(joined) + 1, dtype=bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(joined)
    )
    encoded = words.dictionary_encode()
    return TokenizedTexts(
        np.diff(word_offsets.searchsorted(text_offsets)),
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )


def _make_encode_kernel(model: bytes, vocabulary: Vocabulary) -> Kernel:
    normalize = SentencePieceProcessor(model_proto=model).normalize
    cache = WordCache(ViterbiEncoder(vocabulary).encode)

    def encode(texts: pa.Array) -> pa.Array:
        words = _split_before_spaces(
            [normalize(text).replace(SPACE_MARK, " ").encode() for text in items(texts)]
        )
        encoded = words.joined(cache.encode(words.distinct))
        ids = np.frombuffer(b"".join(encoded), np.int32)
        return list_array(
            ids, np.array([len(packed) // ids.itemsize for packed in encoded])
        )

    return encode


def _spellings(processor: SentencePieceProcessor) -> pa.Array:
    """Return the decoded bytes of every piece, indexed by id."""

    def decode_piece(piece_id: int) -> bytes:
        piece = processor.id_to_piece(piece_id)
        if processor.is_byte(piece_id):
            return bytes.fromhex(piece[3:5])
        if processor.is_control(piece_id) or processor.is_unknown(piece_id):
            return processor.decode([piece_id]).encode()
        return piece.replace(SPACE_MARK, " ").encode()

    return pa.array(map(decode_piece, range(processor.get_piece_size())), pa.binary())


def _text(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("\ufffd", raw.decode(errors="surrogateescape"))


def _make_decode_kernel(model: bytes) -> Kernel:
    processor = SentencePieceProcessor(model_proto=model)
    piece_bytes = _spellings(processor)
    unk_id = processor.unk_id()
    # The normaliser may prepend a space marker (the dummy prefix). Control pieces decode to nothing, so strip the
    # prefix from the first non-empty piece.
    adds_dummy_prefix = processor.normalize("a").startswith(SPACE_MARK)
    pieces = processor.id_to_piece(list(range(len(piece_bytes))))
    prefix_lengths = np.array(
        [adds_dummy_prefix and piece.startswith(SPACE_MARK) for piece in pieces],
        dtype=int,
    )
    is_nonempty = pc.binary_length(piece_bytes).to_numpy() > 0

    def decode(id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(unk_id).to_numpy()
        valid_ids = np.where((ids >= 0) & (ids < len(piece_bytes)), ids, unk_id)
        counts = id_lists.value_lengths().to_numpy()
        nonempty = np.flatnonzero(is_nonempty[valid_ids])
        first_ids = np.append(valid_ids[nonempty], unk_id)[
            nonempty.searchsorted(offsets(counts)[:-1])
        ]
        joined = items(
            pc.binary_join(list_array(piece_bytes.take(valid_ids), counts), b"")
        )
        return pa.array(
            [_text(raw[skip:]) for raw, skip in zip(joined, prefix_lengths[first_ids])],
            pa.string(),
        )

    return decode


def _make_round_trip_kernel(
    start_encoding: Callable[[], Kernel], spell: Kernel
) -> Kernel:
    encode = start_encoding()

    def check_round_trip(texts: pa.Array) -> pa.Array:
        ids = encode(texts)
        return struct_array(ids=ids, round_trip=pc.equal(spell(ids), texts))

    return check_round_trip


class PieceCodec:
    """Encodes and decodes text with a unigram or BPE model, matching the SentencePiece library's output.

    The library only loads the model and normalises text; ``ViterbiEncoder`` does the segmentation. The model is
    serialised with the tasks, so executors don't need the file. All functions are row-wise, so empty input produces
    empty output.
    """

    def __init__(self, model_file: str | Path):
        self._model = Path(model_file).read_bytes()

    def encode(self, text: Column | str) -> Column:
        """Encode text to ids, with no limit on text or word length. Null or empty text gives an empty array."""
        return make_text_udf(
            partial(_make_encode_kernel, self._model, Vocabulary(self._model)),
            "array<int>",
        )(text)

    def encode_checked(self, text: Column | str) -> Column:
        """Return a struct of the ``ids`` and a ``round_trip`` flag that is true if they decode to the exact input."""
        encode_factory = partial(
            _make_encode_kernel, self._model, Vocabulary(self._model)
        )
        round_trip_factory = partial(
            _make_round_trip_kernel, encode_factory, _make_decode_kernel(self._model)
        )
        return make_text_udf(round_trip_factory, "ids array<int>, round_trip boolean")(
            text
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode ids to text. Encoded text decodes to the normalised original, with any ``▁`` as a space.

        A null or empty array decodes to an empty string. Null and out-of-vocabulary ids decode as the unknown piece,
        and invalid UTF-8 bytes as U+FFFD.
        """
        decode_kernel = _make_decode_kernel(self._model)

        @F.arrow_udf("string")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                for row_slice in slices_by_size(
                    id_lists.value_lengths().to_numpy(), _MAX_IDS_PER_BATCH
                ):
                    yield decode_kernel(id_lists[row_slice])

        return decode(F.coalesce(ids, F.array()))
