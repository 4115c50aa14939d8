"""Array-backed SentencePiece vocabulary with a sorted hash index and validity checks for adjacent pieces."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
from sentencepiece import SentencePieceProcessor

from firmlake.llm.arrays import GOLDEN_RATIO

SPACE_MARK = "▁"

# Protobuf field numbers and enum values in the model file.
_TRAINER_SPEC, _MODEL_TYPE = 2, 3
_UNIGRAM, _BPE = 1, 2
_USER_DEFINED_SYMBOLS = 31
# An unknown character scores this much below the least likely piece.
_UNKNOWN_PENALTY = 10
_DIRECTORY_SHIFT = 64 - 19


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1


def _fields(message: bytes) -> dict[int, int | bytes]:
    """Parse a protobuf message, keeping each field's last value. The library doesn't expose the model type."""
    fields, pos = {}, 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        fixed_size = {1: 8, 5: 4}.get(tag & 7)
        value, pos = (fixed_size, pos) if fixed_size else _read_varint(message, pos)
        fields[tag >> 3], pos = (
            (message[pos : pos + value], pos + value) if tag & 7 else (value, pos)
        )
    return fields


def iter_bpe_merges(
    text: str, scores: Mapping[str, float]
) -> Iterator[tuple[list[str], float]]:
    """Yield the symbols before each BPE merge of ``text`` with the merge's score, then the final symbols with -inf."""
    symbols = list(text)
    while True:
        pair_scores = [
            scores.get(left + right, -math.inf) for left, right in pairwise(symbols)
        ]
        best_score = max(pair_scores, default=-math.inf)
        yield symbols, best_score
        if best_score == -math.inf:
            return
        i = pair_scores.index(best_score)
        symbols = [*symbols[:i], symbols[i] + symbols[i + 1], *symbols[i + 2 :]]


def extended(hashes: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    """Extend each rolling hash by one character. The empty string's hash is 0."""
    return (hashes + (code_points + 1)) * GOLDEN_RATIO


class Vocabulary:
    """The pieces of a unigram or BPE model, with space markers replaced by spaces.

    A unigram model's best path has the highest sum of ``scores``. A BPE model's scores are merge priorities instead,
    and its encoding is the unique path on which no merge crosses a piece boundary (Berglund and van der Merwe,
    "Formalizing BPE tokenization", 2023). For BPE, all ``scores`` are 0 and ``may_follow`` rules out other paths.
    """

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        spec = _fields(_fields(model).get(_TRAINER_SPEC, b""))
        if (
            spec.get(_MODEL_TYPE, _UNIGRAM) not in (_UNIGRAM, _BPE)
            or _USER_DEFINED_SYMBOLS in spec
        ):
            raise ValueError(
                "Only unigram and BPE models without user-defined symbols are supported."
            )
        all_ids = list(range(processor.get_piece_size()))
        special_mask = map(
            any,
            zip(
                processor.is_control(all_ids),
                processor.is_byte(all_ids),
                processor.is_unknown(all_ids),
            ),
        )

        self.is_bpe = spec.get(_MODEL_TYPE) == _BPE
        self.unknown = processor.unk_id()
        self.pieces = [
            piece.replace(SPACE_MARK, " ") for piece in processor.id_to_piece(all_ids)
        ]
        self.ids = {
            self.pieces[piece_id]: piece_id
            for piece_id, is_special in enumerate(special_mask)
            if not is_special
        }
        if any(" " in piece.lstrip(" ") for piece in self.ids):
            raise ValueError(
                "Only models whose pieces stay within a word are supported."
            )
        byte_ids = processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        self.byte_ids = (
            None if self.unknown in byte_ids else np.array(byte_ids, dtype=np.int32)
        )

        self.scores = np.array(processor.get_score(all_ids), dtype=np.float32)
        self.priorities = dict(
            zip(self.ids, self.scores[list(self.ids.values())].tolist())
        )
        self.scores[self.unknown] = min(self.priorities.values()) - _UNKNOWN_PENALTY
        self.lengths = np.array([len(piece) for piece in self.pieces])
        self.lengths[self.unknown] = 1
        self.longest = max(map(len, self.ids))
        if self.is_bpe:
            self.scores[:] = 0
            self._trace_merges()
        self._sort_keys()

    def _trace_merges(self) -> None:
        """Record each piece's merge scores and first and last symbols per step, and drop unreachable pieces."""
        shape = len(self.pieces), self.longest
        self._next_merge = np.full(shape, -np.inf, dtype=np.float32)
        self._first_symbol, self._last_symbol = np.full(
            (2, *shape), self.unknown, dtype=np.int32
        )
        for piece, piece_id in list(self.ids.items()):
            states, scores = zip(*iter_bpe_merges(piece, self.priorities))
            if len(states[-1]) > 1:
                del self.ids[piece]
                continue
            self._next_merge[piece_id, : len(states)] = scores
            self._first_symbol[piece_id, : len(states)] = [
                self.ids[symbols[0]] for symbols in states
            ]
            self._last_symbol[piece_id, : len(states)] = [
                self.ids[symbols[-1]] for symbols in states
            ]

    def _sort_keys(self) -> None:
        piece_ids = np.array(list(self.ids.values()), dtype=np.int32)
        code_points = (
            np.array(list(self.ids), dtype=f"U{self.longest}")
            .view(np.uint32)
            .reshape(len(piece_ids), -1)
        )
        self._hashes = np.zeros(len(self.pieces), dtype=np.uint64)
        for pos, column in enumerate(code_points.T):
            has_char = self.lengths[piece_ids] > pos
            self._hashes[piece_ids[has_char]] = extended(
                self._hashes[piece_ids[has_char]], column[has_char]
            )
        self._powers = GOLDEN_RATIO ** self.lengths.astype(np.uint64)

        sorted_ids = piece_ids[np.argsort(self._hashes[piece_ids])]
        self._keys = np.append(self._hashes[sorted_ids], np.iinfo(np.uint64).max)
        self._key_ids = np.append(sorted_ids, np.int32(-1))
        prefixes = (
            np.arange(1 << (64 - _DIRECTORY_SHIFT), dtype=np.uint64) << _DIRECTORY_SHIFT
        )
        self._directory = self._keys.searchsorted(prefixes).astype(np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the piece id for each hash, or -1. The high bits select where to start scanning the sorted keys."""
        positions = self._directory.take(
            (hashes >> _DIRECTORY_SHIFT).view(np.int64)
        ).astype(np.intp)
        pending = np.flatnonzero(self._keys.take(positions) < hashes)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._keys[positions[pending]] < hashes[pending]]
        return np.where(
            self._keys.take(positions) == hashes, self._key_ids.take(positions), -1
        )

    def may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE encodes each pair's concatenated text as exactly those two pieces.

        Replays both pieces' merges in priority order, leftmost first on ties, and checks at each step whether the
        symbols on either side of the boundary would merge instead.
        """
        allowed = np.ones(len(left), dtype=bool)
        pairs = np.flatnonzero((left != self.unknown) & (right != self.unknown))
        left_step = left[pairs] * self.longest
        right_step = right[pairs] * self.longest
        while len(pairs):
            left_symbol = self._last_symbol.take(left_step)
            right_symbol = self._first_symbol.take(right_step)
            merged_ids = self.find(
                self._hashes[left_symbol] * self._powers[right_symbol]
                + self._hashes[right_symbol]
            )
            # A piece's priority is the score of its final merge.
            boundary_score = np.where(
                merged_ids < 0,
                -np.inf,
                self._next_merge[merged_ids, self.lengths[merged_ids] - 2],
            )
            left_score = self._next_merge.take(left_step)
            right_score = self._next_merge.take(right_step)
            crosses_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            allowed[pairs[crosses_boundary]] = False
            active = ~crosses_boundary & (np.maximum(left_score, right_score) > -np.inf)
            left_first = (left_score >= right_score)[active]
            pairs = pairs[active]
            left_step = left_step[active] + left_first
            right_step = right_step[active] + ~left_first
        return allowed
