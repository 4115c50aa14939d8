"""Batched Viterbi search for the best segmentation of each word into pieces."""

from __future__ import annotations

import math
from collections import deque
from functools import lru_cache
from itertools import pairwise

import numpy as np

from firmlake.llm.arrays import offsets
from firmlake.llm.pieces.vocabulary import Vocabulary, extended, iter_bpe_merges

# A vectorised step costs about the same for one word as for many. Words longer than this many characters are batched
# only if more than this many words reach their length.
_MIN_BATCH_SIZE = 48
_PAIR_CACHE_SIZE = 1_000_003


class ViterbiEncoder:
    """Encodes words, tracking the best score at each character and, as a backpointer, the piece that ends there."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._verdicts = np.full(_PAIR_CACHE_SIZE, -1)

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Call ``Vocabulary.may_follow`` through a direct-mapped pair cache. An entry's lowest bit is its result."""
        pairs = left.astype(np.int64) << 24 | right
        slots = pairs % _PAIR_CACHE_SIZE
        entries = self._verdicts.take(slots)
        misses = np.flatnonzero(entries >> 1 != pairs)
        uncached, inverse = np.unique(pairs[misses], return_inverse=True)
        entries[misses] = (
            uncached << 1
            | self._vocabulary.may_follow(uncached >> 24, uncached & 0xFFFFFF)
        )[inverse]
        self._verdicts[slots[misses]] = entries[misses]
        return entries & 1 == 1

    def _advance_together(
        self, code_points: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Compute backpointers for words sorted longest first. Each step advances all unfinished words."""
        vocabulary = self._vocabulary
        backpointers = np.zeros(len(code_points), dtype=np.int32)
        best_scores = np.zeros(len(code_points), dtype=np.float32)
        hashes = np.zeros((0, len(starts)), dtype=np.uint64)
        for step in range(lengths.max(initial=0)):
            positions = starts[: np.count_nonzero(lengths > step)] + step
            # Row r holds the hash of the r + 1 characters ending at each word's current position.
            prev_hashes = hashes[: vocabulary.longest - 1, : len(positions)]
            hashes = extended(
                np.vstack([np.zeros(len(positions), dtype=np.uint64), prev_hashes]),
                code_points[positions],
            )
            candidates = vocabulary.find(hashes.ravel()).reshape(hashes.shape)
            candidates[0, candidates[0] < 0] = vocabulary.unknown

            rows, word_indices = np.nonzero(candidates >= 0)
            piece_ids = candidates[rows, word_indices]
            scores = vocabulary.scores[piece_ids]
            non_initial = slice(rows.searchsorted(step))
            prev_ends = positions[word_indices[non_initial]] - rows[non_initial] - 1
            scores[non_initial] += best_scores[prev_ends]
            if vocabulary.is_bpe:
                scores[non_initial][
                    ~self._may_follow(backpointers[prev_ends], piece_ids[non_initial])
                ] = -np.inf

            path_scores = np.full(candidates.shape, -np.inf, dtype=np.float32)
            path_scores[rows, word_indices] = scores
            longest_best = len(path_scores) - 1 - path_scores[::-1].argmax(
                axis=0
            ), np.arange(len(positions))
            backpointers[positions], best_scores[positions] = (
                candidates[longest_best],
                path_scores[longest_best],
            )
        return backpointers

    def _advance_alone(self, word: str) -> list[int]:
        """Compute backpointers with the same recurrence for a single word that is too long to batch."""
        vocabulary = self._vocabulary

        @lru_cache(maxsize=1 << 16)
        def may_follow(left: int, right: int) -> bool:
            if not vocabulary.is_bpe or vocabulary.unknown in (left, right):
                return True
            pair = [vocabulary.pieces[left], vocabulary.pieces[right]]
            return (
                deque(iter_bpe_merges("".join(pair), vocabulary.priorities), maxlen=1)[
                    0
                ][0]
                == pair
            )

        backpointers = [vocabulary.unknown]
        best_scores = [np.float32(0)]
        for end in range(1, len(word) + 1):
            best_id = vocabulary.unknown
            best_score = -math.inf
            for start in range(max(0, end - vocabulary.longest), end):
                piece_id = vocabulary.ids.get(
                    word[start:end], vocabulary.unknown if start == end - 1 else None
                )
                if piece_id is not None and may_follow(backpointers[start], piece_id):
                    score = best_scores[start] + vocabulary.scores[piece_id]
                    if score > best_score:
                        best_id, best_score = piece_id, score
            backpointers.append(best_id)
            best_scores.append(best_score)
        return backpointers[1:]

    def _piece_ends(
        self, backpointers: np.ndarray, word_offsets: np.ndarray
    ) -> np.ndarray:
        """Backtrack from the end of each word and return a mask of the positions where pieces end."""
        is_end = np.zeros(len(backpointers), dtype=bool)
        starts = word_offsets[:-1]
        positions = word_offsets[1:] - 1
        while len(positions):
            is_end[positions] = True
            positions = positions - self._vocabulary.lengths[backpointers[positions]]
            starts, positions = (
                starts[positions >= starts],
                positions[positions >= starts],
            )
        return is_end

    def encode(self, words: list[str]) -> list[bytes]:
        """Return each word's ids as packed 32-bit integers. Words must be non-empty."""
        vocabulary = self._vocabulary
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4")
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        word_offsets = offsets(lengths)
        longest_first = np.argsort(-lengths)
        length_cutoff = lengths[
            longest_first[_MIN_BATCH_SIZE : _MIN_BATCH_SIZE + 1]
        ].max(initial=_MIN_BATCH_SIZE)
        unbatched, batched = np.split(
            longest_first, [np.count_nonzero(lengths > length_cutoff)]
        )
        backpointers = self._advance_together(
            code_points, word_offsets[batched], lengths[batched]
        )
        for i in unbatched:
            backpointers[word_offsets[i] : word_offsets[i + 1]] = self._advance_alone(
                words[i]
            )

        is_end = self._piece_ends(backpointers, word_offsets)
        unk_positions = np.flatnonzero(is_end & (backpointers == vocabulary.unknown))
        counts = is_end.astype(np.int64)
        if vocabulary.byte_ids is None:
            counts[
                np.setdiff1d(
                    unk_positions[1:][np.diff(unk_positions) == 1], word_offsets
                )
            ] = 0  # Merge consecutive unknowns.
            ids = np.repeat(backpointers, counts)
        else:
            counts[unk_positions] = np.searchsorted(
                [0, 0x80, 0x800, 0x10000], code_points[unk_positions], "right"
            )
            ids = np.repeat(backpointers, counts)
            fallback_bytes = (
                code_points[unk_positions].tobytes().decode("utf-32-le").encode()
            )
            ids[ids == vocabulary.unknown] = vocabulary.byte_ids[
                np.frombuffer(fallback_bytes, np.uint8)
            ]
        packed = ids.tobytes()
        return [
            packed[start:end]
            for start, end in pairwise(
                (offsets(counts)[word_offsets] * ids.itemsize).tolist()
            )
        ]
