"""Hilbert curve indexing, where consecutive indices always map to adjacent cells."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``cells``. Coordinates have ``bits`` bits each, at most 63 in total.

    Uses the algorithm from Skilling, "Programming the Hilbert curve", 2004.
    """
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            should_invert = (axis >> level) & 1 == 1
            swap_mask = np.where(should_invert, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(should_invert, low_mask, swap_mask)
            axis ^= swap_mask

    # The interleaved coordinate bits now form the Gray code of the Hilbert index.
    keys = np.zeros(len(cells), dtype=np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (keys ^ (axis >> level)) & 1
    return keys
