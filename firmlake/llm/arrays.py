"""NumPy helpers for ragged arrays, stored as a flat array of values and an element count per list."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])``."""
    return np.repeat(starts - offsets(counts)[:-1], counts) + np.arange(counts.sum())


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run-length encode an array, returning the value and length of each run."""
    is_run_start = np.ones(len(values), dtype=bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return values[starts], np.diff(starts, append=len(values))


def slices_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into consecutive slices, each exceeding ``target_size`` by at most the size of its last row."""
    _, counts = runs(offsets(sizes)[:-1] // target_size)
    return (slice(start, end) for start, end in pairwise(offsets(counts).tolist()))


def list_array(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and per-list counts."""
    return pa.ListArray.from_arrays(offsets(counts).astype(np.int32), values)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build an Arrow struct array with one field per keyword argument."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def items(column: pa.Array) -> np.ndarray:
    """Convert an Arrow array to NumPy. Strings become ``str``, binary values ``bytes``, and lists NumPy arrays."""
    return column.to_numpy(zero_copy_only=False)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null strings, and each string's byte length."""
    binary_array = texts.cast(pa.large_binary())
    _, byte_offsets, data = binary_array.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ], np.diff(byte_offsets)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to uint64 values."""
    values = values + GOLDEN_RATIO
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def random_numbers(seed: int, count: int) -> np.ndarray:
    """Generate seeded pseudorandom uint64 values that are reproducible across machines and NumPy versions."""
    return splitmix64_mix(
        splitmix64_mix(np.array([seed], dtype=np.uint64))
        + np.arange(count, dtype=np.uint64)
    )
