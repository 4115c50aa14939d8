"""Split Arrow batches of strings into chunks of a few megabytes. These helpers run on executors.

This limits memory use, since a task holds several copies of its input: raw, parsed or formatted, and as output.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc

MAX_BATCH_BYTES = 4 << 20


def portions(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of at most ``MAX_BATCH_BYTES`` covering all rows in order. An oversized row gets its own slice."""
    start = chunk_bytes = 0
    for index, row_bytes in enumerate(pc.binary_length(texts).to_pylist()):
        chunk_bytes += row_bytes or 0
        if chunk_bytes > MAX_BATCH_BYTES and index > start:
            yield slice(start, index)
            start, chunk_bytes = index, row_bytes or 0
    if start < len(texts):
        yield slice(start, len(texts))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split each batch by the byte size of its string ``column``, using ``portions``."""
    return (
        batch[row_slice] for batch in batches for row_slice in portions(batch[column])
    )
