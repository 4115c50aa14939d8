"""Column helpers for running text kernels as Arrow UDFs and avoiding name collisions with input columns."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from firmlake.llm.arrays import items, slices_by_size

Kernel = Callable[..., pa.Array]

SLICE_BYTES = 1 << 20
_BYTES_PER_ROW = 64
_MAX_BATCH_ROWS = 256
_MAX_BATCH_BYTES = 4 << 20


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def sanitize_text(text: Column | str) -> Column:
    """Make text safe for Python by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(null_to_empty(text))


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``SLICE_BYTES`` in the ``text`` column."""
    for batch in batches:
        for row_slice in slices_by_size(
            pc.binary_length(batch["text"]).to_numpy() + _BYTES_PER_ROW, SLICE_BYTES
        ):
            yield batch[row_slice]


def text_digest(text: Column | str) -> Column:
    """Return the first 16 bytes of the text's SHA-256 hash."""
    return F.substring(F.unhex(F.sha2(null_to_empty(text), 256)), 1, 16)


def _release_memory() -> None:
    """Release unused memory. Python workers are reused across tasks and would otherwise retain each allocator's peak."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def make_text_udf(
    kernel_factory: Callable[[], Kernel],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that takes a text column and any additional columns.

    Each task calls ``kernel_factory`` once. The kernel receives whole rows, about ``slice_bytes`` of text at a time, to
    bound its memory usage. Null text is replaced with an empty string and invalid UTF-8 with U+FFFD.
    """

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel, bytes_processed = None, 0
        for batch in batches:
            kernel = kernel or kernel_factory()
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in slices_by_size(
                pc.binary_length(columns[0]).to_numpy() + _BYTES_PER_ROW, slice_bytes
            ):
                yield kernel(*(column[row_slice] for column in columns))
                bytes_processed += columns[0][row_slice].nbytes
        del kernel
        if bytes_processed > SLICE_BYTES:
            _release_memory()

    # Kernels are deterministic, but marking the UDF nondeterministic stops the optimizer re-evaluating it per filter.
    udf = F.arrow_udf(apply_kernel, return_type).asNondeterministic()
    return lambda text, *extra_columns: udf(sanitize_text(text), *extra_columns)


def _iter_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _MAX_BATCH_ROWS):
            columns = batch.slice(start, _MAX_BATCH_ROWS).columns
            yield from zip(
                *(
                    column.to_pylist() if column.null_count else items(column).tolist()
                    for column in columns
                )
            )


def _batch_rows(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[list[tuple]]:
    """Batch rows, flushing at ``_MAX_BATCH_ROWS`` or once string and binary values reach ``_MAX_BATCH_BYTES``."""
    variable_width_indices = [
        index
        for index, dtype in enumerate(schema.types)
        if dtype in (pa.string(), pa.binary())
    ]
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        for index in variable_width_indices:
            batch_bytes += len(row[index] or "")
        if len(batch) == _MAX_BATCH_ROWS or batch_bytes >= _MAX_BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: pa.Schema
) -> DataFrame:
    """Stream each partition through ``func`` as tuples, using Arrow batches. List values arrive as NumPy arrays."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _batch_rows(func(_iter_tuples(batches)), schema):
            yield pa.record_batch(
                [pa.array(*column) for column in zip(zip(*rows), schema.types)],
                schema=schema,
            )

    return df.mapInArrow(map_batches, from_arrow_schema(schema))


def pack_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct to avoid name collisions, and add ``columns`` alongside it."""
    return df.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in columns.items()),
    )


def unpack_row(df: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns packed by ``pack_row`` and add ``results``, replacing columns with the same name."""
    row = F.col("row")
    for name, value in results.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def task_count(df: DataFrame) -> int:
    """Return an explicit partition count for small but expensive rows, which Spark would otherwise over-coalesce."""
    spark = df.sparkSession
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
