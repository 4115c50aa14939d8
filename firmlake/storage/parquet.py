"""Read and write named Parquet tables in an output folder. A job overwrites only its own tables."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmlake.functions.nested import quoted
from firmlake.storage import files

# Spark's Parquet reader allocates about 20 bytes per cell in a batch, whether or not the cell is populated.
BATCH_CELLS = 1 << 22

_READER_BATCH_SIZE_KEY = "spark.sql.parquet.columnarReaderBatchSize"
_SPARK_OUTPUT_PATTERN = re.compile(r"part-|[_.]|\w+=")
_PARTIAL = "_PARTIAL"


def table_path(folder: str, name: str) -> str:
    """Return the path of the table ``name``."""
    return f"{folder}/{name}.parquet"


def _read_with_batch_size(
    spark: SparkSession, path: str, schema: StructType, rows: int
) -> DataFrame:
    """Read Parquet with a reader batch size of ``rows``.

    A scan uses the batch size of the session that created it, so it is created in a separate session and shared
    through a global temp view.
    """
    reader_session = spark.newSession()
    view_name = f"table_{uuid.uuid4().hex}"
    for key, value in (
        spark.conf.getAll | {_READER_BATCH_SIZE_KEY: str(rows)}
    ).items() - reader_session.conf.getAll.items():
        # Spark only rejects configs that can't be changed at runtime, and those have no effect here anyway.
        with suppress(AnalysisException):
            reader_session.conf.set(key, value)
    reader_session.read.schema(schema).parquet(path).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table of any width in batches of at most ``BATCH_CELLS`` cells, without changing the session config."""
    df = (spark.read if schema is None else spark.read.schema(schema)).parquet(path)
    max_batch_rows = max(BATCH_CELLS // len(schema or df.schema), 1)
    return (
        df
        if max_batch_rows >= int(spark.conf.get(_READER_BATCH_SIZE_KEY))
        else _read_with_batch_size(spark, path, df.schema, max_batch_rows)
    )


def create_overwrite_writer(frame: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites ``path`` and writes a ``_SUCCESS`` marker, regardless of cluster defaults.

    Only output from a previous run may be overwritten. Any other content raises ``FileExistsError`` and is left intact.
    """
    unexpected_files = [
        name
        for name in files.list_file_sizes(frame.sparkSession, path)
        if not _SPARK_OUTPUT_PATTERN.match(name)
    ]
    if unexpected_files:
        raise FileExistsError(
            f"{path} is not a table from an earlier run: it holds {unexpected_files[0]}."
        )
    return (
        frame.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )


def write_parquet(
    frame: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``frame`` and read it back, preserving its columns even if it is empty."""
    create_overwrite_writer(frame, path).parquet(path, partitionBy=partition_by)
    written_df = read_parquet(frame.sparkSession, path, frame.schema)
    return (
        written_df.selectExpr(*map(quoted, frame.columns))
        if partition_by
        else written_df
    )


def save_table(
    frame: DataFrame, folder: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Save ``frame`` as the table ``name`` and return the saved rows.

    With ``partition_by``, each value gets an independently readable partition directory. The rows are rebalanced first
    to split large partitions across tasks and avoid writing small partitions as many tiny files.
    """
    output_df = frame.hint("rebalance", partition_by) if partition_by else frame
    return write_parquet(output_df, table_path(folder, name), partition_by)


def overwrite_partitions(
    frame: DataFrame, path: str, partition_col: str, values: Sequence[int]
) -> None:
    """Overwrite only the partitions for ``values``. A value with no rows gets an empty, readable partition."""
    spark = frame.sparkSession
    partition_paths = {value: f"{path}/{partition_col}={value}" for value in values}
    listings_before = {
        value: files.list_file_sizes(spark, folder)
        for value, folder in partition_paths.items()
    }
    output_df = frame.filter(F.col(partition_col).isin(*values)).hint(
        "rebalance", partition_col
    )
    create_overwrite_writer(output_df, path).option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path, partitionBy=partition_col)
    for value, folder in partition_paths.items():
        # Every write generates new file names, so an unchanged listing means no rows were written to this partition.
        if files.list_file_sizes(spark, folder) == listings_before[value]:
            create_overwrite_writer(frame.drop(partition_col).limit(0), folder).parquet(
                folder
            )


def _staging_path(folder: str, name: str) -> str:
    return table_path(f"{folder}/_incoming", name)


def _is_swap_pending(spark: SparkSession, folder: str, name: str) -> bool:
    return not files.exists(spark, table_path(folder, name)) and is_table_complete(
        spark, _staging_path(folder, name)
    )


def finish_swap(spark: SparkSession, folder: str, name: str) -> None:
    """Move the staged table to its final path if ``swap_table`` has already archived the old version."""
    if _is_swap_pending(spark, folder, name):
        files.move(spark, _staging_path(folder, name), table_path(folder, name))


def swap_table(frame: DataFrame, folder: str, name: str) -> DataFrame:
    """Replace a saved table with ``frame``, which may read from that table.

    The new version is written to a staging path, then the old version is archived and retained under ``_replaced``.
    If the swap is interrupted, ``load_table`` returns either the old or the new version.
    """
    spark = frame.sparkSession
    archive_dir = f"{folder}/_replaced/{name}"
    write_parquet(frame, _staging_path(folder, name))
    archive_version = 1 + max(
        (
            int(entry)
            for entry in files.list_file_sizes(spark, archive_dir)
            if entry.isdecimal()
        ),
        default=0,
    )
    files.move(spark, table_path(folder, name), f"{archive_dir}/{archive_version}")
    finish_swap(spark, folder, name)
    return read_parquet(spark, table_path(folder, name), frame.schema)


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a saved table."""
    return read_parquet(
        spark,
        (_staging_path if _is_swap_pending(spark, folder, name) else table_path)(
            folder, name
        ),
    )


def mark_partial(spark: SparkSession, path: str) -> None:
    """Mark the table at ``path`` as built from incomplete input. Overwriting the table removes the marker."""
    files.write_text_file(
        spark, f"{path}/{_PARTIAL}", "Made from an incomplete download.\n"
    )


def is_table_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the last write to ``path`` succeeded and had complete input."""
    return files.exists(spark, f"{path}/_SUCCESS") and not files.exists(
        spark, f"{path}/{_PARTIAL}"
    )


def is_whole(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the table ``name`` is complete. See ``is_table_complete``."""
    return is_table_complete(spark, table_path(folder, name))


def list_saved_years(spark: SparkSession, folder: str, base: str) -> list[int]:
    """Return the sorted years for which a complete ``{base}_{year}`` table exists."""
    table_dirs = [
        name
        for name in files.list_file_sizes(spark, folder)
        if name.startswith(f"{base}_")
    ]
    suffixes = [
        name.removeprefix(f"{base}_").removesuffix(".parquet") for name in table_dirs
    ]
    return sorted(
        int(year)
        for year in suffixes
        if year.isdecimal() and is_whole(spark, folder, f"{base}_{year}")
    )
