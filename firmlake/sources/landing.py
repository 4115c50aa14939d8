"""Batch and streaming readers for landing tables, using their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmlake import schemas
from firmlake.storage.parquet import table_path

TABLE_SCHEMAS = {
    "company_hits": schemas.COMPANY_HITS_TABLE,
    "company_updates": schemas.COMPANY_UPDATES_TABLE,
    "filing_hits": schemas.FILING_HITS_TABLE,
    "report_files": schemas.REPORT_FILES_TABLE,
    "company_pages": schemas.REQUEST_LOG_TABLE,
    "filing_pages": schemas.REQUEST_LOG_TABLE,
}


def read_path(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet from any path, using the schema for ``table_name`` in ``TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table listed in ``TABLE_SCHEMAS`` from a landing folder."""
    return read_path(spark, table_path(folder, table_name), table_name)


def stream_table(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table listed in ``TABLE_SCHEMAS`` as a stream that picks up new files as they arrive."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A literal streaming source path must be a directory. A glob matches either a directory or a single file.
    return reader.parquet(table_path(folder, f"{{{table_name}}}"))
