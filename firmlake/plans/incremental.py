"""Compare a batch with existing tables, reading only the batch's buckets and shuffling only rows with matching keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from firmlake.operators.joins import LookupTable, having_keys
from firmlake.storage.commits import TableSet
from firmlake.storage.scratch import checkpoint


def lookup_rows_by_key(
    tables: TableSet, table_name: str, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return existing rows that match the batch on ``keys``. The first key must be the table's leading key column."""
    return having_keys(tables.read(table_name, near=batch_df), batch_df, keys)


def get_existing_rows(
    tables: TableSet, table_name: str, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return existing rows that match the batch's keys, projected to its columns. Empty before the first commit."""
    if not tables.commits:
        return batch_df.limit(0)
    return lookup_rows_by_key(tables, table_name, batch_df, keys).select(
        *batch_df.columns
    )


def union_with_existing_rows(
    tables: TableSet, table_name: str, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union the batch with existing rows that share its keys, so they can be aggregated into replacement rows."""
    return batch_df.unionByName(get_existing_rows(tables, table_name, batch_df, keys))


def get_new_rows(
    tables: TableSet, table_name: str, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not yet in the table."""
    if not tables.commits:
        return batch_df
    existing_keys_df = get_existing_rows(
        tables, table_name, batch_df.select(*keys), keys
    )
    return (
        LookupTable(checkpoint(existing_keys_df.distinct()), keys)
        .onto(batch_df, "left_anti")
        .select(*batch_df.columns)
    )
