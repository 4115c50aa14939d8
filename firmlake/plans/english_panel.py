"""Publish a saved panel in English, with a codebook that describes every column."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.concurrency import map_concurrently, run_concurrently
from firmlake.functions.nested import lookup
from firmlake.operators.flatten import serialize_cells
from firmlake.operators.relational import union_all
from firmlake.operators.translate import translate_column_name, translate_values
from firmlake.plans.company_panel import load_panel
from firmlake.plans.naming import COMPANIES
from firmlake.storage.parquet import save_table
from firmlake.vocabulary import CODED_COLUMNS

_COUNT_EXPRS = {
    "row_count": "sum(cells)",
    "filled_count": "sum(cells) FILTER (WHERE english IS NOT NULL)",
    "distinct_count": "count(english)",
    "recoded_count": "sum(recoded)",
}


class EnglishPanel(NamedTuple):
    """The translated ``tables``, keyed by panel table name, and their ``codebook``."""

    tables: dict[str, DataFrame]
    codebook: DataFrame


def _translate_column_names(df: DataFrame) -> list[str]:
    """Return the English column names, keeping the originals on a collision, which undeclared columns can cause."""
    english_names = [translate_column_name(column) for column in df.columns]
    name_counts = Counter(name.lower() for name in english_names)
    return [
        name if name_counts[name.lower()] == 1 else column
        for name, column in zip(english_names, df.columns)
    ]


def _get_code_mappings(df: DataFrame) -> dict[str, Mapping[str, str]]:
    return {
        name: CODED_COLUMNS[name]
        for name, dtype in df.dtypes
        if name in CODED_COLUMNS and dtype == "string"
    }


def _cells(table_name: str, df: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, with its column index (``place``), ``english`` value and ``is_recoded`` flag."""
    value = F.col("value")
    recode_exprs: list[Column] = [
        F.when(F.col("place") == df.columns.index(column), lookup(mapping, value))
        for column, mapping in _get_code_mappings(df).items()
    ]
    return (
        df.select(F.posexplode(serialize_cells(df.schema)).alias("place", "value"))
        .withColumn("english", F.coalesce(*recode_exprs, value))
        .select(
            F.lit(table_name).alias("table_name"),
            "place",
            "english",
            (F.col("english") != value).alias("is_recoded"),
        )
    )


def codebook(spark: SparkSession, panel: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per panel column, including empty ones, with its ``english_name`` and four exact counts.

    The counts are total rows, non-null values, distinct English values and values changed by recoding. All tables
    share a single aggregation by value, with partial aggregation in each task before the shuffle.
    """
    column_metadata = [
        {
            "table_name": name,
            "place": index,
            "column_name": column,
            "english_name": english_name,
        }
        for name, df in panel.items()
        for index, (column, english_name) in enumerate(
            zip(df.columns, _translate_column_names(df))
        )
    ]
    counts_df = (
        union_all(
            map_concurrently(
                spark, panel, lambda name: _cells(name, panel[name])
            ).values()
        )
        .groupBy("table_name", "place", "english")
        .agg(F.count("*").alias("cells"), F.count_if("is_recoded").alias("recoded"))
        .groupBy("table_name", "place")
        .agg(
            *(
                F.expr(count_expr).alias(name)
                for name, count_expr in _COUNT_EXPRS.items()
            )
        )
    )
    codebook_df = spark.createDataFrame(pa.Table.from_pylist(column_metadata)).join(
        counts_df, ["table_name", "place"], "left"
    )
    return codebook_df.select(
        "table_name", "column_name", "english_name", *_COUNT_EXPRS
    ).fillna(0)


def publish_in_english(
    spark: SparkSession, folder: str, output: str, base: str = COMPANIES
) -> EnglishPanel:
    """Translate the panel in ``folder`` and overwrite ``{base}_english_{table}`` and ``{base}_english_codebook``.

    All rows are preserved, as are column order and data types. Only statuses, industry codes and attribute types are
    recoded.
    """
    panel = load_panel(spark, folder, base)

    def publish_table(name: str) -> DataFrame:
        translated_df = translate_values(
            panel[name], _get_code_mappings(panel[name])
        ).toDF(*_translate_column_names(panel[name]))
        return save_table(translated_df, output, f"{base}_english_{name}")

    tables, codebook_df = run_concurrently(
        spark,
        lambda: map_concurrently(spark, panel, publish_table),
        lambda: save_table(codebook(spark, panel), output, f"{base}_english_codebook"),
    )
    return EnglishPanel(tables, codebook_df)
