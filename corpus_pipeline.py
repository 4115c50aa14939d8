"""Turn raw documents into packed training sequences: clean, filter, deduplicate, replace personal data, pack.

Each stage takes the session, the previous stage's output and the corpus directory. All but the last preserve their
input columns and update ``n_chars`` when the text changes. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.llm.columns import pack_row, unpack_row
from firmlake.llm.line_frequency import remove_frequent_lines
from firmlake.llm.pii.surrogates import replace_entities
from firmlake.llm.queries import (
    build_piece_index,
    get_surrogate_key,
    train_toxicity_model,
)
from firmlake.llm.similarity.join import drop_near_duplicates
from firmlake.llm.toxicity import with_toxicity
from firmlake.session import set_default_batch_size
from firmlake.storage.parquet import load_table, write_parquet
from firmlake.storage.scratch import new_folder, stage, temporary_stages

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_arrow_batch_size(function: Stage) -> Stage:
    """Apply the default Arrow batch size, since a stage may run standalone in a session that has not set one."""

    @wraps(function)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        set_default_batch_size(spark)
        return function(spark, docs, sf_dir)

    return wrapper


def _unpack_with_updated_text(df: DataFrame) -> DataFrame:
    return unpack_row(df, text=F.col("text"), n_chars=F.length("text").cast("bigint"))


@_with_arrow_batch_size
def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate and filter out low-quality documents.

    Drops documents that are null, empty, short or repetitive, or have too little text left. Duplicates are kept.
    """
    flagged_df = remove_frequent_lines(
        pack_row(docs, text=F.col("text"), source=F.col("source")), host="source"
    )
    return _unpack_with_updated_text(flagged_df.filter("kept"))


@_with_arrow_batch_size
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the labelled documents and drop every document predicted toxic. Null text is treated as empty."""
    model = train_toxicity_model(docs, load_table(spark, sf_dir, "labels"))
    return unpack_row(
        with_toxicity(pack_row(docs, text=F.col("text")), model).filter("predicted = 0")
    )


@_with_arrow_batch_size
def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id in each cluster. Repeated rows are kept once."""
    return drop_near_duplicates(docs)


@_with_arrow_batch_size
def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data and secrets with surrogates. No rows are dropped, and null text stays null."""
    return _unpack_with_updated_text(
        replace_entities(pack_row(docs, text=F.col("text")), get_surrogate_key(spark))
    )


@_with_arrow_batch_size
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences and return the piece index. Null text is treated as empty."""
    return build_piece_index(docs)


STAGES = [
    ("quality", clean),
    ("toxicity", drop_toxic),
    ("near_duplicates", deduplicate),
    ("personal_data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written to the shared directory and read back. Only the final output is retained.
    """
    *intermediate_stages, (final_name, final_stage_fn) = STAGES
    docs = load_table(spark, sf_dir, "documents")
    with temporary_stages(spark):
        for _, function in intermediate_stages:
            docs = stage(function(spark, docs, sf_dir))
        return write_parquet(
            final_stage_fn(spark, docs, sf_dir), new_folder(spark, final_name)
        )
