"""Build a context tree per language from byte n-gram counts on Spark, and convert the counts to code lengths.

Escapes use method C with exclusion (Moffat, "Implementing the PPM data compression scheme", 1990). A context's mass is
the total count plus the distinct count of the bytes that follow it. A byte's probability is its count over the mass,
and the escape gets the remainder. After an escape, bytes seen in the longer context are excluded from the shorter
context's mass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlake.llm.arrays import runs
from firmlake.llm.columns import slice_text_batches, sanitize_text
from firmlake.llm.languages.grams import (
    LENGTH_SHIFT,
    MAX_ORDER,
    gram_context_sql,
    gram_suffix_sql,
    text_grams,
)
from firmlake.operators.joins import LookupTable
from firmlake.operators.ordered import with_running_total
from firmlake.storage.scratch import checkpoint, stage

ORDER = 4
BYTES_PER_LANGUAGE = 16 << 20


def _sample_training_texts(
    labelled_df: DataFrame, text_col: str, lang_col: str, budget: int | None
) -> DataFrame:
    """Sample each language's distinct texts in hash order, up to and including the one reaching ``budget`` bytes."""
    texts = labelled_df.select(
        sanitize_text(text_col).alias("text"),
        F.col(lang_col).cast("string").alias("lang"),
    )
    keyed = texts.filter("lang IS NOT NULL AND text != ''").withColumn(
        "key", F.xxhash64("text")
    )
    if budget is not None:
        sizes = checkpoint(
            keyed.groupBy("lang", "key").agg(
                F.max(F.octet_length("text")).alias("size")
            )
        )
        in_budget = with_running_total(
            sizes, ["lang"], ["key"], "size", "filled"
        ).filter(f"filled - size < {budget}")
        cutoff_keys = LookupTable(
            checkpoint(in_budget.groupBy("lang").agg(F.max("key").alias("last_key"))),
            ["lang"],
        )
        keyed = cutoff_keys.onto(keyed).filter("key <= last_key")
    return (
        keyed.dropDuplicates(["lang", "key"])
        .sortWithinPartitions("lang")
        .select("text", "lang")
    )


def _count_longest_grams(examples: DataFrame, order: int) -> DataFrame:
    """Count occurrences per ``lang`` and ``gram``. Each byte is counted once, in its longest context."""

    def count_partition_grams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            for lang in pc.unique(batch["lang"]):
                for _, grams in text_grams(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), order
                ):
                    unique_grams, counts = runs(np.sort(grams))
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(counts)),
                            "gram": unique_grams,
                            "uses": counts,
                        }
                    )

    partial_counts = examples.mapInArrow(
        count_partition_grams, "lang string, gram bigint, uses bigint"
    )
    return partial_counts.groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))


def build_context_trees(
    labelled_df: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    order: int = ORDER,
    bytes_per_language: int | None = BYTES_PER_LANGUAGE,
) -> DataFrame:
    """Build context trees up to ``order`` bytes deep, as a table that can be saved and passed to ``LanguageModel``.

    The columns are ``lang``, ``is_escape``, ``key`` and ``bits``: the code length of an n-gram's last byte given its
    context, or of the escape from a context. The empty context's escape includes the cost of choosing an unseen byte.

    ``bytes_per_language`` limits the training sample of whole texts; None uses all of them. Rows without a language or
    text are dropped, and examples are deduplicated. The result is deterministic.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {MAX_ORDER}, not {order}.")
    length_sql = f"(gram >> {LENGTH_SHIFT})"
    context_window = Window.partitionBy("lang", "context")
    counts = stage(
        _count_longest_grams(
            _sample_training_texts(labelled_df, text_col, lang_col, bytes_per_language),
            order,
        )
        .selectExpr("*", f"explode(sequence(1L, {length_sql})) AS kept")
        .groupBy("lang", F.expr(gram_suffix_sql("gram", "kept")).alias("gram"))
        .agg(F.sum("uses").alias("uses"))
        .withColumn("context", F.expr(gram_context_sql("gram")))
        .withColumn("mass", F.sum(F.col("uses") + 1).over(context_window))
    )
    # Exclusion scales every probability after an escape by the same factor, so it can be included in the escape cost.
    suffix_counts = counts.selectExpr(
        "lang", "gram AS shorter", "uses AS shorter_uses", "mass AS shorter_mass"
    )
    exclusion_sql = "max(shorter_mass) / (max(shorter_mass) - sum(shorter_uses))"
    factor_sql = f"if(context = 0, 1 / greatest(256 - count(*), 1), {exclusion_sql})"
    escape_costs = (
        counts.withColumn(
            "shorter", F.expr(gram_suffix_sql("gram", f"{length_sql} - 1"))
        )
        .join(suffix_counts, ["lang", "shorter"], "left")
        .groupBy("lang", "context")
        .agg(F.expr(f"-log2(count(*) / max(mass) * {factor_sql}) AS bits"))
    )
    byte_costs = counts.selectExpr(
        "lang", "false AS is_escape", "gram AS key", "log2(mass / uses) AS bits"
    )
    return stage(
        byte_costs.union(escape_costs.selectExpr("lang", "true", "context", "bits"))
    )
