"""Remove boilerplate lines shared by many documents on a host, and reject documents left with too little text.

The texts are read twice: once to hash their lines for corpus-wide counting, and once to be cleaned. They are shuffled
only if there are too many frequent lines to broadcast.
"""

from __future__ import annotations

import string
import unicodedata
from collections import Counter
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlake.llm.arrays import items, struct_array
from firmlake.llm.columns import pack_row, text_digest, make_text_udf, unpack_row
from firmlake.llm.text_stats import METRICS, measure
from firmlake.operators.joins import LookupTable
from firmlake.storage.scratch import checkpoint, stage

# Maximum number of frequent line hashes to broadcast to every task, at eight bytes each.
BROADCAST_LINES = 2_000_000

_IGNORED_BYTES = (string.whitespace + string.punctuation).encode()
_BLANK_LINE_HASH = 0


@dataclass(frozen=True)
class BoilerplateThresholds:
    """Thresholds for detecting boilerplate lines and rejecting documents.

    A line is boilerplate on a host if it appears in more than ``max_documents`` documents and more than ``min_share``
    of the host's total, or in at least ``min_documents`` and more than ``max_share`` of the total. A document needs
    ``min_words`` words, with at most ``max_repeat_percent`` of them in repeated windows. After boilerplate removal it
    must retain at least ``min_words`` words and ``min_left_percent`` of its original word count.
    """

    max_documents: int = 25
    min_share: float = 1e-5
    min_documents: int = 5
    max_share: float = 0.1
    min_words: int = 10
    max_repeat_percent: int = 20
    min_left_percent: int = 20

    def is_frequent(self, doc_count: Column, host_total: Column) -> Column:
        """Return whether a line found in ``doc_count`` of a host's ``host_total`` documents is boilerplate."""
        high_count = (doc_count > self.max_documents) & (
            doc_count > self.min_share * host_total
        )
        return high_count | (
            (doc_count >= self.min_documents)
            & (doc_count > self.max_share * host_total)
        )

    def is_depleted(self, words: Column, remaining: Column) -> Column:
        """Return whether reducing a document's word count from ``words`` to ``remaining`` removes too much."""
        return (remaining < words) & (
            (remaining < self.min_words)
            | (100 * remaining < self.min_left_percent * words)
        )


def _line_hashes(lines: list[str], host: int) -> np.ndarray:
    """Hash each line with the host as seed, ignoring case, Unicode form, whitespace and ASCII punctuation."""
    normalised = (
        unicodedata.normalize("NFKC", line)
        .casefold()
        .encode()
        .translate(None, _IGNORED_BYTES)
        for line in lines
    )
    hashes = (
        xxhash.xxh3_64_intdigest(line, host % 2**64) if line else _BLANK_LINE_HASH
        for line in normalised
    )
    return np.fromiter(hashes, np.uint64, len(lines)).view(np.int64)


def _distinct_lines(texts: pa.Array, hosts: pa.Array) -> pa.Array:
    """Return each text's sorted, distinct line hashes as ``lines`` and the total word count per hash as ``words``."""
    hashes, word_counts = [], []
    for text, host in zip(items(texts), hosts.to_pylist()):
        lines, words_by_hash = text.split("\n"), Counter()
        for line, digest in zip(lines, _line_hashes(lines, host).tolist()):
            words_by_hash[digest] += len(line.encode().split())
        hashes.append(sorted(words_by_hash.keys() - {_BLANK_LINE_HASH}))
        word_counts.append([words_by_hash[digest] for digest in hashes[-1]])
    return struct_array(
        lines=pa.array(hashes, pa.list_(pa.int64())),
        words=pa.array(word_counts, pa.list_(pa.int32())),
    )


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return sorted_values.searchsorted(values, "left") < sorted_values.searchsorted(
        values, "right"
    )


def _strip_boilerplate(
    everywhere: np.ndarray, texts: pa.Array, hosts: pa.Array, attached: pa.Array
) -> pa.Array:
    """Compute text stats and remove lines whose hashes are in ``everywhere`` (broadcast) or ``attached`` (per row)."""
    frequent_hashes = (
        everywhere if len(everywhere) else np.sort(attached.flatten().to_numpy())
    )
    cleaned, lines_removed, words_removed = [], [], []
    for text, host in zip(items(texts), hosts.to_pylist()):
        lines = text.split("\n")
        is_boilerplate = _isin_sorted(_line_hashes(lines, host), frequent_hashes)
        removed = list(compress(lines, is_boilerplate))
        cleaned.append("\n".join(compress(lines, ~is_boilerplate)) if removed else None)
        lines_removed.append(len(removed))
        words_removed.append(sum(len(line.encode().split()) for line in removed))
    return struct_array(
        **measure(texts),
        n_removed_lines=np.array(lines_removed),
        n_removed_words=np.array(words_removed),
        cleaned=pa.array(cleaned, pa.string()),
    )


def _hash_document_lines(rows: DataFrame) -> DataFrame:
    lines = make_text_udf(
        lambda: _distinct_lines, "lines array<bigint>, words array<int>"
    )("text", "host")
    return rows.select("host", "digest", lines.alias("hashed")).select(
        "host", "digest", "hashed.*"
    )


def _find_frequent_lines(
    hashed_docs: DataFrame, limits: BoilerplateThresholds
) -> DataFrame:
    """Return the ``line`` hashes that exceed the limits, counting duplicates and near-duplicates as one document.

    Duplicates have the same set of lines. A second pass identifies near-duplicates as the documents that would lose too
    much text if the candidate lines were removed. This separates a navigation menu, which appears alongside varied
    content, from a widely copied article, which does not.
    """
    docs = stage(
        hashed_docs.groupBy("host", "lines").agg(F.max("words").alias("words"))
    )
    host_totals = LookupTable(
        checkpoint(docs.groupBy("host").agg(F.count("*").alias("of"))), ["host"]
    )
    counts = (
        docs.select("host", F.explode("lines").alias("line"))
        .groupBy("host", "line")
        .count()
    )
    repeated = host_totals.onto(
        counts.filter(
            F.col("count") >= min(limits.min_documents, limits.max_documents + 1)
        )
    )
    candidates = stage(
        repeated.filter(limits.is_frequent(F.col("count"), F.col("of"))).select(
            "line", "of"
        )
    )

    doc_totals = docs.selectExpr(
        "*",
        "xxhash64(lines) AS document",
        "reduce(words, 0L, (a, b) -> a + b) AS total",
    )
    doc_lines = doc_totals.selectExpr(
        "document", "total", "inline(arrays_zip(lines, words)) AS (line, words)"
    )
    remaining = F.col("total") - F.sum("words").over(Window.partitionBy("document"))
    flagged = (
        LookupTable(candidates, ["line"])
        .onto(doc_lines)
        .withColumn("is_copy", limits.is_depleted(F.col("total"), remaining))
    )
    deduped_counts = flagged.groupBy("line", "of").agg(
        F.expr("count_if(NOT is_copy) + int(bool_or(is_copy)) AS count")
    )
    return deduped_counts.filter(
        limits.is_frequent(F.col("count"), F.col("of"))
    ).select("line")


def _attach_frequent_lines(
    rows: DataFrame, hashed_docs: DataFrame, frequent: DataFrame
) -> DataFrame:
    """Add an ``attached`` column listing the frequent line hashes found in each document."""
    matches = LookupTable(frequent, ["line"]).onto(
        hashed_docs.select("host", "digest", F.explode("lines").alias("line"))
    )
    # Serialise to JSON because LookupTable can measure the size of strings but not arrays.
    lines_per_doc = matches.groupBy("host", "digest").agg(
        F.to_json(F.collect_set("line")).alias("attached")
    )
    joined = LookupTable(stage(lines_per_doc), ["host", "digest"]).onto(rows, "left")
    return joined.withColumn("attached", F.from_json("attached", "array<bigint>"))


def _verdicts(result: Column, limits: BoilerplateThresholds) -> dict[str, Column]:
    n_words = result["n_words"]
    base_failed = (n_words < limits.min_words) | (
        100 * result["n_repeat_words"] > limits.max_repeat_percent * n_words
    )
    depleted = limits.is_depleted(n_words, n_words - result["n_removed_words"])
    return {
        "base_failed": base_failed,
        "depleted": depleted,
        "kept": ~base_failed & ~depleted,
    }


def remove_frequent_lines(
    docs: DataFrame,
    host: Column | str,
    limits: BoilerplateThresholds = BoilerplateThresholds(),
    text: str = "text",
) -> DataFrame:
    """Strip each host's boilerplate lines from the text column, and add quality flags to each document.

    Adds the original text's ``METRICS``, ``n_removed_lines``, ``n_removed_words``, ``base_failed`` (too short or too
    repetitive before cleaning), ``depleted`` (too little text after cleaning) and ``kept`` (neither).

    Duplicates, near-duplicates and repeated rows count as one document, so duplication alone doesn't make a text
    boilerplate. Null is treated as a regular host. Null text stays null and, like empty text, has no words and is
    rejected. Lines of only whitespace and punctuation are always kept. Texts are never truncated. Existing columns
    with an output column's name are replaced, and empty input gives empty output.
    """
    rows = pack_row(
        docs, text=F.col(text), host=F.xxhash64(host), digest=text_digest(text)
    )
    hashed_docs = stage(_hash_document_lines(rows))
    frequent = stage(_find_frequent_lines(hashed_docs, limits))
    if frequent.count() <= BROADCAST_LINES:
        broadcast_hashes = np.sort(frequent.toArrow()["line"].to_numpy())
        rows = rows.withColumn("attached", F.lit(None).cast("array<bigint>"))
    else:
        broadcast_hashes = np.empty(0, dtype=np.int64)
        rows = _attach_frequent_lines(rows, hashed_docs, frequent)

    count_cols = (*METRICS, "n_removed_lines", "n_removed_words")
    schema = ", ".join(f"{name} bigint" for name in count_cols) + ", cleaned string"
    clean_udf = make_text_udf(
        lambda: partial(_strip_boilerplate, broadcast_hashes), schema
    )
    result = F.col("result")
    return unpack_row(
        rows.withColumn("result", clean_udf("text", "host", "attached")),
        **{text: F.coalesce(result["cleaned"], "text")},
        **{name: result[name] for name in count_cols},
        **_verdicts(result, limits),
    )
