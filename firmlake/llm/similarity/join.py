"""Detect near-duplicate documents by the Jaccard similarity of their word shingle sets."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.graph.components import component_labels
from firmlake.llm.columns import pack_row, text_digest, make_text_udf, unpack_row
from firmlake.llm.similarity.chosen_path import ChosenPathSearch, find_candidate_links
from firmlake.llm.similarity.exact import BLOCK_SHINGLES, find_exact_links
from firmlake.llm.similarity.shingles import shingle_sets, sketches
from firmlake.operators.joins import LookupTable, having_keys
from firmlake.storage.scratch import checkpoint, stage, temporary_stages

SHINGLE_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.999


def _sketch_distinct_texts(docs: DataFrame, width: int, seed: int) -> DataFrame:
    """Return one ``node`` per ``digest`` with its ``sketch``, row count (``copies``) and minimum ID (``first_id``)."""
    sketch_udf = make_text_udf(
        lambda: partial(sketches, width=width, seed=seed), "binary"
    )
    return (
        docs.select("digest", "doc_id", sketch_udf("text").alias("sketch"))
        .groupBy("digest")
        .agg(
            F.first("sketch").alias("sketch"),
            F.count("*").alias("copies"),
            F.min("doc_id").alias("first_id"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _shingle_candidates(
    docs: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Compute the full shingle set of each candidate, once per distinct text."""
    shingle_udf = make_text_udf(
        lambda: partial(shingle_sets, width=width), "array<bigint>"
    )
    texts = having_keys(
        docs.select("digest", "text"), candidates, ["digest"]
    ).dropDuplicates(["digest"])
    shingled = texts.join(candidates, "digest").select(
        "label", "node", "copies", shingle_udf("text").alias("shingles")
    )
    return shingled.withColumn("size", F.size("shingles"))


def _summarize_linked_texts(texts: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``digest``, ``class_id`` and ``n_links`` for texts whose documents have at least one link."""
    labels = component_labels(
        links.filter("node != root").selectExpr("node AS src", "root AS dst")
    )
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    linked_texts = stage(
        texts.join(labels, "node", "left")
        .join(link_counts, "node", "left")
        .selectExpr(
            "digest",
            "first_id",
            "nvl(label, node) AS label",
            "copies - 1 + nvl(links, 0) AS n_links",
        )
        .filter("n_links > 0")
    )
    class_ids = LookupTable(
        stage(linked_texts.groupBy("label").agg(F.min("first_id").alias("class_id"))),
        ["label"],
    )
    return class_ids.onto(linked_texts).select("digest", "class_id", "n_links")


def similarity_classes(
    docs: DataFrame,
    search: ChosenPathSearch = ChosenPathSearch.for_recall(THRESHOLD, RECALL),
    shingle_words: int = SHINGLE_WORDS,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Add ``class_id`` and ``n_links``, the number of other similar rows, to each document.

    A class is a connected component of linked documents, identified by its minimum ``doc_id``. Every link is verified
    on the full ``text``, and the threshold is inclusive. ``search`` sets the threshold and the recall for pairs at that
    threshold; recall is higher for more similar pairs. Words are split on ASCII whitespace and are not normalized.

    Identical texts and duplicate rows are linked to each other. A text shorter than one shingle is linked only to texts
    with the same words, and null text is treated as empty. ``class_id`` is null only if every ID in the class is null.
    Existing columns with the output names are overwritten. Empty input returns an empty DataFrame.
    """
    packed_docs = pack_row(
        docs, doc_id=F.col("doc_id"), text=F.col("text"), digest=text_digest("text")
    )
    with temporary_stages(docs.sparkSession):
        texts = stage(_sketch_distinct_texts(packed_docs, shingle_words, search.seed))
        candidate_groups = component_labels(stage(find_candidate_links(texts, search)))
        candidates = stage(
            texts.join(candidate_groups, "node").select(
                "digest", "label", "node", "copies"
            )
        )
        members = stage(_shingle_candidates(packed_docs, candidates, shingle_words))
        linked_texts = checkpoint(
            _summarize_linked_texts(
                texts,
                stage(find_exact_links(members, search.threshold, block_shingles)),
            )
        )
    return unpack_row(
        LookupTable(linked_texts, ["digest"]).onto(packed_docs, "left"),
        class_id=F.coalesce("class_id", "doc_id"),
        n_links=F.coalesce("n_links", F.lit(0)),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the document with the lowest ID in each similarity class, preserving the columns of ``docs``.

    If several linked rows share that ID, or all IDs in a class are null, the lowest text digest breaks the tie.
    """
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        text_digest("text").alias("digest"),
    )
    representatives = similarity_classes(
        pack_row(docs, doc_id=sort_key, text=F.col("text")), **options
    ).filter("doc_id = class_id")
    # Only linked rows can have duplicates, so unlinked rows skip the shuffle.
    deduplicated = representatives.filter("n_links > 0").dropDuplicates(["doc_id"])
    return (
        representatives.filter("n_links = 0").unionByName(deduplicated).select("row.*")
    )
