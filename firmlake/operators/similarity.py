"""Exact Jaccard set similarity self-join that avoids comparing all pairs.

Prefix filtering: each set's tokens are sorted by ascending frequency. Similar sets differ in only a few tokens, so
their first shared token lies in a short prefix of both (Chaudhuri, Ganti and Kaushik, "A primitive operator for
similarity joins in data cleaning", 2006). The same holds for the second and third. Sets are therefore blocked by their
prefix tokens, and oversized blocks are split by the next possible shared token. Two similar sets always share a block.

Bitmap filtering: within a block, a 64-bit bitmap of each set prunes nearly all pairs in a few instructions
(Sandes, Teodoro and Melo, "Bitmap filter: speeding up exact set similarity joins with bitwise operations", 2020).
Large sets may differ in more tokens than 64 bits can represent, so they get separate blocks and a second, wider bitmap.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.operators.joins import LookupTable, tiled_join
from firmlake.operators.relational import prevent_inlining, union_all
from firmlake.storage.scratch import checkpoint, stage

MAX_BLOCK_SIZE = 1_000

# Caps the bitmap width. Pairs that the bitmap filter can't prune fall through to the exact comparison.
_MAX_WIDTH_DOUBLINGS = 6
_WIDE_BITMAP_EXPR = """transform(sequence(0, words - 1), word -> aggregate(
    filter(tokens, token -> pmod(hash(token) >> 6, words) = word),
    0L, (bits, token) -> bits ^ shiftleft(1L, hash(token) & 63)))"""


def _sort_tokens_by_frequency(sets: DataFrame) -> DataFrame:
    """Return each set's ``tokens`` (rarest first), ``size`` and bitmap (``outline``), where each token flips a bit."""
    tokens = sets.select("set_id", F.explode("tokens").alias("token"))
    tokens_with_counts = LookupTable(
        checkpoint(tokens.groupBy("token").count()), ["token"]
    ).onto(tokens)
    return tokens_with_counts.groupBy("set_id").agg(
        F.sort_array(F.collect_list(F.struct("count", "token")))["token"].alias(
            "tokens"
        ),
        F.count("*").alias("size"),
        F.expr("bit_xor(shiftleft(1L, hash(token) & 63)) AS outline"),
    )


def _block_by_bitmap_width(sorted_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each set a block key (``file``) for its own bitmap width and any that a larger similar set may need.

    Dissimilar sets differ in about half the bits, so a bitmap has four bits per token in which similar sets may differ.
    """
    words_per_token = float(4 * 2 * (1 - threshold) / (1 + threshold) / 64)
    min_doublings, max_doublings = (
        f"int(least({_MAX_WIDTH_DOUBLINGS}, greatest(0, ceil(log2(({size}) * {words_per_token}D)))))"
        for size in (
            "size",
            f"size * {threshold.denominator} div {threshold.numerator}",
        )
    )
    return (
        sorted_sets.selectExpr(
            "*", f"explode(sequence({min_doublings}, {max_doublings})) AS doublings"
        )
        .selectExpr("*", "shiftleft(1, doublings) AS words")
        .selectExpr(
            "*",
            f"if(words > 1, {_WIDE_BITMAP_EXPR}, NULL) AS wide",
            "-1 AS pos",
            "bigint(words) AS file",
        )
    )


def _split_blocks(blocks: DataFrame, depth: int, threshold: Fraction) -> DataFrame:
    """Assign each set to a sub-block for every possible next shared token, given ``depth`` shared tokens so far.

    ``reach`` is an upper bound on the overlap: the tokens already shared, this token and all that follow it.
    """
    max_missing = f"int(size * {threshold.denominator - threshold.numerator} div {threshold.denominator})"
    return blocks.selectExpr(
        "*", f"explode(sequence(pos + 1, {max_missing} + {depth})) AS next_pos"
    ).selectExpr(
        *("set_id", "size", "outline", "wide", "next_pos AS pos"),
        f"size - next_pos + {depth} AS reach",
        "xxhash64(file, tokens[next_pos]) AS file",
    )


def _build_blocks(
    sets: DataFrame, threshold: Fraction, max_block_size: int
) -> DataFrame:
    # Distinct sets differ in at least one token, so they must share this many to reach the threshold.
    min_overlap = math.ceil(threshold / (1 - threshold))
    sorted_sets = stage(
        _sort_tokens_by_frequency(sets.filter(F.size("tokens") >= min_overlap))
    )
    pending_blocks = _block_by_bitmap_width(sorted_sets, threshold)
    final_blocks = []
    for depth in range(min_overlap):
        blocks = stage(_split_blocks(pending_blocks, depth, threshold))
        oversized = LookupTable(
            checkpoint(
                blocks.groupBy("file").count().filter(F.col("count") > max_block_size)
            ),
            ["file"],
        )
        if depth == min_overlap - 1 or oversized.is_empty:
            break
        final_blocks.append(oversized.onto(blocks, "left_anti"))
        pending_blocks = oversized.onto(blocks, "left_semi").join(
            sorted_sets.select("set_id", "tokens"), "set_id"
        )
    return union_all([*final_blocks, blocks])


def _generate_candidate_pairs(
    sets: DataFrame, threshold: Fraction, max_block_size: int
) -> DataFrame:
    """Return every similar pair once, with few false positives. Pairs are pruned per block, before being shuffled."""
    numerator, denominator = threshold.as_integer_ratio()
    blocks = _build_blocks(sets, threshold, max_block_size).withColumnRenamed(
        "set_id", "set"
    )
    set_cols = "set", "size", "reach", "outline", "wide"
    left, right = (
        blocks.selectExpr("file", *(f"`{name}` AS {name}_{side}" for name in set_cols))
        for side in "ab"
    )
    overlap_filter = f"least(reach_a, reach_b) * {denominator + numerator} >= (size_a + size_b) * {numerator}"
    # The Hamming distance between bitmaps is a lower bound on the size of the sets' symmetric difference.
    within_max_distance = (
        f"* {denominator + numerator}L <= (size_a + size_b) * {denominator - numerator}"
    )
    wide_distance = "aggregate(zip_with(wide_a, wide_b, (a, b) -> bit_count(a ^ b)), 0, (bits, more) -> bits + more)"
    return (
        tiled_join(left, right, ["file"])
        .filter(
            f"set_a < set_b AND bit_count(outline_a ^ outline_b) {within_max_distance} AND {overlap_filter}"
        )
        .withColumn("wide_bits", prevent_inlining(F.expr(wide_distance)))
        .filter(f"wide_bits IS NULL OR wide_bits {within_max_distance}")
        .select("set_a", "set_b")
        .distinct()
    )


def find_similar_sets(
    sets: DataFrame, threshold: float, max_block_size: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Return ``set_a``, ``set_b`` and ``similarity`` for every pair whose Jaccard similarity meets the threshold.

    ``sets`` must have a unique ``set_id`` and an array of distinct ``tokens``. No two rows may contain the same set.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1.")
    exact_threshold = Fraction(str(threshold))
    numerator, denominator = exact_threshold.as_integer_ratio()
    return (
        _generate_candidate_pairs(sets, exact_threshold, max_block_size)
        .join(sets.selectExpr("set_id AS set_a", "tokens AS a"), "set_a")
        .join(sets.selectExpr("set_id AS set_b", "tokens AS b"), "set_b")
        .withColumn(
            "shared",
            prevent_inlining(F.size(F.array_intersect("a", "b")).cast("bigint")),
        )
        .withColumn("both", F.size("a") + F.size("b"))
        .filter(f"shared * {denominator + numerator} >= both * {numerator}L")
        .selectExpr("set_a", "set_b", "shared / (both - shared) AS similarity")
    )
