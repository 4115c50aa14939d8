"""Verify candidate groups by exact Jaccard similarity, and count each set's links without emitting every pair.

Each group is compared in tiles of bounded size, with every pair in exactly one tile. A group that needs multiple tiles
is first compared with its consensus: the shingles present in a majority of its sets. Sets close to the consensus (the
core) are all linked by the triangle inequality, while sets with too many unique shingles cannot have any links. Neither
category needs pairwise comparison internally. Sets with the same shared shingles and the same number of unique ones
are equivalent: they are equally similar to every other set, so only one representative is compared. This keeps the
cost linear for very large groups of near-duplicates or pages built from one template.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.graph.components import min_connected_indices
from firmlake.llm.arrays import parent_indices
from firmlake.llm.columns import map_rows, task_count
from firmlake.operators.joins import LookupTable
from firmlake.storage.scratch import stage

# Shingles per block (one side of a tile). Each set weighs at least _MIN_WEIGHT, which also bounds the sets per block.
BLOCK_SHINGLES = 1 << 19
_MIN_WEIGHT = 512
# Blocks may shrink to this many shingles to balance the load across tasks.
_MIN_BLOCK_WEIGHT = 16 * _MIN_WEIGHT

_COLUMNS_PER_BATCH = 2048
_RESULT_SCHEMA = pa.schema(dict.fromkeys(("node", "root", "links"), pa.int64()))


def _build_incidence_matrix(
    set_ids: np.ndarray, columns: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    unique_ids, rows = np.unique(set_ids, return_inverse=True)
    matrix = np.zeros((len(unique_ids), width), dtype=np.float32)
    matrix[rows, columns] = 1
    return unique_ids, matrix


def _count_overlaps(
    shingles: tuple[np.ndarray, ...], sizes: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Return the intersection size of each left set with each right set. Counts for self-pairs are not valid."""
    codes = pd.factorize(np.concatenate(shingles))[0]
    set_ids = parent_indices(sizes)
    is_shared = np.bincount(codes) > 1
    shared_indices = np.flatnonzero(is_shared[codes])
    shared_indices = shared_indices[np.argsort(codes[shared_indices])]
    set_ids = set_ids[shared_indices]
    columns = (np.cumsum(is_shared) - 1)[codes[shared_indices]]

    overlaps = np.zeros((len(sizes[left]), len(sizes[right])), dtype=np.int64)
    for start in range(0, np.count_nonzero(is_shared), _COLUMNS_PER_BATCH):
        batch_slice = slice(*columns.searchsorted([start, start + _COLUMNS_PER_BATCH]))
        ids = set_ids[batch_slice]
        cols = columns[batch_slice] - start
        on_left = ids < left.stop
        on_right = ids >= right.start
        left_ids, left_matrix = _build_incidence_matrix(
            ids[on_left], cols[on_left], cols[-1] + 1
        )
        right_ids, right_matrix = _build_incidence_matrix(
            ids[on_right] - right.start, cols[on_right], cols[-1] + 1
        )
        overlaps[np.ix_(left_ids, right_ids)] += (left_matrix @ right_matrix.T).astype(
            np.int64
        )
    return overlaps


def _verify_tiles(threshold: Fraction, members: Iterator[tuple]) -> Iterator[tuple]:
    """Yield each linked node with its component ``root`` and number of linked documents, both local to the tile."""
    for (_, row, column), tile in groupby(members, itemgetter(0, 1, 2)):
        *_, blocks, nodes, copies, shingles = zip(*tile)
        nodes = np.array(nodes)
        copies = np.array(copies)
        sizes = np.array([len(hashes) for hashes in shingles])
        left = slice(0, blocks.count(row))
        right = left if row == column else slice(left.stop, len(nodes))
        overlaps = _count_overlaps(shingles, sizes, left, right)
        union_sizes = sizes[left, None] + sizes[right] - overlaps
        is_linked = (
            overlaps * threshold.denominator >= union_sizes * threshold.numerator
        )
        src, dst = np.nonzero(np.triu(is_linked, 1) if row == column else is_linked)
        dst += right.start
        links = np.bincount(src, copies[dst], len(nodes)) + np.bincount(
            dst, copies[src], len(nodes)
        )
        results = np.stack(
            [
                nodes,
                nodes[min_connected_indices(len(nodes), src, dst)],
                links.astype(np.int64),
            ],
            axis=1,
        )
        yield from results[links > 0].tolist()


def _sum_weights(condition: Column) -> Column:
    return F.sum(F.when(condition, F.greatest("size", F.lit(_MIN_WEIGHT))).otherwise(0))


def _classify_members(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Classify members of large groups by their overlap with the group. The ``sets`` column holds the group size.

    Returns ``in_core`` (close to the consensus), ``is_apart`` (cannot have links), ``twins`` (equivalence class key)
    and ``links_twins`` (linked to the other sets in its equivalence class).
    """
    exploded = members.select(
        "label", "sets", "node", "copies", F.explode("shingles").alias("shingle")
    )
    shingle_counts = (
        exploded.groupBy("label", "sets", "shingle").count().where("count > 1")
    )
    shared_shingles = stage(
        shingle_counts.selectExpr("label", "shingle", "2 * count > sets AS agreed")
    )
    consensus_sizes = stage(
        shared_shingles.groupBy("label").agg(F.count_if("agreed").alias("consensus"))
    )
    fingerprints = [
        F.bit_xor(F.when(F.isnotnull("agreed"), F.xxhash64("shingle", F.lit(salt))))
        for salt in (0, 1)
    ]
    count_exprs = (
        F.count("*").alias("size"),
        F.count("agreed").alias("shared"),
        F.count_if("agreed").alias("near"),
    )
    member_stats = (
        LookupTable(shared_shingles, ["label", "shingle"])
        .onto(exploded, "left")
        .groupBy("label", "node", "copies")
        .agg(
            *count_exprs,
            F.concat_ws(" ", "label", F.count("*"), *fingerprints).alias("twins"),
        )
    )

    def ratio_at_least(numerator: str, denominator: str, min_ratio: Fraction) -> Column:
        return (
            F.expr(numerator) * min_ratio.denominator
            >= F.expr(denominator) * min_ratio.numerator
        )

    in_core = ratio_at_least(
        "near", "size + nvl(consensus, 0) - near", (1 + threshold) / 2
    ).alias("in_core")
    is_isolated = (~ratio_at_least("shared", "size", threshold)).alias("is_apart")
    links_equivalents = ratio_at_least("shared", "2 * size - shared", threshold).alias(
        "links_twins"
    )
    with_consensus = LookupTable(consensus_sizes, ["label"]).onto(member_stats, "left")
    return with_consensus.select(
        "node", "copies", "twins", in_core, is_isolated, links_equivalents
    )


def _in_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to all of its tiles. Core blocks are numbered last and never paired with each other."""
    block_expr = "if(in_core, other_blocks + pmod(xxhash64(node), core_blocks), pmod(xxhash64(node), other_blocks))"
    paired_expr = "explode(sequence(0, other_blocks + if(in_core, 0, core_blocks) - 1))"
    replicated = members.where("other_blocks > 0").selectExpr(
        "*", f"{block_expr} AS block", f"{paired_expr} AS facing"
    )
    tile_coords = (
        "least(block, facing) AS tile_row",
        "greatest(block, facing) AS tile_column",
    )
    tiles = replicated.selectExpr(
        "label", *tile_coords, "block", "node", "copies", "shingles"
    )
    return tiles.repartition(
        task_count(tiles), *tiles.columns[:3]
    ).sortWithinPartitions(*tiles.columns[:4])


def _compare_members(
    members: DataFrame, threshold: Fraction, block_shingles: int
) -> DataFrame:
    """Find exact links for members with an ``in_core`` column, capping each tile at one task's share of the work."""
    in_core = F.col("in_core")
    group_stats = stage(
        members.groupBy("label").agg(
            _sum_weights(in_core).alias("core"),
            _sum_weights(~in_core).alias("others"),
            F.min(F.when(in_core, F.col("node"))).alias("root"),
            F.sum(F.when(in_core, F.col("copies"))).alias("core_copies"),
        )
    )
    total_cost = group_stats.selectExpr(
        "nvl(sum(others * (others / 2 + core)), 0)"
    ).first()[0]
    block_size = min(
        block_shingles,
        max(_MIN_BLOCK_WEIGHT, math.sqrt(total_cost / task_count(members))),
    )
    block_counts = {
        "core_blocks": F.ceil(F.col("core") / block_size),
        "other_blocks": F.ceil(F.col("others") / block_size),
    }
    with_stats = LookupTable(group_stats.withColumns(block_counts), ["label"]).onto(
        members
    )
    core_links = (
        with_stats.where(in_core)
        .selectExpr("node", "root", "core_copies - copies AS links")
        .where("links > 0")
    )
    return map_rows(
        _in_tiles(with_stats), partial(_verify_tiles, threshold), _RESULT_SCHEMA
    ).union(core_links)


def _propagate_links_to_equivalents(
    links: DataFrame, classified: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Return the rows missing from ``links``: links inherited from a representative and links between equivalents."""
    totals = links.groupBy(F.col("node").alias("leader")).agg(
        F.sum("links").alias("outward")
    )
    with_totals = representatives.join(totals, "leader", "left")
    equivalents = LookupTable(
        stage(with_totals.select("twins", "leader", "all_copies", "outward")), ["twins"]
    ).onto(classified)
    links_expr = "if(node = leader, 0, nvl(outward, 0)) + if(links_twins, all_copies - copies, 0) AS links"
    return equivalents.selectExpr("node", "leader AS root", links_expr).where(
        "links > 0"
    )


def find_exact_links(
    members: DataFrame, threshold: float, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Find links within groups, given staged rows of ``label``, ``node``, ``copies``, ``size`` and ``shingles``.

    Returns rows of ``node``, ``root`` and ``links``. Summing ``links`` for a node gives the total ``copies`` of all
    other nodes similar to it. The (node, root) edges have the same connected components as the similarity graph.
    """
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    groups = members.groupBy("label").agg(
        F.count("*").alias("sets"), _sum_weights(F.lit(True)).alias("weight")
    )
    large_groups = LookupTable(
        stage(groups.where(F.col("weight") > block_shingles).drop("weight")), ["label"]
    )
    if large_groups.is_empty:
        return _compare_members(
            members.withColumn("in_core", F.lit(False)), exact_threshold, block_shingles
        )

    classified = stage(
        _classify_members(large_groups.onto(members), exact_threshold).where(
            "NOT is_apart"
        )
    )
    agg_exprs = F.min("node").alias("leader"), F.sum("copies").alias("all_copies")
    representatives = stage(classified.groupBy("twins", "in_core").agg(*agg_exprs))
    representative_lookup = LookupTable(
        representatives.selectExpr("leader AS node", "all_copies AS copies", "in_core"),
        ["node"],
    )
    small_group_members = large_groups.onto(members, "left_anti").withColumn(
        "in_core", F.lit(False)
    )
    members_to_compare = small_group_members.unionByName(
        representative_lookup.onto(members.drop("copies"))
    )
    links = stage(_compare_members(members_to_compare, exact_threshold, block_shingles))
    return links.union(
        _propagate_links_to_equivalents(links, classified, representatives)
    )
