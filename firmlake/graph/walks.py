"""Iteratively propagate weights along the edges of a graph.

A node with a very high out-degree would skew the join in each step. Its edges are therefore salted into buckets of
bounded size, and its incoming rows are replicated to each bucket. While walks from many origins are active, they could
all converge on one node, so the incoming rows are salted too.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlake.operators.joins import TILE_ROWS, LookupTable, tiled_join
from firmlake.operators.relational import union_all
from firmlake.storage.scratch import stage

EDGES_PER_PART = 20_000

_STEPS_PER_STAGE = 5
# Traversing from this many unnecessary origins costs no more than a few extra iterations to prune them.
_SMALL_ORIGIN_COUNT = 32


def _parts(degree_col: str, part_edges: int) -> Column:
    return F.ceil(F.col(degree_col) / part_edges)


def _dealt(edges: DataFrame, part_edges: int) -> tuple[DataFrame, DataFrame]:
    """Return the out-``degree`` of each source ``node``, and the edges with a salt (``part``) and ``dst_degree``."""
    edges = stage(edges)
    degrees = stage(
        edges.groupBy(F.col("src").alias("node")).agg(F.count("*").alias("degree"))
    )
    src_degrees = LookupTable(degrees.toDF("src", "degree"), ["src"])
    dst_degrees = LookupTable(degrees.toDF("dst", "dst_degree"), ["dst"])
    salted_edges = src_degrees.onto(edges).withColumn(
        "part", F.pmod(F.xxhash64("dst"), _parts("degree", part_edges))
    )
    return degrees, stage(dst_degrees.onto(salted_edges.drop("degree"), "left"))


def _join_outgoing_edges(
    arrivals: DataFrame, dealt: DataFrame, part_edges: int
) -> DataFrame:
    """Join ``arrivals``, which have a ``node`` and its ``degree``, to the node's salted outgoing edges in ``dealt``."""
    salts = F.sequence(F.lit(0), _parts("degree", part_edges) - 1)
    replicated = arrivals.withColumn("part", F.explode(salts)).withColumnRenamed(
        "node", "src"
    )
    return replicated.join(dealt, ["src", "part"])


def _join_outgoing_edges_tiled(
    arrivals: DataFrame, dealt: DataFrame, tile_rows: int
) -> DataFrame:
    """Join like ``_join_outgoing_edges``, but for staged ``arrivals`` with any number of rows per node."""
    return tiled_join(
        arrivals.withColumnRenamed("node", "src"), dealt, ["src"], tile_rows
    )


def page_rank(
    edges: DataFrame,
    steps: int = 20,
    damping: float = 0.85,
    part_edges: int = EDGES_PER_PART,
) -> DataFrame:
    """Return ``node``, ``degree`` and PageRank ``score`` after ``steps`` iterations over distinct undirected edges."""
    degrees, salted_edges = _dealt(
        edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)"), part_edges
    )
    num_nodes = max(degrees.count(), 1)
    new_score = (
        (1 - damping) / num_nodes + damping * F.sum(F.col("score") / F.col("degree"))
    ).alias("score")
    group_keys = [F.col("dst").alias("node"), F.col("dst_degree").alias("degree")]

    scores = degrees.withColumn("score", F.lit(1 / num_nodes))
    for step in range(steps):
        if step and step % _STEPS_PER_STAGE == 0:
            scores = stage(scores)
        scores = (
            _join_outgoing_edges(scores, salted_edges, part_edges)
            .groupBy(*group_keys)
            .agg(new_score)
        )
    return scores


def _advance_frontier(
    frontier: DataFrame, steps: int, join_edges: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Extend the frontier's walks by 1 to ``steps`` edges in a single, non-branching query plan.

    For each ``origin`` and ``node``, return the ``total`` weight of those walks and the minimum number of ``steps``.
    ``weight`` sums only the walks that took every step, and is null if there are none.
    """
    group_keys = [
        "origin",
        F.col("dst").alias("node"),
        F.col("dst_degree").alias("degree"),
    ]
    weighted_sums = [
        F.expr(f"sum({name} * factor) AS {name}") for name in ("total", "weight")
    ]
    reached = frontier.selectExpr(
        "origin", "node", "degree", "weight AS total", "weight", "0 AS steps"
    )
    shorter_walk_seeds = reached.withColumn("weight", F.lit(None))
    for step in range(steps):
        extended_walks = join_edges(
            reached.union(shorter_walk_seeds) if step else reached
        )
        reached = extended_walks.groupBy(*group_keys).agg(
            *weighted_sums, F.expr("min(steps) + 1 AS steps")
        )
    return reached


def prune_starts(
    starts: DataFrame, edges: DataFrame, max_hops: int, min_total: float
) -> DataFrame:
    """Filter ``starts`` for ``walk_totals``, pruning origins whose total cannot reach ``min_total`` at any node.

    A node's inflow is the sum of its incoming edge factors. The combined weight of all walks of a given length between
    two nodes is at most the largest product of inflows along any of them, because normalizing by those inflows turns
    the weights into probabilities of a reverse random walk. This upper bound needs only one value per node and step,
    regardless of the number of upstream origins and downstream nodes.
    """
    inflows = stage(
        edges.withColumn("inflow", F.sum("factor").over(Window.partitionBy("dst")))
    )
    edge_peaks = inflows.withColumn("peak", F.lit(1.0))
    bounds = starts.withColumn("bound", F.col("weight"))
    for hops in range(2, max_hops + 1):
        peaks = stage(
            edge_peaks.groupBy(F.col("src").alias("node")).agg(
                F.expr("max(inflow * peak) AS peak")
            )
        )
        updated = bounds.join(peaks, "node", "left").withColumn(
            "bound", F.expr("bound + weight * nvl(peak, 0)")
        )
        bounds = stage(
            updated.withColumn(
                "goes_on", F.col("peak").isNotNull() & F.lit(hops < max_hops)
            ).drop("peak")
        )
        agg_exprs = F.sum("bound").alias("bound"), F.bool_or("goes_on").alias("goes_on")
        origins = (
            bounds.groupBy("origin")
            .agg(*agg_exprs)
            .withColumn("may_reach", F.col("bound") >= min_total)
        )
        if origins.filter("goes_on AND NOT may_reach").count() <= _SMALL_ORIGIN_COUNT:
            candidate_origins = LookupTable(
                stage(origins.filter("goes_on OR may_reach").select("origin")),
                ["origin"],
            )
            return candidate_origins.onto(bounds, "left_semi").select(*starts.columns)
        edge_peaks = inflows.join(peaks.withColumnRenamed("node", "dst"), "dst")
    return starts


def walk_totals(
    starts: DataFrame,
    edges: DataFrame,
    max_hops: int,
    part_edges: int = EDGES_PER_PART,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Sum the weights of all walks of up to ``max_hops`` edges. A walk's weight is the product of its edge weights.

    ``starts`` holds the first hops, as ``origin``, ``node`` and ``weight``; later hops use ``edges``, weighted by
    ``factor``. The result has one row per ``origin`` and reached ``node``, with the ``total`` weight, the ``direct``
    (single-hop) weight and the length of the ``shortest`` walk. Walks of equal length are aggregated at each hop, so
    cost is independent of their number. Most walks end early, so iterations cover more hops as the frontier shrinks.
    """
    degrees, salted_edges = _dealt(edges, part_edges)
    frontier = stage(starts.join(degrees, "node", "left"))
    subtotals = [
        frontier.selectExpr(
            "origin", "node", "weight AS total", "weight AS direct", "1 AS shortest"
        )
    ]
    hops = 1
    while hops < max_hops:
        frontier = frontier.filter("weight IS NOT NULL AND degree IS NOT NULL")
        num_origins = frontier.select("origin").distinct().count()
        if not num_origins:
            break
        if num_origins > tile_rows:
            steps = 1
            join_edges = partial(
                _join_outgoing_edges_tiled, dealt=salted_edges, tile_rows=tile_rows
            )
        else:
            steps = min(hops + 1, _STEPS_PER_STAGE, max_hops - hops)
            join_edges = partial(
                _join_outgoing_edges, dealt=salted_edges, part_edges=part_edges
            )
        frontier = stage(_advance_frontier(frontier, steps, join_edges))
        subtotals.append(
            frontier.selectExpr(
                "origin", "node", "total", "0D AS direct", f"steps + {hops} AS shortest"
            )
        )
        hops += steps
    agg_exprs = [
        F.sum("total").alias("total"),
        F.sum("direct").alias("direct"),
        F.min("shortest").alias("shortest"),
    ]
    return union_all(subtotals).groupBy("origin", "node").agg(*agg_exprs)
