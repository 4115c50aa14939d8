"""Strongly connected components (SCCs): sets of mutually reachable nodes.

An SCC lies within one connected component, and most components are tiny. Those up to a size limit are hashed into
buckets and searched within tasks. Larger ones are split by forward-backward reachability (Fleischer, Hendrickson and
Pınar, "On identifying strongly connected components in parallel", 2000) until none exceeds the limit.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.graph.components import component_labels, assign_group_ids
from firmlake.operators.joins import LookupTable, having_keys
from firmlake.operators.relational import union_all
from firmlake.storage.scratch import checkpoint, stage

EDGES_PER_TASK = 250_000


def _dfs_postorder(
    start: int, adjacency: dict[int, list[int]], visited: set[int]
) -> Iterator[int]:
    """Yield the unvisited nodes reachable from ``start`` in depth-first postorder, adding them to ``visited``."""
    stack: list[tuple[int | None, Iterable[int]]] = [(None, iter([start]))]
    while stack:
        next_node = next((node for node in stack[-1][1] if node not in visited), None)
        if next_node is not None:
            visited.add(next_node)
            stack.append((next_node, iter(adjacency.get(next_node, ()))))
        elif (finished_node := stack.pop()[0]) is not None:
            yield finished_node


def _label_bucket_sccs(edges: pa.Table) -> pa.Table:
    """Label each node in a bucket with its SCC, using Kosaraju's algorithm."""
    forward = defaultdict(list)
    backward = defaultdict(list)
    for src, dst in zip(edges["src"].to_pylist(), edges["dst"].to_pylist()):
        forward[src].append(dst)
        backward[dst].append(src)
    visited, labelled = set(), set()
    postorder = [
        node for start in forward for node in _dfs_postorder(start, forward, visited)
    ]
    labels = {
        node: start
        for start in reversed(postorder)
        for node in _dfs_postorder(start, backward, labelled)
    }
    return pa.table({"node": list(labels), "label": list(labels.values())})


def _min_reachable_nodes(edges: DataFrame, seed: int) -> DataFrame:
    """Find each ``node``'s lowest-hash ancestor (``above``) and descendant (``below``), including the node itself.

    Each node receives labels from its neighbours and from its current choice, so long chains converge quickly.
    """
    arcs = edges.selectExpr(
        "stack(2, 'above', src, dst, 'below', dst, src) AS (side, informant, node)"
    )
    state = stage(
        edges.selectExpr("explode(array(src, dst)) AS node")
        .distinct()
        .selectExpr(
            "explode(array('above', 'below')) AS side", "node", "node AS choice"
        )
    )
    while True:
        links = arcs.unionByName(
            state.selectExpr("side", "choice AS informant", "node")
        )
        messages = LookupTable(
            state.selectExpr("side", "node AS informant", "choice"),
            ["side", "informant"],
        ).onto(links)
        current = state.selectExpr("side", "node", "choice", "choice AS before")
        state = stage(
            union_all([current, messages.drop("informant")])
            .groupBy("side", "node")
            .agg(
                F.min_by(
                    "choice", F.struct(F.xxhash64("choice", F.lit(seed)), "choice")
                ).alias("choice"),
                F.max("before").alias("before"),
            )
        )
        if state.filter("choice != before").isEmpty():
            return stage(
                state.groupBy("node").pivot("side", ["above", "below"]).max("choice")
            )


def _split_sccs(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Return node labels for the SCCs resolved in this iteration, and the edges that may belong to other SCCs.

    All members of an SCC share the same ``above`` and ``below``. If both are the same node, the SCC contains that node.
    """
    reachability = _min_reachable_nodes(edges, seed)
    unresolved = reachability.filter("above != below")
    outgoing = LookupTable(unresolved.withColumnRenamed("node", "src"), ["src"]).onto(
        edges
    )
    remaining = LookupTable(
        unresolved.withColumnRenamed("node", "dst"), ["dst", "above", "below"]
    ).onto(outgoing)
    return reachability.filter("above = below").selectExpr(
        "node", "above AS label"
    ), remaining.select("src", "dst")


def rings(edges: DataFrame, edges_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """Return ``node``, ``group_id`` (the smallest member) and ``group_size`` for nodes in SCCs of size two or more."""
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    scc_labels = []
    for seed in count():
        edges = stage(edges.select("src", "dst"))
        edges_with_predecessor = having_keys(
            edges, edges.selectExpr("dst AS src"), ["src"]
        )
        trimmed_edges = stage(
            having_keys(edges_with_predecessor, edges.selectExpr("src AS dst"), ["dst"])
        )

        labels = LookupTable(
            checkpoint(component_labels(trimmed_edges)).withColumnRenamed(
                "node", "src"
            ),
            ["src"],
        )
        labelled_edges = stage(labels.onto(trimmed_edges))
        edge_counts = labelled_edges.groupBy("label").count()
        large = LookupTable(
            checkpoint(
                edge_counts.filter(F.col("count") > edges_per_task).select("label")
            ),
            ["label"],
        )
        num_buckets = max(parallelism, labelled_edges.count() // edges_per_task)
        small = large.onto(labelled_edges, "left_anti").withColumn(
            "bucket", F.pmod(F.xxhash64("label"), num_buckets)
        )
        scc_labels.append(
            small.groupBy("bucket").applyInArrow(
                _label_bucket_sccs, "node bigint, label bigint"
            )
        )
        if large.is_empty:
            return assign_group_ids(union_all(scc_labels)).filter("group_size > 1")

        resolved_labels, edges = _split_sccs(
            stage(large.onto(labelled_edges).select("src", "dst")), seed
        )
        scc_labels.append(resolved_labels)
