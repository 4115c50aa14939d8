"""Connected components by iterative contraction.

Each task contracts every locally connected set of nodes to one representative, chosen by a hash that is reseeded each
iteration. Only edges between different tasks' representatives carry over to the next iteration. A node's edges are
co-located unless there are too many for one task, so each iteration removes a constant fraction of the nodes in
expectation, even on a long chain (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import batched, count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.operators.joins import LookupTable
from firmlake.storage.scratch import checkpoint, stage

# Limits task memory to five million edges at the default Arrow batch size.
_BATCHES_PER_CONTRACTION = 500
# Finish in a single task once at most this many edges remain. Further iterations would be nearly empty.
LAST_PASS_EDGES = 500_000

_CLAIMS = "node bigint, root bigint, home boolean"


def min_connected_indices(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest index in each node's component, given edges between ``left`` and ``right`` indices."""
    parents = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        unmerged = parents[left] != parents[right]
        left = parents[left[unmerged]]
        right = parents[right[unmerged]]
    return parents


def _claims(edges: pa.Table, seed: int) -> pa.RecordBatch:
    """Return each node with its local component's ``root`` and a ``home`` flag that is true if it occurs in ``src``."""
    indices, nodes = pd.factorize(
        np.concatenate([edges["src"].to_numpy(), edges["dst"].to_numpy()])
    )
    hash_order = np.argsort(pd.util.hash_array(nodes ^ seed))
    nodes = nodes[hash_order]
    indices = np.argsort(hash_order)[indices]
    sources, targets = np.split(indices, 2)
    is_source = np.zeros(len(nodes), dtype=bool)
    is_source[sources] = True
    roots = nodes[min_connected_indices(len(nodes), sources, targets)]
    return pa.record_batch({"node": nodes, "root": roots, "home": is_source})


def _contract(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[pa.RecordBatch]:
    for batch_group in batched(batches, _BATCHES_PER_CONTRACTION):
        yield _claims(pa.Table.from_batches(batch_group), seed)


def _contract_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if all_batches := list(batches):
        yield _claims(pa.Table.from_batches(all_batches), seed=0)


def component_labels(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``label`` for every edge endpoint. Nodes share a label if and only if they are connected.

    The edges are read several times, so they should be checkpointed or staged.
    """
    levels = []
    for seed in count():
        if edges.count() <= LAST_PASS_EDGES:
            final_roots = (
                edges.select("src", "dst")
                .repartition(1)
                .mapInArrow(_contract_all, _CLAIMS)
            )
            labels = stage(final_roots.selectExpr("node", "root AS label"))
            break
        symmetric_edges = edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")
        partitioned_edges = symmetric_edges.repartitionByRange(
            "src", "dst"
        ).sortWithinPartitions("src")
        local_roots = stage(
            partitioned_edges.mapInArrow(partial(_contract, seed=seed), _CLAIMS)
        )
        representatives = (
            local_roots.where("home").groupBy("node").agg(F.min("root").alias("label"))
        )
        levels.append(representatives)
        conflicts = local_roots.join(representatives, "node").where("root != label")
        edges = stage(
            conflicts.selectExpr(
                "least(root, label) AS src", "greatest(root, label) AS dst"
            ).distinct()
        )

    for level in reversed(levels):
        merge_lookup = LookupTable(
            checkpoint(labels.selectExpr("node AS label", "label AS merged_into")),
            ["label"],
        )
        labels = merge_lookup.onto(level, "left").selectExpr(
            "node", "nvl(merged_into, label) AS label"
        )
    return labels


def assign_group_ids(labels: DataFrame) -> DataFrame:
    """Replace the arbitrary ``label`` with ``group_id``, the group's smallest node ID, and add ``group_size``."""
    labels = stage(labels)
    groups = labels.groupBy("label").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return LookupTable(checkpoint(groups), ["label"]).onto(labels).drop("label")
