"""Chosen Path set similarity search (Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join").

Buckets are split recursively on sampled sketch tokens: sets that share a sampled token form a child bucket. The
sampling rate keeps a pair at the threshold in one common child on average, while less similar pairs are quickly
separated. Small buckets are compared by brute force, and the search is repeated enough times to meet the target recall.

Spark splits the buckets, a few levels per shuffle, until they fit in a task. Each task then finishes the search
locally, processing many buckets per batch.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.graph.components import min_connected_indices
from firmlake.llm.arrays import (
    items,
    splitmix64_mix,
    offsets,
    parent_indices,
    random_numbers,
    concat_ranges,
    runs,
    slices_by_size,
)
from firmlake.llm.columns import map_rows, task_count
from firmlake.llm.similarity.shingles import SKETCH_TOKENS, sketch_matrix
from firmlake.operators.joins import LookupTable
from firmlake.operators.relational import union_all
from firmlake.storage.scratch import stage

LEVELS_PER_SHUFFLE = 3
MAX_DEPTH = 12

_LINK_SCHEMA = pa.schema({"src": pa.int64(), "dst": pa.int64()})
_ROWS_PER_BATCH = 10_000
_PAIRS_PER_BATCH = 50_000


@dataclass(frozen=True)
class ChosenPathSearch:
    """Search parameters for finding pairs with a similarity of at least ``threshold``.

    Two sets are a candidate pair if they share a bucket of at most ``leaf_sets`` sets in any of the ``runs`` and their
    sketches share at least ``min_shared`` tokens. Buckets of up to ``task_sets`` sets are searched within one task.
    """

    threshold: float
    runs: int
    min_shared: int
    seed: int = 0
    leaf_sets: int = 32
    task_sets: int = 20_000

    @classmethod
    def for_recall(
        cls, threshold: float, recall: float, **options: int
    ) -> ChosenPathSearch:
        """Create a search with enough runs to achieve ``recall`` for pairs at the threshold, even at maximum depth."""
        if not (0.5 <= threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must be from 0.5 to 1, and the recall between 0 and 1."
            )
        shared_counts = np.arange(SKETCH_TOKENS + 1)
        binomial_coeffs = np.array(
            [math.comb(SKETCH_TOKENS, k) for k in shared_counts], dtype=float
        )
        pmf = (
            binomial_coeffs
            * threshold**shared_counts
            * (1 - threshold) ** (SKETCH_TOKENS - shared_counts)
        )
        # Allocate up to half of the false-negative budget to the sketch filter and the rest to the splits.
        min_shared = int(np.searchsorted(np.cumsum(pmf), (1 - recall) / 2, "right"))

        min_samples, extra_sample_prob = divmod(1 / threshold, 1)
        collision_prob = np.ones(len(shared_counts))
        for _ in range(MAX_DEPTH):
            miss_prob = 1 - shared_counts / SKETCH_TOKENS * collision_prob
            collision_prob = 1 - miss_prob**min_samples * (
                1 - extra_sample_prob + extra_sample_prob * miss_prob
            )
        num_runs = next(
            n
            for n in count(1)
            if (pmf * (1 - (1 - collision_prob) ** n))[min_shared:].sum() >= recall
        )
        return cls(threshold, num_runs, min_shared, **options)

    def split(
        self, sketches: np.ndarray, set_ids: np.ndarray, paths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign each set to children of its current bucket. The bucket's path seeds the token sampling."""
        hashes = splitmix64_mix(paths)
        sample_counts = (1 / self.threshold + (hashes >> 40) / 2**24).astype(np.int64)
        set_ids = np.repeat(set_ids, sample_counts)
        hashes = np.repeat(hashes, sample_counts)
        hashes = splitmix64_mix(
            hashes
            + concat_ranges(np.zeros_like(sample_counts), sample_counts).astype(
                np.uint64
            )
        )
        return set_ids, splitmix64_mix(
            hashes + sketches[set_ids, (hashes % SKETCH_TOKENS).astype(np.int64)]
        )


def _expand_paths(
    search: ChosenPathSearch, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slices_by_size(
            batch["paths"].value_lengths().to_numpy(), _ROWS_PER_BATCH
        ):
            chunk = batch[row_slice]
            sketches = sketch_matrix(items(chunk["sketch"]))
            set_ids = parent_indices(chunk["paths"].value_lengths().to_numpy())
            paths = chunk["paths"].flatten().to_numpy().view(np.uint64)
            for _ in range(LEVELS_PER_SHUFFLE):
                set_ids, paths = search.split(sketches, set_ids, paths)
            yield pa.record_batch(
                {"node": chunk["node"].take(set_ids), "path": paths.view(np.int64)}
            )


def _brute_force_pairs(
    search: ChosenPathSearch,
    sketches: np.ndarray,
    set_ids: np.ndarray,
    sizes: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield the candidate pairs within leaf buckets. ``set_ids`` concatenates buckets of the given ``sizes``."""
    pair_counts = np.repeat(offsets(sizes)[1:], sizes) - np.arange(len(set_ids)) - 1
    left = np.repeat(set_ids, pair_counts)
    right = set_ids[concat_ranges(np.arange(len(set_ids)) + 1, pair_counts)]
    pair_keys, _ = runs(
        np.sort(np.minimum(left, right) << 32 | np.maximum(left, right))
    )
    for start in range(0, len(pair_keys), _PAIRS_PER_BATCH):
        pairs = np.stack(
            np.divmod(pair_keys[start : start + _PAIRS_PER_BATCH], 1 << 32)
        )
        yield pairs[
            :,
            (sketches[pairs[0]] == sketches[pairs[1]]).sum(axis=1) >= search.min_shared,
        ]


def _search_buckets(
    search: ChosenPathSearch, depth: int, members: list[tuple]
) -> Iterator[tuple]:
    """Finish searching complete buckets locally and return a spanning forest that connects the candidate pairs."""
    paths, nodes, packed_sketches = zip(*members)
    nodes, first_indices, set_ids = np.unique(
        nodes, return_index=True, return_inverse=True
    )
    sketches = sketch_matrix([packed_sketches[i] for i in first_indices])
    paths = np.array(paths).view(np.uint64)
    roots = np.arange(len(nodes))
    while len(set_ids):
        order = np.argsort(paths)
        set_ids, paths = set_ids[order], paths[order]
        _, bucket_sizes = runs(paths)
        is_leaf = bucket_sizes <= search.leaf_sets
        in_leaf = np.repeat(is_leaf, bucket_sizes)
        pair_batches = list(
            _brute_force_pairs(
                search, sketches, set_ids[in_leaf], bucket_sizes[is_leaf]
            )
        )
        set_ids = set_ids[~in_leaf]
        paths = paths[~in_leaf]
        if depth < MAX_DEPTH:
            (set_ids, paths), depth = search.split(sketches, set_ids, paths), depth + 1
        else:
            pair_batches.append(
                np.stack([set_ids[:-1], set_ids[1:]])[:, paths[:-1] == paths[1:]]
            )
            set_ids = set_ids[:0]
        for left, right in pair_batches:
            roots = min_connected_indices(len(nodes), roots[left], roots[right])[roots]
    is_non_root = roots != np.arange(len(nodes))
    return zip(nodes[roots[is_non_root]].tolist(), nodes[is_non_root].tolist())


def _search_buckets_in_batches(
    search: ChosenPathSearch, depth: int, members: Iterator[tuple]
) -> Iterator[tuple]:
    batch = []
    for member in members:
        if len(batch) >= _ROWS_PER_BATCH and member[0] != batch[-1][0]:
            yield from _search_buckets(search, depth, batch)
            batch = []
        batch.append(member)
    if batch:
        yield from _search_buckets(search, depth, batch)


def _find_shared_buckets(assignments: DataFrame, search: ChosenPathSearch) -> DataFrame:
    """Return the path, set count and minimum node of each bucket with multiple sets, deduplicating identical leaves."""
    buckets = assignments.groupBy("path").agg(
        F.count("*").alias("sets"),
        F.min("node").alias("anchor"),
        F.bit_xor(F.xxhash64("node")).alias("content"),
    )
    dedup_key = (
        F.when(F.col("sets") <= search.leaf_sets, F.col("content"))
        .otherwise(F.col("path"))
        .alias("identity")
    )
    grouped_buckets = buckets.filter("sets > 1").groupBy(dedup_key, "sets", "anchor")
    return grouped_buckets.agg(F.min("path").alias("path")).drop("identity")


def _with_sketches(members: DataFrame, sketches: DataFrame) -> DataFrame:
    paths = members.groupBy("node").agg(F.collect_list("path").alias("paths"))
    return sketches.join(paths, "node").select("node", "sketch", "paths")


def find_candidate_links(sketches: DataFrame, search: ChosenPathSearch) -> DataFrame:
    """Return links (``src``, ``dst``) that connect all candidate pairs, given rows of ``node`` and ``sketch``.

    If a bucket is still oversized at ``MAX_DEPTH``, its sets share that many sampled tokens. They are all treated as
    candidates and connected with one link per set.
    """
    root_paths = random_numbers(search.seed, search.runs).view(np.int64).tolist()
    frontier = sketches.select("node", "sketch", F.lit(root_paths).alias("paths"))
    links = []
    for depth in range(LEVELS_PER_SHUFFLE, MAX_DEPTH + 1, LEVELS_PER_SHUFFLE):
        assignments = frontier.mapInArrow(
            partial(_expand_paths, search), "node bigint, path bigint"
        )
        members = stage(
            LookupTable(
                stage(_find_shared_buckets(assignments, search)), ["path"]
            ).onto(assignments)
        )
        task_sized = _with_sketches(
            members.filter(F.col("sets") <= search.task_sets), sketches
        )
        by_bucket = task_sized.select(
            F.explode("paths").alias("path"), "node", "sketch"
        )
        by_bucket = by_bucket.repartition(
            task_count(sketches), "path"
        ).sortWithinPartitions("path")
        links.append(
            map_rows(
                by_bucket,
                partial(_search_buckets_in_batches, search, depth),
                _LINK_SCHEMA,
            )
        )

        oversized = members.filter(F.col("sets") > search.task_sets)
        if oversized.isEmpty():
            break
        frontier = _with_sketches(oversized, sketches)
    else:
        links.append(
            oversized.filter("node != anchor").selectExpr(
                "anchor AS src", "node AS dst"
            )
        )
    return union_all(links).distinct()
