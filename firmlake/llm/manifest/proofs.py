"""Verify rows against a manifest with Merkle inclusion proofs, built by a recursive CTE that walks from leaf to root.

Each iteration follows a parent link, adds that level's sibling hashes to the proof, and combines them with the running
hash. Siblings are emitted as one row per iteration and collected at the end: Spark shuffles the rows of every
iteration, so accumulating an array would reshuffle each sibling once for every level above it.

The tree is traversed in three tiers: bottom, middle and top (the crown). The bottom tier is traversed once per row.
Rows that reach the same node share all remaining siblings, so the rest of the path is computed once per node and
applied to each row's hash after the last shuffle. This keeps the shuffle size per row independent of the tree height.

The bottom and middle tiers have many nodes with few leaves each, so they use shuffle joins. The top tier is heavily
skewed, with half of all leaves under a single node, but has few nodes, so it uses a broadcast join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.nested import quoted
from firmlake.llm.manifest.tree import (
    LEAVES,
    MAX_HEIGHT,
    NODES,
    length_prefixed,
    leaf_hash,
    read_summary,
)
from firmlake.operators.joins import LookupTable, having_keys
from firmlake.operators.ordered import with_row_number
from firmlake.storage.parquet import load_table
from firmlake.storage.scratch import stage

# Top-tier nodes each cover more than 1 / CROWN_WIDTH of all leaves, so there are at most this many per level.
CROWN_WIDTH = 1 << 14
# The bottom tier spans at most three levels. The leaf limit ensures that its nodes' descendants are also in the tier.
_IN_BOTTOM_SUBTREE_SQL = f"leaves <= 4 AND node % {MAX_HEIGHT} < 3"

# LIMIT ALL disables Spark's recursion row limit, which would stop the query at one million rows.
PROOF_PATH_SQL = f"""
WITH RECURSIVE climb (claim, node, height, step, folded) MAX RECURSION LEVEL {MAX_HEIGHT + 1} AS (
    SELECT claim, node, height, CAST(NULL AS struct<before: binary, after: binary>), folded FROM {{starts}}
    UNION ALL
    SELECT claim, parent, height + 1, struct(before, after), unhex(sha2(lower(hex(before || folded || after)), 256))
    FROM climb JOIN {{nodes}} AS nodes ON climb.node = nodes.node
)
SELECT * FROM climb LIMIT ALL
"""


def _hex(value: Column | str) -> Column:
    return F.lower(F.hex(value))


def _climb(starts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Traverse ``nodes`` upward and return each claim's final node, running hash and sibling hashes (``steps``)."""
    steps_df = starts.sparkSession.sql(PROOF_PATH_SQL, starts=starts, nodes=nodes)
    path = F.sort_array(F.collect_list(F.struct("height", "step", "node", "folded")))
    paths_df = steps_df.repartition("claim").groupBy("claim").agg(path.alias("path"))
    endpoints_df = paths_df.select(
        "claim",
        F.element_at("path", -1).alias("top"),
        F.array_compact("path.step").alias("steps"),
    )
    return endpoints_df.select("claim", "top.node", "top.folded", "steps")


def _onward(paths_df: DataFrame) -> DataFrame:
    """Build the next tier's start rows: one per distinct end node, with the node ID as claim ID and a null hash."""
    end_nodes_df = paths_df.select("node").distinct()
    return end_nodes_df.selectExpr(
        "node AS claim", "node", "0 AS height", "CAST(NULL AS binary) AS folded"
    )


def _apply_proof_step(folded: Column, step: Column) -> Column:
    return F.sha2(F.concat(_hex(step["before"]), folded, _hex(step["after"])), 256)


def _assign_start_leaves(claims_df: DataFrame) -> DataFrame:
    """Assign each matched claim a starting leaf, round-robin across duplicate leaves, which are adjacent."""
    matched_df = claims_df.selectExpr(
        "claim", "leaf.node", "leaf.copies", "0 AS height", "hash AS folded"
    ).dropna()
    duplicates_df = matched_df.filter("copies > 1")
    if duplicates_df.isEmpty():
        return matched_df
    numbered_df = with_row_number(duplicates_df, ["node"], ["claim"], "turn")
    assigned_df = numbered_df.withColumn(
        "node", F.expr(f"node + (turn - 1) % copies * {MAX_HEIGHT}")
    ).drop("turn")
    return matched_df.filter("copies = 1").unionByName(assigned_df)


class Manifest:
    """A manifest saved in ``folder`` by ``write_manifest``. ``root`` is a hex string, or None if ``size`` is 0."""

    def __init__(self, spark: SparkSession, folder: str):
        self.root, self.size, self._key, self._fields = read_summary(spark, folder)
        self.leaves = load_table(spark, folder, LEAVES)
        self.nodes = load_table(spark, folder, NODES)

    def _claims(self, rows: DataFrame) -> DataFrame:
        """Build one inclusion claim per row: the row's hash and its leaf, matched by hash or, failing that, by key."""
        encoded_key = length_prefixed(self.leaves, "key").alias("name")
        leaf = F.struct(
            F.min("node").alias("node"), F.count("*").alias("copies"), "hash", "subroot"
        )
        leaves_df = stage(
            self.leaves.groupBy("hash", "subroot", encoded_key)
            .agg(leaf.alias("leaf"))
            .drop("subroot")
        )
        claims_df = rows.select(
            F.col(quoted(self._key)).alias("key"), leaf_hash(rows, self._fields)
        )
        claims_df = stage(
            claims_df.select(
                "*", encoded_key, F.monotonically_increasing_id().alias("claim")
            )
        )
        joined_df = stage(
            LookupTable(leaves_df.drop("name"), ["hash"]).onto(claims_df, "left")
        )

        unmatched_df = joined_df.filter("leaf IS NULL").drop("leaf")
        first_leaves_df = stage(
            having_keys(leaves_df, unmatched_df, ["name"])
            .groupBy("name")
            .agg(F.min("leaf").alias("leaf"))
        )
        return joined_df.filter("leaf IS NOT NULL").unionByName(
            stage(LookupTable(first_leaves_df, ["name"]).onto(unmatched_df, "left"))
        )

    def verify(self, rows: DataFrame) -> DataFrame:
        """Return each row's key, ``leaf``, ``subroot``, ``root``, ``proof``, ``folded_root`` and ``verified``.

        Each row is checked against the leaf with the same hash, falling back to the first leaf with the same key.
        ``proof`` lists that leaf's sibling hashes, bottom-up and left to right. ``folded_root`` is the root recomputed
        from the row's hash and the proof, and ``verified`` is true if it equals ``root``. Hashes are lowercase hex.

        Key matching is null-safe. A row with an unknown key has null hashes and is not verified. Duplicate rows are
        each assigned a leaf, empty input returns an empty result, and columns not covered by the manifest are not read.
        """
        claims_df = self._claims(rows)
        non_root_nodes_df = self.nodes.filter("parent IS NOT NULL")
        is_bottom_tier = F.expr(_IN_BOTTOM_SUBTREE_SQL)
        upper_nodes_df = non_root_nodes_df.filter(~is_bottom_tier)
        is_top_tier = F.col("leaves") > self.size // CROWN_WIDTH
        bottom_paths_df = stage(
            _climb(
                _assign_start_leaves(claims_df),
                non_root_nodes_df.filter(is_bottom_tier).hint("merge"),
            )
        )
        middle_paths_df = stage(
            _climb(
                _onward(bottom_paths_df),
                upper_nodes_df.filter(~is_top_tier).hint("merge"),
            )
        )
        top_paths_df = stage(
            _climb(
                _onward(middle_paths_df),
                F.broadcast(upper_nodes_df.filter(is_top_tier)),
            )
        )
        shared_paths_df = middle_paths_df.join(
            top_paths_df.selectExpr("claim AS node", "steps AS above").hint("merge"),
            "node",
        )
        proofs_df = (
            claims_df.select("claim", "key", "leaf")
            .join(bottom_paths_df.hint("merge"), "claim", "left")
            # Give rows with unknown keys a unique, non-matching node ID to avoid skew from null join keys.
            .withColumn("node", F.expr("nvl(node, -1 - claim)"))
            .join(
                shared_paths_df.selectExpr(
                    "claim AS node", "steps || above AS above"
                ).hint("merge"),
                "node",
                "left",
            )
            .withColumn(
                "folded_root", F.aggregate("above", _hex("folded"), _apply_proof_step)
            )
        )
        sibling_hashes = F.transform(
            F.concat("steps", "above"),
            lambda step: _hex(F.concat(step["before"], step["after"])),
        )
        root = F.lit(self.root).cast("string")
        return proofs_df.select(
            F.col("key").alias(self._key),
            _hex("leaf.hash").alias("leaf"),
            _hex("leaf.subroot").alias("subroot"),
            root.alias("root"),
            F.regexp_extract_all(
                F.array_join(sibling_hashes, ""), F.lit(".{64}"), 0
            ).alias("proof"),
            "folded_root",
            F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified"),
        )
