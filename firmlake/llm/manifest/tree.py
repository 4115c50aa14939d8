"""Build a Merkle tree level by level and save it as node rows with parent references.

Each group of rows, such as a language, has its own subtree, and a top-level tree combines their roots (subroots). A
parent's hash is the SHA-256 of its children's concatenated lowercase hex hashes. The texts are read once, and only
hashes are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, TimestampType

from firmlake.functions.nested import quoted
from firmlake.llm.columns import map_rows
from firmlake.operators.joins import LookupTable
from firmlake.operators.ordered import with_row_number
from firmlake.operators.relational import union_all
from firmlake.storage.parquet import is_whole, load_table, save_table
from firmlake.storage.scratch import stage, temporary_stages

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
LEAVES = "manifest_leaves"
NODES = "manifest_nodes"
SUMMARY = "manifest"

# One pass builds all the levels above a block of about this many adjacent nodes.
BLOCK_NODES = 4096
# A node's id is its first leaf's number times this, plus its height above that leaf.
MAX_HEIGHT = 128

_NODE_COLUMNS = ("node", "parent", "hash", "before", "after", "leaves")
_NODE_SCHEMA = pa.schema(
    {
        name: pa.int64()
        for name in ("tree", "position", "width", "node", "leaves", "parent")
    }
    | {name: pa.binary() for name in ("hash", "before", "after")}
)
# Preserve nulls and microsecond precision, regardless of the session config.
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class _Node(NamedTuple):
    node: int
    leaves: int
    hash: bytes


def _to_canonical_text(rows: DataFrame, name: str) -> Column:
    """Serialise a column to a canonical string.

    A plain cast would format timestamps in the session time zone, and render ["a, b"] and ["a", "b"] identically.
    """
    value = F.col(quoted(name))
    data_type = rows.select(value).schema[0].dataType
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return F.to_json(value, _LOSSLESS_JSON_OPTIONS)
    return (
        F.unix_micros(value) if isinstance(data_type, TimestampType) else value
    ).cast("string")


def length_prefixed(rows: DataFrame, name: str) -> Column:
    """Encode a column as ``<UTF-8 byte count>:<value>``, or ``-`` for null, so that concatenation is unambiguous."""
    value = _to_canonical_text(rows, name)
    return F.coalesce(
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")
    )


def leaf_hash(rows: DataFrame, fields: Sequence[str]) -> Column:
    """Return the 32-byte SHA-256 digest of each row's ``fields``, aliased as ``hash``."""
    return F.unhex(
        F.sha2(F.concat(*(length_prefixed(rows, name) for name in fields)), 256)
    ).alias("hash")


def _build_parent_levels(frontier_df: DataFrame, fanout: int, levels: int) -> DataFrame:
    """Build up to ``levels`` parent levels per tree from nodes with a ``position`` in a level of size ``width``.

    Each child gets its ``parent`` and the sibling hashes ``before`` and ``after`` it. Block roots have a null parent.
    """

    def build_subtrees(blocks: Iterator[tuple]) -> Iterator[tuple]:
        for tree, block, width, members in blocks:
            nodes = [_Node(**member) for member in members]
            for _ in range(levels):
                if width == 1:
                    break
                sibling_groups = batched(nodes, fanout)
                nodes = []
                width = -(-width // fanout)
                for children in sibling_groups:
                    hashes = [child.hash for child in children]
                    digest = hashlib.sha256(b"".join(hashes).hex().encode()).digest()
                    nodes.append(
                        _Node(
                            children[0].node + 1,
                            sum(child.leaves for child in children),
                            digest,
                        )
                    )
                    for i, child in enumerate(children):
                        siblings = b"".join(hashes[:i]), b"".join(hashes[i + 1 :])
                        yield tree, None, None, child.node, child.leaves, nodes[
                            -1
                        ].node, child.hash, *siblings
            (root,) = nodes
            yield tree, block, width, root.node, root.leaves, None, root.hash, None, None

    blocks = frontier_df.groupBy(
        "tree", F.expr(f"position DIV {fanout**levels}"), "width"
    )
    return map_rows(
        blocks.agg(F.sort_array(F.collect_list(F.struct(*_Node._fields)))),
        build_subtrees,
        _NODE_SCHEMA,
    )


def _build_trees(
    leaves_df: DataFrame, max_width: int, fanout: int
) -> tuple[DataFrame, DataFrame]:
    """Build the trees above ``leaves_df`` and return their non-root nodes and their roots."""
    levels = 1
    while fanout ** (levels + 1) <= BLOCK_NODES:
        levels += 1
    passes = [stage(_build_parent_levels(leaves_df, fanout, levels))]
    while fanout ** (levels * len(passes)) < max_width:
        passes.append(
            stage(
                _build_parent_levels(
                    passes[-1].filter("parent IS NULL"), fanout, levels
                )
            )
        )
    return union_all(passes).filter("parent IS NOT NULL"), passes[-1].filter(
        "parent IS NULL"
    )


def write_manifest(
    rows: DataFrame,
    output: str,
    fields: Sequence[str] = FIELDS,
    key: str = "doc_id",
    group: str = "lang",
    fanout: int = 2,
) -> None:
    """Write a manifest of the rows' ``fields`` to ``output``, overwriting any existing one. Read it with ``Manifest``.

    Within each ``group``, leaves are sorted by ``key``. Every ``fanout`` adjacent nodes get a parent, as does any
    remainder at the end of the level, until only the group's subroot is left. The subroots, sorted by group, are
    combined into the root in the same way.

    Null groups and keys sort first, and ties on the key are broken by hash. Null and empty values hash differently,
    values are never truncated, and each duplicate row gets its own leaf. Other columns are not read. Empty input has
    no root. Timestamps are hashed as epoch microseconds, and arrays, maps and structs as JSON.

    An existing manifest stays valid until the new tree is built. An interrupted write leaves an incomplete manifest,
    which readers reject, so they never see the leaves of one tree with the root of another.
    """
    if fanout < 2:
        raise ValueError(f"A node needs at least two children, not {fanout}.")
    spark = rows.sparkSession
    sort_columns = (
        F.col(quoted(group)).alias("group"),
        F.col(quoted(key)).alias("key"),
        leaf_hash(rows, fields),
    )
    with temporary_stages(spark):
        hashed = stage(
            rows.select(*sort_columns, F.monotonically_increasing_id().alias("row_no"))
        )
        numbered = stage(
            with_row_number(hashed, [], hashed.columns, "leaf_no").withColumn(
                "name", length_prefixed(hashed, "group")
            )
        )
        trees = stage(
            numbered.groupBy("name").agg(
                F.min("leaf_no").alias("tree"), F.count("*").alias("width")
            )
        )
        n_trees, max_width = trees.selectExpr("count(*)", "nvl(max(width), 0)").first()
        with_trees = LookupTable(trees, ["name"]).onto(numbered)
        leaves = with_trees.selectExpr(
            "*",
            "leaf_no - tree AS position",
            f"leaf_no * {MAX_HEIGHT} AS node",
            "1L AS leaves",
        )

        lower_nodes, subroots = _build_trees(leaves, max_width, fanout)
        top_tree_columns = {
            "tree": F.lit(0),
            "position": F.col("place") - 1,
            "width": F.lit(n_trees),
        }
        upper_nodes, root = _build_trees(
            with_row_number(subroots, [], ["tree"], "place").withColumns(
                top_tree_columns
            ),
            n_trees,
            fanout,
        )

        totals = root.selectExpr(
            "lower(hex(max(hash))) AS root", "nvl(max(leaves), 0) AS leaves"
        )
        summary = totals.withColumns({"key": F.lit(key), "fields": F.lit(list(fields))})
        with_subroots = LookupTable(
            subroots.selectExpr("tree", "hash AS subroot"), ["tree"]
        ).onto(leaves)
        save_table(summary.limit(0), output, SUMMARY)
        save_table(
            with_subroots.select("key", "group", "node", "hash", "subroot"),
            output,
            LEAVES,
        )
        save_table(
            union_all(
                nodes.select(*_NODE_COLUMNS)
                for nodes in (lower_nodes, upper_nodes, root)
            ),
            output,
            NODES,
        )
        save_table(summary, output, SUMMARY)


def read_summary(spark: SparkSession, folder: str) -> Row:
    """Return a complete manifest's ``root``, its number of ``leaves``, and the ``key`` and ``fields`` it covers."""
    summary = (
        load_table(spark, folder, SUMMARY).first()
        if is_whole(spark, folder, SUMMARY)
        else None
    )
    if summary is None:
        raise FileNotFoundError(
            f"There is no finished manifest in {folder}. Write it again."
        )
    return summary
