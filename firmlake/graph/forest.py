"""Find roots in a single-parent graph by pointer jumping, in O(log depth) iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from firmlake.operators.joins import LookupTable
from firmlake.storage.scratch import stage

_JUMPS_PER_PASS = 3


def _jump_pointers(pointers: DataFrame, next_hops: LookupTable) -> DataFrame:
    """Advance each pointer to where its target points. Set ``arrived`` once the target is a root."""
    return next_hops.onto(pointers, "left").selectExpr(
        "node",
        "nvl(next.top, top) AS top",
        "depth + nvl(next.depth, 0) AS depth",
        "nvl(next.arrived, true) AS arrived",
    )


def find_roots(parents: DataFrame) -> DataFrame:
    """Return the root (``top``) and ``depth`` of each ``node`` with a ``parent``, or nulls if it leads into a cycle.

    If a chain is longer than the current jump distance, some node on it is just beyond that distance and is resolved
    in the next iteration. So once an iteration resolves nothing, all remaining nodes lead into cycles.
    """
    state = stage(
        parents.selectExpr("node", "parent AS top", "1L AS depth", "false AS arrived")
    )
    remaining, previous = state.count(), None
    while remaining and remaining != previous:
        next_hops = LookupTable(
            state.selectExpr("node AS top", "(top, depth, arrived) AS next"), ["top"]
        )
        unresolved = state.filter("NOT arrived")
        for _ in range(_JUMPS_PER_PASS):
            unresolved = _jump_pointers(unresolved, next_hops)
        state = stage(state.filter("arrived").unionByName(unresolved).hint("rebalance"))
        remaining, previous = state.filter("NOT arrived").count(), remaining
    return state.selectExpr(
        "node",
        "if(arrived, top, NULL) AS top",
        "if(arrived, int(depth), NULL) AS depth",
    )


def _jump_pointers_by_period(pointers: DataFrame, next_hops: LookupTable) -> DataFrame:
    """Advance pointers like ``_jump_pointers``, splitting each validity period where the target's pointer changes."""
    overlapping = next_hops.onto(pointers, "left").filter(
        "next IS NULL OR next.starts <= ends AND starts <= next.ends"
    )
    return overlapping.selectExpr(
        "node",
        "greatest(starts, next.starts) AS starts",
        "least(ends, next.ends) AS ends",
        "nvl(next.top, top) AS top",
        "nvl(next.arrived, true) AS arrived",
    )


def find_roots_by_period(parents: DataFrame) -> DataFrame:
    """Return each node's root (``top``) per period, as a temporal version of ``find_roots``.

    Each input row gives a ``node``'s nullable ``parent`` over the inclusive integer range ``starts`` to ``ends``. Every
    listed node's periods must cover the same span without gaps or overlaps. The cost scales with the number of changes,
    not the length of the periods.
    """
    state = stage(
        parents.selectExpr(
            "node",
            "starts",
            "ends",
            "nvl(parent, node) AS top",
            "parent IS NULL AS arrived",
        )
    )
    unresolved_duration_sql = "sum(ends - starts + 1) FILTER (WHERE NOT arrived)"
    previous = None
    while (remaining := state.selectExpr(unresolved_duration_sql).first()[0]) not in (
        None,
        previous,
    ):
        next_hops = LookupTable(
            state.selectExpr("node AS top", "(top, starts, ends, arrived) AS next"),
            ["top"],
        )
        unresolved = state.filter("NOT arrived")
        for _ in range(_JUMPS_PER_PASS):
            unresolved = _jump_pointers_by_period(unresolved, next_hops)
        state = stage(state.filter("arrived").unionByName(unresolved).hint("rebalance"))
        previous = remaining
    return state.selectExpr("node", "starts", "ends", "if(arrived, top, NULL) AS top")
