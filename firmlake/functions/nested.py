"""Helpers for array, map and struct columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ItemFunction = Callable[[Column], Column]


def quoted(name: str) -> str:
    """Quote a column name so that it can be referenced even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def lookup(mapping: Mapping[str, str], key: Column) -> Column:
    """Look up ``key`` in a small literal map, returning null if it is missing."""
    return F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))[key]


def first_item(items: Column | str) -> Column:
    """Return the first element of an array, or null if it is empty."""
    return F.get(items, 0)


def last_item(items: Column | str, predicate: ItemFunction | None = None) -> Column:
    """Return the last element of an array, optionally filtered by ``predicate``, or null if there is none."""
    return F.try_element_at(
        items if predicate is None else F.filter(items, predicate), F.lit(-1)
    )


def item_count(items: Column | str) -> Column:
    """Return the size of an array, or 0 if it is null."""
    return F.coalesce(F.array_size(items), F.lit(0))


def flat_map(items: Column, func: ItemFunction) -> Column:
    """Apply ``func`` to each element and flatten the resulting arrays, treating null results as empty."""
    return F.flatten(F.transform(items, lambda item: F.coalesce(func(item), F.array())))


def array_to_json(items: Column | str) -> Column:
    """Serialize an array to JSON, including null fields."""
    return F.to_json(items, {"ignoreNullFields": "false"})


def let(value: Column | str, body: ItemFunction) -> Column:
    """Return ``body(value)``, evaluating ``value`` once instead of once per element inside a lambda."""
    return first_item(F.transform(F.array(value), body))


def _run_boundaries(items: Column | str, field: str, offset: int) -> Column:
    def filter_boundaries(array: Column) -> Column:
        def is_boundary(item: Column, index: Column) -> Column:
            adjacent = F.get(array, index + offset)
            return adjacent.isNull() | ~item[field].eqNullSafe(adjacent[field])

        return F.filter(array, is_boundary)

    return let(items, filter_boundaries)


def first_of_runs(items: Column | str, field: str) -> Column:
    """Keep the first element of each run of consecutive elements with the same ``field`` value."""
    return _run_boundaries(items, field, -1)


def last_of_runs(items: Column | str, field: str) -> Column:
    """Keep the last element of each run of consecutive elements with the same ``field`` value."""
    return _run_boundaries(items, field, 1)


def pair_with_previous(items: Column | str) -> Column:
    """Pair each element (``after``) with the previous one (``before``, null for the first element)."""

    def build_pairs(array: Column) -> Column:
        return F.transform(
            array,
            lambda item, index: F.struct(
                F.get(array, index - 1).alias("before"), item.alias("after")
            ),
        )

    return let(items, build_pairs)
