"""Expand a map into one column per key, and collapse such columns back into a map.

This replaces ``pivot``, which for string values evaluates one aggregate per column on every row. Both directions go
through JSON, whose parser finds fields by hash lookup. Looking up each key in a map would scan the map once per column.

Every key gets a column unless ``max_columns`` is set, in which case only the most frequent keys do and the rest go to
the map column ``OVERFLOW_COLUMN``. A table that is too wide for Spark raises an error and is never silently reshaped.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StructField, StructType

from firmlake.functions.nested import quoted
from firmlake.operators.relational import (
    prevent_inlining,
    collect_distinct_years,
    union_all,
)
from firmlake.schemas import TEXT
from firmlake.storage.scratch import stage

OVERFLOW_COLUMN = "rare_values"
# Planning and writing use memory for every column. Clusters with large heaps can raise the limit via the config key.
WIDEST = 100_000
WIDEST_SETTING = "spark.firmlake.widestTable"
# Planning time for a scan that feeds a shuffle is quadratic in its column count. Above this limit, cells are read in
# batches of columns, or by a separate job with no shuffle.
COLUMNS_AT_ONCE = 5_000

_HASH_SUFFIX_PATTERN = re.compile(r"(.*?)(_[0-9a-f]{6})\2*", re.DOTALL)


class TooManyColumnsError(ValueError):
    """Raised when a table would exceed the session's column limit."""


def _get_column_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(WIDEST_SETTING, None) or WIDEST)


def validate_column_count(spark: SparkSession, columns: int) -> None:
    """Fail fast if a table exceeds the column limit, before query planning runs out of memory."""
    if columns > _get_column_limit(spark):
        raise TooManyColumnsError(
            f"The table would have over {_get_column_limit(spark):,} columns. "
            f"Ask for fewer with max_columns, or give Spark more memory and raise {WIDEST_SETTING}."
        )


def get_key_fetch_limit(spark: SparkSession, max_columns: int | None) -> int:
    """Return the number of keys to fetch: the effective column limit, plus one to detect overflow."""
    if max_columns is not None and max_columns < 0:
        raise ValueError(f"A table can't have {max_columns} columns.")
    return 1 + (
        _get_column_limit(spark)
        if max_columns is None
        else min(max_columns, _get_column_limit(spark))
    )


@dataclass(frozen=True)
class ColumnLayout:
    """The ``keys`` that get their own column, and whether there are overflow keys."""

    keys: tuple[str, ...] = ()
    has_rest: bool = False

    @classmethod
    def of(cls, ranked_keys: Sequence[str], max_columns: int | None) -> ColumnLayout:
        """Create a layout from keys sorted by descending frequency."""
        selected_keys = tuple(ranked_keys[:max_columns])
        return cls(selected_keys, has_rest=len(selected_keys) < len(ranked_keys))


def infer_layout(
    df: DataFrame, source: str, max_columns: int | None = None
) -> ColumnLayout:
    """Infer the layout from the key frequencies of the map column ``source``."""
    key_counts = (
        df.select(F.explode(F.map_keys(source)).alias("key")).groupBy("key").count()
    )
    top_keys = key_counts.orderBy(F.desc("count"), "key").limit(
        get_key_fetch_limit(df.sparkSession, max_columns)
    )
    return ColumnLayout.of([row.key for row in top_keys.collect()], max_columns)


def infer_layouts_by_year(
    df: DataFrame, year: str, source: str, max_columns: int | None = None
) -> dict[int, ColumnLayout]:
    """Infer a layout for each year present. Uses one job unless the combined key count exceeds the column limit."""
    year_keys = df.select(
        F.col(year).alias("year"), F.explode_outer(F.map_keys(source)).alias("key")
    )
    key_counts = year_keys.filter("year IS NOT NULL").groupBy("year", "key").count()
    limit = _get_column_limit(df.sparkSession)
    ranked_rows = (
        key_counts.orderBy("year", F.desc("count"), "key").limit(limit + 1).collect()
    )
    if len(ranked_rows) > limit:
        years = collect_distinct_years(df, year)
        return {
            yr: infer_layout(df.filter(F.col(year) == yr), source, max_columns)
            for yr in years
        }
    keys_by_year: dict[int, list[str]] = {}
    for row in ranked_rows:
        keys_by_year.setdefault(row.year, []).extend(
            [] if row.key is None else [row.key]
        )
    return {
        year: ColumnLayout.of(ranked_keys, max_columns)
        for year, ranked_keys in keys_by_year.items()
    }


def merge_layouts(
    union_df: DataFrame,
    source: str,
    parts: Iterable[ColumnLayout],
    max_columns: int | None = None,
) -> ColumnLayout:
    """Merge the layouts (``parts``) of the tables in ``union_df``. The data is scanned only if a layout overflows."""
    parts = list(parts)
    merged = ColumnLayout.of(
        sorted({key for part in parts for key in part.keys}), max_columns
    )
    return (
        infer_layout(union_df, source, max_columns)
        if any(layout.has_rest for layout in (merged, *parts))
        else merged
    )


def suffix(key: str) -> str:
    """Return a hash suffix that depends only on the key, so it is stable across tables and runs."""
    return f"_{hashlib.sha256(key.encode()).hexdigest()[:6]}"


def key_of(name: str) -> str:
    """Recover the original key from a name generated by ``column_names``."""
    match = _HASH_SUFFIX_PATTERN.fullmatch(name)
    return match[1] if match and match[2] == suffix(match[1]) else name


def column_names(
    keys: Iterable[str], taken: Iterable[str] = (), standard: Iterable[str] = ()
) -> dict[str, str]:
    """Map each key to a unique column name, in key order. Spark and Parquet treat names as case-insensitive.

    A key gets a hash suffix if it collides with a ``taken`` name, a ``standard`` key or a key that sorts earlier.
    """
    key_by_name = {key.lower(): key for key in standard} | {
        name.lower(): None for name in taken
    }
    names = {}
    for key in sorted(set(keys)):
        name = key if key_of(key) == key else key + suffix(key)
        while key_by_name.setdefault(name.lower(), key) != key:
            name += suffix(key)
        names[key] = name
    return names


def _convert_map_or_struct(value: Column, kind: DataType) -> Column:
    """Convert between a map and a struct via JSON. Nulls are dropped; values that fail to parse raise an error."""
    return F.from_json(
        F.to_json(value, {"ignoreNullFields": "true"}), kind, {"mode": "FAILFAST"}
    )


def _string_struct_type(names: Iterable[str]) -> StructType:
    return StructType([StructField(name, TEXT) for name in names])


def struct_to_map(cells: Column, keys: Iterable[str]) -> Column:
    """Convert a struct to a string map, matching ``keys`` to its fields by position. Nulls are dropped."""
    return _convert_map_or_struct(
        cells.cast(_string_struct_type(keys)), MapType(TEXT, TEXT)
    )


def map_to_struct(cells: Column, keys: Iterable[str]) -> Column:
    """Convert a string map to a struct with one field for each of ``keys``."""
    return _convert_map_or_struct(cells, _string_struct_type(keys))


def resolve_column_names(
    df: DataFrame, source: str, layout: ColumnLayout, standard: Iterable[str] = ()
) -> dict[str, str]:
    """Return the column name that ``expand_map`` assigns to each key."""
    return column_names(
        layout.keys, {*df.columns, OVERFLOW_COLUMN} - {source}, standard
    )


def expand_map(
    df: DataFrame,
    source: str,
    layout: ColumnLayout,
    standard: Iterable[str] = (),
    replacements: Mapping[str, Sequence[Column]] | None = None,
) -> DataFrame:
    """Replace the map column ``source`` with the layout's columns. ``standard`` keys keep their unsuffixed names.

    ``replacements`` substitutes other columns in the same ``select``, avoiding a second projection of a wide table.
    """
    validate_column_count(df.sparkSession, len(layout.keys))
    names = resolve_column_names(df, source, layout, standard)
    expanded = []
    if names:
        expanded.append(
            F.inline(
                F.array(
                    map_to_struct(F.col(source), names).cast(
                        _string_struct_type(names.values())
                    )
                )
            )
        )
    if layout.has_rest:
        expanded.append(
            F.map_filter(
                source, lambda key, value: ~key.isin(list(names)) & value.isNotNull()
            ).alias(OVERFLOW_COLUMN)
        )
    projections = {**(replacements or {}), source: expanded}
    return df.select(
        *(
            column
            for name in df.columns
            for column in projections.get(name, [quoted(name)])
        )
    )


class WideTable:
    """A wide table in which ``is_cell`` identifies the columns that were expanded from map keys."""

    def __init__(self, df: DataFrame, is_cell: Callable[[StructField], bool]):
        fields = [field for field in df.schema if field.name != OVERFLOW_COLUMN]
        self._frame = df
        self._cells = {
            key_of(field.name): quoted(field.name) for field in fields if is_cell(field)
        }
        self.other_columns = [
            quoted(field.name) for field in fields if not is_cell(field)
        ]
        self.layout = ColumnLayout(tuple(self._cells), len(fields) < len(df.schema))
        self.plain_keys = [
            key for key, name in self._cells.items() if name == quoted(key)
        ]
        self._rest = (
            OVERFLOW_COLUMN
            if self.layout.has_rest
            else "CAST(map() AS map<string, string>)"
        )

    def cell(self, key: str) -> str:
        """Return a SQL expression that reads ``key`` from its column or the overflow map, or null if it is absent."""
        return self._cells.get(key) or f"{self._rest}[string(X'{key.encode().hex()}')]"

    def cells(self, keys: Iterable[str]) -> list[str]:
        """Return the ``cell`` expression for each of ``keys``, aliased to the key."""
        return [f"{self.cell(key)} AS {quoted(key)}" for key in keys]

    def cell_count(self, name: str) -> str:
        """Return a SQL expression that counts the non-null cells in a row."""
        return f"size(array_compact(array({', '.join(self._cells.values())}))) + size({self._rest}) AS {name}"

    def _detached(self, narrow_df: DataFrame) -> DataFrame:
        """Stage ``narrow_df`` if the source table is very wide, to keep the wide scan out of downstream plans."""
        return (
            stage(narrow_df) if len(self._frame.schema) > COLUMNS_AT_ONCE else narrow_df
        )

    def summary(
        self, columns: Iterable[str], keys: Iterable[str], count_col: str
    ) -> DataFrame:
        """Select ``columns``, the cells for ``keys``, and the count of all non-null cells as ``count_col``."""
        return self._detached(
            self._frame.selectExpr(
                *columns, *self.cells(keys), self.cell_count(count_col)
            )
        )

    def _filled(self, keys: Sequence[str]) -> Column:
        return struct_to_map(
            F.expr(f"struct({', '.join(self._cells[key] for key in keys)})"), keys
        )

    def gathered(
        self, target: str, id_cols: Sequence[Column | str] | None = None
    ) -> DataFrame:
        """Collapse the non-null cells into the map column ``target``. The inverse of ``expand_map``.

        Keeps ``id_cols``, or all non-cell columns by default.
        """
        cell_map = self._filled(self.layout.keys)
        full_map = (
            F.map_concat(cell_map, OVERFLOW_COLUMN)
            if self.layout.has_rest
            else cell_map
        )
        return self._detached(
            self._frame.select(
                *(id_cols or self.other_columns),
                prevent_inlining(full_map).alias(target),
            )
        )

    def in_rows(self, key: str, value: str) -> DataFrame:
        """Unpivot to one row per non-null cell, with the non-cell columns plus ``key`` and ``value``."""
        cell_maps = [
            self._filled(keys) for keys in batched(self.layout.keys, COLUMNS_AT_ONCE)
        ]
        if self.layout.has_rest or not cell_maps:
            cell_maps.append(F.expr(self._rest))
        return union_all(
            self._frame.select(
                *self.other_columns, F.explode(cell_map).alias(key, value)
            )
            for cell_map in cell_maps
        )
