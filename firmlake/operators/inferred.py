"""Build columns for undeclared fields and identify those fields consistently across tables.

Column names are ambiguous: ``a_b`` may be the nested field ``a.b``, and Spark treats ``note`` and ``Note`` as the same
name. Each inferred column therefore stores its JSON path and value kinds in its metadata, which Parquet preserves, and
independently inferred schemas are matched by path.

During joins and shuffles, a job can pack these fields into the single map column ``FIELD_MAP_COLUMN``, so that its
query plans don't grow with the number of fields.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from firmlake.functions.nested import quoted
from firmlake.operators import wide
from firmlake.schemas import DOUBLE, FLAG, LONG, TEXT

Path = tuple[str, ...]

# Maps each field's key (see ``path_to_map_key``) to its value as a string.
FIELD_MAP_COLUMN = "fields_by_path"
# Value kinds for JSON integers that fit in a bigint. ``LONG_WHOLE`` values would lose precision as doubles.
WHOLE, LONG_WHOLE = "whole", "long whole"

_PATH, _KINDS = "json_path", "json_kinds"


def infer_column_type(kinds: set[str]) -> DataType:
    """Return the type that can hold all the given value kinds. Arrays and mixed kinds are stored as JSON text."""
    if kinds == {"boolean"}:
        return FLAG
    if kinds and kinds <= {WHOLE, LONG_WHOLE}:
        return LONG
    return DOUBLE if kinds and kinds <= {WHOLE, "number"} else TEXT


def path_to_map_key(path: Path) -> str:
    """Encode a path as a unique string key."""
    return json.dumps(path)


def build_struct_field(
    path: Path, kinds: Collection[str], dtype: DataType
) -> StructField:
    """Build a field named by its path under ``_source``. Use ``resolve_name_collisions`` to make names unique."""
    name = "_".join(path).removeprefix("_source_")
    return StructField(
        name, dtype, metadata={_PATH: path_to_map_key(path), _KINDS: sorted(kinds)}
    )


def is_inferred(column: StructField) -> bool:
    """Return whether the column has a JSON path in its metadata."""
    return _PATH in column.metadata


def columns_of(table: DataFrame) -> list[StructField]:
    """Return the table's inferred columns."""
    return list(filter(is_inferred, table.schema))


def resolve_name_collisions(
    columns: Iterable[StructField], reserved_names: Iterable[str] = ()
) -> list[StructField]:
    """Add a suffix to each column name that is empty, reserved or used by an earlier column, ignoring case."""
    used_names = {"", *map(str.lower, reserved_names)}
    resolved = []
    for column in columns:
        name = column.name
        while name.lower() in used_names:
            name += wide.suffix(column.metadata[_PATH])
        used_names.add(name.lower())
        resolved.append(StructField(name, column.dataType, metadata=column.metadata))
    return resolved


def _widen_column(column: StructField, other: StructField) -> StructField:
    kinds = {*column.metadata[_KINDS], *other.metadata[_KINDS]}
    dtype = infer_column_type(kinds) if kinds else column.dataType
    return StructField(
        column.name, dtype, metadata=column.metadata | {_KINDS: sorted(kinds)}
    )


def merge_columns(schemas: Iterable[Iterable[StructField]]) -> list[StructField]:
    """Merge several tables' inferred columns by path, widening types as if they were inferred from all the tables.

    The first table's names take precedence. A table in which a field is always null doesn't affect that field's type.
    """
    by_path: dict[str, StructField] = {}
    for columns in schemas:
        for column in columns:
            path = column.metadata[_PATH]
            by_path[path] = (
                _widen_column(by_path[path], column) if path in by_path else column
            )
    return resolve_name_collisions(by_path.values())


def align_schemas(tables: Sequence[DataFrame]) -> list[DataFrame]:
    """Rename and cast inferred columns to match ``merge_columns``, so that the tables can be unioned by name."""
    merged_by_path = {
        column.metadata[_PATH]: column
        for column in merge_columns(map(columns_of, tables))
    }

    def build_cast_expr(source: StructField) -> str:
        target = merged_by_path.get(source.metadata.get(_PATH), source)
        return f"CAST({quoted(source.name)} AS {target.dataType.simpleString()}) AS {quoted(target.name)}"

    return [
        (
            table.selectExpr(*map(build_cast_expr, table.schema))
            if columns_of(table)
            else table
        )
        for table in tables
    ]


def struct_to_columns(
    struct_col: Column, columns: Sequence[StructField]
) -> list[Column]:
    """Return select expressions that expand a struct into ``columns``, matching fields by position."""
    return (
        [F.inline(F.array(struct_col.cast(StructType(list(columns)))))]
        if columns
        else []
    )


def gathered(columns: Sequence[StructField]) -> Column:
    """Pack ``columns`` into the ``FIELD_MAP_COLUMN`` map."""
    struct_col = F.expr(
        f"struct({', '.join(quoted(column.name) for column in columns)})"
    )
    return wide.struct_to_map(
        struct_col, (column.metadata[_PATH] for column in columns)
    ).alias(FIELD_MAP_COLUMN)


def expand_field_map(columns: Sequence[StructField]) -> list[Column]:
    """Expand the map built by ``gathered`` back into ``columns``."""
    return struct_to_columns(
        wide.map_to_struct(
            F.col(FIELD_MAP_COLUMN), (column.metadata[_PATH] for column in columns)
        ),
        columns,
    )
