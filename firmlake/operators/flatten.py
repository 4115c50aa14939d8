"""Flatten nested search hits into columns. The output columns depend only on the schema, never on the data."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructField, StructType

from firmlake.functions.nested import array_to_json, quoted

ListMode = Literal["keep", "drop", "json"]

# Prefix for top-level columns that hold extra document fields.
BESIDE_SOURCE = "_source_"


def get_envelope_columns(hits: DataFrame) -> list[str]:
    """Return the names of the metadata columns that the search server adds to a document."""
    return [
        name
        for name in hits.columns
        if name.startswith("_") and not name.startswith("_source")
    ]


def unwrap_hits(hits: DataFrame, passthrough_cols: Sequence[str] = ()) -> DataFrame:
    """Select ``passthrough_cols``, the envelope and the document fields, with ``BESIDE_SOURCE`` fields last."""
    extra_cols = [name for name in hits.columns if name.startswith(BESIDE_SOURCE)]
    extra_exprs = (
        f"{quoted(name)} AS {quoted(name.removeprefix(BESIDE_SOURCE))}"
        for name in extra_cols
    )
    return hits.selectExpr(
        *map(quoted, (*passthrough_cols, *get_envelope_columns(hits))),
        "_source.*",
        *extra_exprs,
    )


def leaves(
    schema: StructType, parent: tuple[str, ...] = ()
) -> Iterator[tuple[tuple[str, ...], DataType]]:
    """Yield the path and type of every non-struct field, without descending into arrays."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from leaves(field.dataType, (*parent, field.name))
        else:
            yield (*parent, field.name), field.dataType


def flatten_structs(df: DataFrame, lists: ListMode = "keep") -> DataFrame:
    """Return one column per leaf, named by its path joined with ``_``. Arrays are kept, dropped or JSON-encoded."""
    leaf_fields = [
        (path, dtype)
        for path, dtype in leaves(df.schema)
        if lists != "drop" or not isinstance(dtype, ArrayType)
    ]
    collisions = [
        name
        for name, count in Counter(
            "_".join(path).lower() for path, _ in leaf_fields
        ).items()
        if count > 1
    ]
    if collisions:
        raise ValueError(
            f"Different fields flatten to the same name: {', '.join(collisions)}"
        )

    flat_df = df.selectExpr(
        *(
            f"{'.'.join(map(quoted, path))} AS {quoted('_'.join(path))}"
            for path, _ in leaf_fields
        )
    )
    if lists != "json":
        return flat_df
    array_cols = [
        "_".join(path) for path, dtype in leaf_fields if isinstance(dtype, ArrayType)
    ]
    return flat_df.withColumns(
        {name: array_to_json(quoted(name)) for name in array_cols}
    )


def serialize_cells(fields: Iterable[StructField]) -> Column:
    """Serialize a flat row to an array of strings, so that one plan can process tables with different schemas.

    Equal values produce equal strings (adding 0 normalizes negative zero), and a cast restores the values.
    """
    exprs = (
        f"{quoted(field.name)}{' + 0' if isinstance(field.dataType, DoubleType) else ''}"
        for field in fields
    )
    return F.expr(f"array({', '.join(f'string({expr})' for expr in exprs)})")


def deserialize_cells(array_expr: str, fields: Iterable[StructField]) -> list[str]:
    """Return SQL expressions that restore the columns serialized by ``serialize_cells``."""
    return [
        f"CAST({array_expr}[{index}] AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for index, field in enumerate(fields)
    ]
