"""Strict JSON parsing.

``from_json`` alone cannot validate that a string is a single well-formed object: it ignores trailing content, and it
returns the same partial result for truncated input as for a type mismatch. The input is therefore parsed as the first
element of an array, followed by a marker. The marker is the second element only if the input was exactly one value.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from firmlake.functions.nested import let
from firmlake.schemas import FLAG, TEXT, struct_type

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Use a random field name so that input cannot collide with it, accidentally or deliberately.
_MARKER = f"_{uuid.uuid4().hex[:16]}"


def from_strict_json(text: Column | str, schema: DataType | str) -> Column:
    """Call ``from_json`` with Spark's JSON syntax extensions disabled. Values of the wrong type become null."""
    return F.from_json(text, schema, STRICT_JSON_OPTIONS)


def _try_parse(text: Column, schema: StructType) -> Column:
    wrapped_text = F.concat(
        F.lit(f'{{"{_MARKER}":['), text, F.lit(f',{{"{_MARKER}":true}}]}}')
    )
    wrapper_schema = struct_type(
        **{_MARKER: ArrayType(StructType([*schema, StructField(_MARKER, FLAG)]))},
        flaw=TEXT,
    )
    return F.from_json(
        wrapped_text,
        wrapper_schema,
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "flaw"},
    )


def _contains_struct_array(dtype: DataType) -> bool:
    """Return whether the type is or contains an array of structs or maps."""
    if isinstance(dtype, ArrayType):
        return isinstance(dtype.elementType, (StructType, MapType))
    return isinstance(dtype, StructType) and any(
        _contains_struct_array(field.dataType) for field in dtype
    )


def _reparse_arrays(
    value: Column, dtype: DataType, variant: Column, path: str = "$"
) -> Column:
    """Reparse the arrays in ``value`` from ``variant``, as Spark drops a whole array if one element is invalid."""
    if not _contains_struct_array(dtype):
        return value
    if isinstance(dtype, StructType):
        repaired = value
        for field in dtype:
            if _contains_struct_array(field.dataType):
                field_value = _reparse_arrays(
                    value[field.name], field.dataType, variant, f"{path}.{field.name}"
                )
                repaired = repaired.withField(field.name, field_value)
        return repaired

    def parse_item(item: Column) -> Column:
        text = F.to_json(item)
        element_type = dtype.elementType
        return F.when(
            text.startswith("{"),
            _reparse_arrays(from_strict_json(text, element_type), element_type, item),
        )

    items = F.transform(F.try_variant_get(variant, path, "array<variant>"), parse_item)
    return (
        F.coalesce(items, value)
        if _contains_struct_array(dtype.elementType)
        else F.coalesce(value, items)
    )


def parse_strict_object(text: Column, schema: StructType) -> Column:
    """Parse JSON into a struct of ``readable``, ``flawed`` and ``fields``, which is null unless ``readable`` is true.

    ``readable`` means the input is a single well-formed JSON object. ``flawed`` means it has a syntax error or a type
    mismatch. Fields and array elements of the wrong type become null. Only flawed input is parsed more than once.
    """

    def build_result(parsed: Column) -> Column:
        record, marker = (F.get(parsed[_MARKER], index) for index in range(2))
        is_corrupt = parsed["flaw"].isNotNull()
        has_syntax_error = (
            is_corrupt & _try_parse(text, StructType())["flaw"].isNotNull()
        )
        readable = record.isNotNull() & marker[_MARKER].isNotNull() & ~has_syntax_error
        fields = record
        if _contains_struct_array(schema):
            repaired = let(
                F.try_parse_json(text),
                lambda variant: _reparse_arrays(record, schema, variant),
            )
            fields = F.when(is_corrupt, repaired).otherwise(record)
        return F.struct(
            readable.alias("readable"),
            is_corrupt.alias("flawed"),
            F.when(readable, fields).alias("fields"),
        )

    return let(_try_parse(text, schema), build_result)
