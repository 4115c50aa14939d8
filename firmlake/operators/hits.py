"""Decode search hits from JSON text using a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmlake.functions import json_text
from firmlake.functions.company import DOCUMENT
from firmlake.functions.nested import quoted
from firmlake.operators.relational import prevent_inlining
from firmlake.schemas import COMPANY_HIT, FILING_HIT, TEXT, prune_schema, struct_type


def company_schema(*fields: str) -> StructType:
    """Return the company hit schema, pruned to ``_id`` and the document ``fields`` if any are given."""
    return (
        prune_schema(COMPANY_HIT, "_id", *(f"{DOCUMENT}.{field}" for field in fields))
        if fields
        else COMPANY_HIT
    )


def filing_schema(*fields: str) -> StructType:
    """Return the filing hit schema, pruned to ``_id`` and the document ``fields`` if any are given."""
    return (
        prune_schema(FILING_HIT, "_id", *(f"_source.{field}" for field in fields))
        if fields
        else FILING_HIT
    )


def decode_hits(raw: DataFrame, schema: StructType) -> DataFrame:
    """Parse the JSON column ``hit``, adding its fields and the ``readable`` and ``flawed`` flags.

    A hit is readable if it is a single well-formed JSON object; otherwise its fields are null. A readable hit is flawed
    if any value doesn't match its declared type. Such a value becomes null without affecting sibling fields.
    """
    decoded_df = raw.withColumn(
        "decoded", prevent_inlining(json_text.parse_strict_object(F.col("hit"), schema))
    )
    field_exprs = (f"decoded.fields.{quoted(name)}" for name in schema.names)
    return decoded_df.selectExpr(
        *map(quoted, raw.columns), "decoded.readable", "decoded.flawed", *field_exprs
    )


def decode_readable_hits(raw: DataFrame, schema: StructType) -> DataFrame:
    """Return the readable hits, with the JSON text replaced by the parsed fields."""
    return decode_hits(raw, schema).filter("readable").drop("hit", "readable", "flawed")


def mark_readable(raw: DataFrame) -> DataFrame:
    """Add only the ``readable`` flag."""
    return decode_hits(raw, struct_type(_id=TEXT)).select(*raw.columns, "readable")


def filter_readable(raw: DataFrame) -> DataFrame:
    """Return the rows whose hit is readable, with their columns unchanged."""
    return mark_readable(raw).filter("readable").drop("readable")
