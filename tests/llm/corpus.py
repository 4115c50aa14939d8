"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import re
from random import Random

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = (
    None,
    "",
    " \n\t ",
    "one",
    "tab\tand\vvertical\ffeed\rend",
    "no\u00a0break \u2028 字 😀 İß\0",
)
# Extra columns whose names collide with the operators' intermediate columns.
COLLIDING_COLUMNS = (
    "row",
    "result",
    "digest",
    "host",
    "node",
    "label",
    "place",
    "count",
    "a.b",
)


def make_df(spark, rows, schema_ddl):
    """Create a DataFrame from tuples without starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(3)


def make_documents(spark, rows):
    """Create a DataFrame from rows of ``doc_id``, ``text`` and optionally ``source``, adding ``COLLIDING_COLUMNS``."""
    padded_rows = [(*row, "web")[:3] + COLLIDING_COLUMNS for row in rows]
    extra_ddl = "".join(f", `{name}` string" for name in COLLIDING_COLUMNS)
    return make_df(
        spark, padded_rows, f"doc_id bigint, text string, source string{extra_ddl}"
    )


def assert_columns_preserved(rows):
    """Assert that the ``COLLIDING_COLUMNS`` values are unchanged in every row."""
    assert all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


def with_stale_columns(docs, *names):
    """Add placeholder columns that an operator must overwrite with its output columns of the same name."""
    return docs.withColumns(dict.fromkeys(names, F.lit("stale")))


def assert_stale_columns_replaced(df, *names):
    """Assert that each named column appears exactly once and is no longer a ``with_stale_columns`` placeholder."""
    assert [df.columns.count(name) for name in names] == [1] * len(names)
    assert "string" not in {dict(df.dtypes)[name] for name in names}


def generate_text(seed, length, vocabulary=50_000):
    """Generate a string of ``length`` random words."""
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(length))


def split_words(text):
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
