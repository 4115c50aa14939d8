"""Compare tables as multisets of rows."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC datetimes."""
    return [tuple(map(_normalise_timestamp, row)) for row in df.collect()]


def _normalise_timestamp(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )


def _sort_key(row: tuple) -> list:
    return [repr(value) for value in row if not isinstance(value, float)] + [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right and type(left) is type(right)


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame has exactly the expected rows, in any order. Floats are compared with a tolerance."""
    actual = sorted(collect_rows(df), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        if len(actual_row) != len(expected_row) or not all(
            map(_values_equal, actual_row, expected_row)
        ):
            raise AssertionError(
                f"{len(actual)} rows for {len(expected)}; first difference:\n{actual_row}\nfor\n{expected_row}"
            )
    assert len(actual) == len(expected), f"{len(actual)} rows for {len(expected)}"
