"""Fall back to long format when a table has too many columns to save."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from firmlake.operators.wide import TooManyColumnsError
from firmlake.storage.parquet import save_table, table_path


@contextmanager
def long_if_too_wide(
    long_form: Callable[[], DataFrame], output: str, name: str
) -> Iterator[None]:
    """On ``TooManyColumnsError``, save the data in long format as ``{name}_long`` and re-raise with its location.

    The column count is checked before anything is written, so an existing table ``name`` is left unchanged.
    """
    try:
        yield
    except TooManyColumnsError as error:
        save_table(long_form(), output, f"{name}_long")
        fallback_hint = (
            f"Its values are in {table_path(output, f'{name}_long')}, one per row."
        )
        raise TooManyColumnsError(
            f"{name} was not saved. {error} {fallback_hint}"
        ) from None
