"""Look up the predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from firmlake.queries import (
    companies,
    filings,
    histories,
    intake,
    models,
    panel,
    statements,
    steps,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return every public function in the query modules with the signature ``(spark, folder)``, keyed by name."""
    return {
        name: function
        for module in (
            intake,
            panel,
            histories,
            filings,
            statements,
            companies,
            models,
            streams,
            steps,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "folder"]
    }
