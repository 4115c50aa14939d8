"""What the queries return, stated a second time in SQL for DuckDB. The tests compare the two.

``NAME.sql`` belongs to the query of that name. It runs over views named like the landing tables, and may use the
relations that ``_vocabulary.sql`` defines.
"""

from __future__ import annotations

from importlib import resources


def with_shared_ctes(query: str) -> str:
    """One self-contained statement from a query that uses the shared relations."""
    vocabulary = (
        resources.files(__name__)
        .joinpath("_vocabulary.sql")
        .read_text(encoding="utf-8")
    )
    return f"{vocabulary}SELECT * FROM (\n{query})"


def statements() -> dict[str, str]:
    """The statement of each query that has one, by the query's name."""
    return {
        entry.name.removesuffix(".sql"): with_shared_ctes(
            entry.read_text(encoding="utf-8")
        )
        for entry in sorted(
            resources.files(__name__).iterdir(), key=lambda entry: entry.name
        )
        if entry.name.endswith(".sql") and not entry.name.startswith("_")
    }
