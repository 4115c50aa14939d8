"""Translate tables to English. Column names and values that have no translation pass through unchanged."""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake import vocabulary
from firmlake.functions.nested import lookup

_DOCUMENT_FIELD = "Vrvirksomhed"
_LATEST_VIEW_FIELD = "virksomhedMetadata"


def translate_column_name(column: str) -> str:
    """Return the English name for a column of the main table or a history table."""
    root, *path = column.split("_")
    if root != _DOCUMENT_FIELD or not path:
        return vocabulary.FIELDS.get(column, column)
    if path[0] != _LATEST_VIEW_FIELD or len(path) == 1:
        return vocabulary.FIELDS.get("_".join(path), column)
    if path[1] in vocabulary.LATEST_TOPICS:
        return (
            _translate_latest_view_name(vocabulary.LATEST_TOPICS[path[1]], path[2:])
            or column
        )
    return (vocabulary.FIELDS | vocabulary.LATEST_FIELDS).get(
        "_".join(path[1:]), column
    )


def _translate_latest_view_name(topic: str, path: list[str]) -> str | None:
    """Build ``latest_{topic}_{field}``, deduplicating words that both end the topic and start the field."""
    if path[:1] == ["kommune"]:
        topic, path = f"{topic}_municipality", path[1:]
    if not path:
        return f"latest_{topic}_json"

    leaf = "_".join(path).removeprefix("periode_")
    field = vocabulary.LATEST_FIELDS.get(leaf) or vocabulary.FIELDS.get(leaf)
    if field is None:
        return None
    if leaf.startswith(("antal", "intervalKode")):
        # Headcount field names already imply employment, so the suffix is redundant.
        topic = topic.removesuffix("_employment")
    topic_words = topic.split("_")
    field_words = field.split("_")
    base_words = [word.rstrip(string.digits) for word in topic_words]
    overlap = max(
        n
        for n in range(len(topic_words) + 1)
        if base_words[len(topic_words) - n :] == field_words[:n]
    )
    return "_".join(["latest", *topic_words, *field_words[overlap:]])


def translate_columns(df: DataFrame) -> DataFrame:
    """Rename the columns to English. Raises ``ValueError`` if two columns translate to the same name."""
    names = [translate_column_name(column) for column in df.columns]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ValueError(
            f"Several columns translate to the same name: {', '.join(duplicates)}"
        )
    return df.toDF(*names)


def translate_values(
    df: DataFrame, codes: Mapping[str, Mapping[str, str]] = vocabulary.CODED_COLUMNS
) -> DataFrame:
    """Translate values by exact match, in coded columns only, so a company named NORMAL keeps its name."""
    coded_cols = [column for column in df.columns if column in codes]
    return df.withColumns(
        {
            column: F.coalesce(lookup(codes[column], F.col(column)), column)
            for column in coded_cols
        }
    )


def translate_to_english(df: DataFrame) -> DataFrame:
    """Translate both values and column names."""
    return translate_columns(translate_values(df))
