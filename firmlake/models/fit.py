"""Shared helpers for building features and reporting model results."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.storage import files

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FitResult:
    """A model's predictions (``rows``) and its test set ``score``, which is None if it cannot be computed."""

    name: str
    rows: DataFrame
    metric: str
    score: float | None

    def report(self, output: str) -> FitResult:
        """Log the score and write it to ``{name}_score.json`` under ``output``."""
        log.info(
            "%s: the %s on the test rows is %s.", self.name, self.metric, self.score
        )
        payload = json.dumps({"metric": self.metric, "score": self.score})
        files.write_text_file(
            self.rows.sparkSession, f"{output}/{self.name}_score.json", payload
        )
        return self


def feature_vector(inputs: Column | str) -> Column:
    """Convert a numeric array to a vector, filling nulls with zero and appending a missing indicator per element."""
    values = F.transform(inputs, lambda value: F.coalesce(value, F.lit(0.0)))
    missing_indicators = F.transform(
        inputs, lambda value: value.isNull().cast("double")
    )
    return array_to_vector(F.concat(values, missing_indicators))


def number_array(inputs: Iterable[Column]) -> Column:
    """Combine numeric and boolean columns into an array of doubles."""
    return F.array(*(value.cast("double") for value in inputs))
