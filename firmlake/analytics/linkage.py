"""Fuzzy matching of company names for record linkage."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.functions import company
from firmlake.operators.companies import get_current_companies
from firmlake.operators.joins import LookupTable, tiled_join, tiled_self_join
from firmlake.operators.relational import prevent_inlining
from firmlake.operators.similarity import find_similar_sets
from firmlake.storage.scratch import stage


def _normalize_and_lowercase(names: pd.Series) -> pd.Series:
    """NFC-normalise and lowercase names in pandas, since Spark has no built-in Unicode normalisation."""
    return names.str.normalize("NFC").str.lower()


def find_similar_names(hits: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Find all company pairs whose names have a trigram Jaccard similarity of at least ``threshold``.

    Case, whitespace and punctuation are ignored. Trigram sets are deduplicated first, so a name shared by many
    companies is compared only once.
    """
    normalized_name = F.regexp_replace(
        F.pandas_udf(_normalize_and_lowercase, "string")("name"), r"[^\p{L}\p{Nd}]+", ""
    )
    trigrams = "sort_array(array_distinct(regexp_extract_all(text, '(?=(...)).', 1)))"
    company_trigrams = stage(
        get_current_companies(hits, name=company.latest_view_field("name"))
        .where("name IS NOT NULL")
        .select("cvrNummer", prevent_inlining(normalized_name).alias("text"))
        .where("length(text) >= 3")
        .selectExpr("cvrNummer", f"array_join({trigrams}, ' ') AS trigrams")
    )
    trigram_sets = stage(
        company_trigrams.groupBy("trigrams").agg(F.min("cvrNummer").alias("set_id"))
    )
    matches = stage(
        find_similar_sets(
            trigram_sets.select("set_id", F.split("trigrams", " ").alias("tokens")),
            threshold,
        )
    )

    membership = stage(
        LookupTable(trigram_sets, ["trigrams"])
        .onto(company_trigrams)
        .select("set_id", "cvrNummer")
    )
    left_expanded = stage(tiled_join(matches, membership.toDF("set_a", "a"), ["set_a"]))
    similar_pairs = tiled_join(left_expanded, membership.toDF("set_b", "b"), ["set_b"])
    identical_pairs = tiled_self_join(membership, ["set_id"], "cvrNummer").selectExpr(
        "lower", "higher", "1D"
    )
    return similar_pairs.selectExpr(
        "least(a, b) AS company_a", "greatest(a, b) AS company_b", "similarity"
    ).union(identical_pairs)
