"""Detect person names that can only be identified using evidence from other documents.

Any two consecutive capitalised words are a name candidate. The detectors confirm some candidates by a title or a known
given name. These seed a bootstrapping step that learns which given names, family names and context words indicate a
person, and uses them to confirm more candidates (Collins and Singer, "Unsupervised models for named entity
classification", 1999). Confirmed names are then joined to all texts that contain them, in any word order or case.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.llm.pii.detection import NAME_CONNECTOR, Mention, normalize_entity
from firmlake.llm.pii.names import FAMILY, FEMALE, GIVEN, MALE, PLACE_WORDS, TITLES
from firmlake.operators.joins import LookupTable
from firmlake.storage.scratch import stage

PAIR_HINT = r"\p{Lu}\pL+,? \p{Lu}"

_WORD = r"\p{Lu}\p{L}++"
_PAIR = rf"\b(?P<first>{_WORD})(?=(?P<comma>,?) (?:\p{{Lu}}\. )?(?P<second>{_WORD})(?: (?P<after>\p{{Ll}}++))?)"
_WORD_BEFORE = r"(?r)(?P<before>\p{L}{1,40}+)(?P<stop>\.?) "
_NON_NAME_WORDS = {
    *PLACE_WORDS,
    *(title for titles in TITLES.values() for title in titles),
}


class NameCandidate(NamedTuple):
    """A lowercased candidate for a full name.

    Confirmed candidates carry the given name's ``kind``. Unconfirmed ones written like 'Ann Lee' carry context words.
    """

    given: str
    family: str
    kind: str | None = None
    before: str | None = None
    after: str | None = None


NAME_CANDIDATES_TYPE = pa.list_(
    pa.struct(dict.fromkeys(NameCandidate._fields, pa.string()))
)


@dataclass(frozen=True)
class EvidenceThresholds:
    """Thresholds for treating a feature as predictive of a person name.

    At least ``min_names`` distinct candidates with the feature must be confirmed. The confirmed fraction must be at
    least ``min_share`` and exceed the base rate by more than ``caution`` standard errors.
    """

    min_names: int = 3
    min_share: float = 0.25
    caution: float = 2.0


def _iter_confirmed_names(
    text: str, mentions: list[Mention]
) -> Iterator[NameCandidate]:
    given_names: list[Mention] = []
    for mention in mentions:
        if given_names and not regex.fullmatch(
            NAME_CONNECTOR, text[given_names[-1].end : mention.start]
        ):
            given_names = []
        if mention.kind in (FEMALE, MALE, GIVEN, FAMILY):
            yield from (
                NameCandidate(previous.value, mention.value, previous.kind)
                for previous in given_names
            )
        given_names = (
            [*given_names[-1:], mention]
            if mention.kind in (FEMALE, MALE, GIVEN)
            else []
        )


def find_name_candidates(text: str, mentions: list[Mention]) -> set[NameCandidate]:
    """Return confirmed names from ``mentions``, plus candidates like 'Ann Lee', 'ANN LEE', 'Lee, Ann' or 'LEE Ann'."""
    candidates = set(_iter_confirmed_names(text, mentions))
    match_word_before = regex.compile(_WORD_BEFORE).match
    for match in regex.finditer(_PAIR, text):
        words, preceding = (match["first"], match["second"]), match_word_before(
            text, 0, match.start()
        )
        if (
            not _NON_NAME_WORDS.isdisjoint(words)
            or preceding
            and preceding["before"] in PLACE_WORDS
        ):
            continue
        first, second = (normalize_entity(FAMILY, word) for word in words)
        if match["comma"] or words[0].isupper() and not words[1].isupper():
            candidates.add(NameCandidate(second, first))
        elif words[1].isupper():
            candidates.add(NameCandidate(first, second))
        else:
            has_context = (
                preceding and not preceding["stop"] and preceding["before"].islower()
            )
            candidates.add(
                NameCandidate(
                    first,
                    second,
                    None,
                    preceding["before"] if has_context else "",
                    match["after"] or "",
                )
            )
    return candidates


def add_name_mentions(
    text: str, mentions: list[Mention], get_kind: Callable[[str], str | None]
) -> list[Mention]:
    """Return ``mentions`` plus any non-overlapping capitalised words that ``get_kind`` identifies as name parts."""
    starts = [mention.start for mention in mentions]
    all_mentions = list(mentions)
    for match in regex.finditer(rf"\b{_WORD}", text):
        index = bisect_left(starts, match.end())
        value = normalize_entity(FAMILY, match[0])
        if not (index and mentions[index - 1].end > match.start()) and (
            kind := get_kind(value)
        ):
            all_mentions.append(Mention(*match.span(), kind, value))
    return sorted(all_mentions)


def _infer_names(
    candidates: DataFrame, confirmed: DataFrame, thresholds: EvidenceThresholds
) -> DataFrame:
    """Return unconfirmed candidates with a predictive given name or at least two other predictive features."""
    with_context = (
        candidates.filter("before IS NOT NULL")
        .select("given", "family", "before", "after")
        .distinct()
    )
    unpivot_expr = "stack(4, 'given', given, 'family', family, 'before', before, 'after', after) AS (slot, word)"
    features = (
        with_context.selectExpr("given", "family", unpivot_expr)
        .filter("word != ''")
        .distinct()
    )
    labelled = stage(LookupTable(confirmed, ["given", "family"]).onto(features, "left"))
    base_rate = (
        labelled.filter("slot = 'given'")
        .selectExpr("nvl(avg(int(kind IS NOT NULL)), 0)")
        .first()[0]
    )

    n_confirmed = F.col("names")
    n_total = F.col("seen")
    is_significant = n_confirmed > base_rate * n_total + thresholds.caution * F.sqrt(
        base_rate * (1 - base_rate) * n_total
    )
    counts = labelled.groupBy("slot", "word").agg(
        F.count("kind").alias("names"), F.count("*").alias("seen")
    )
    predictive = stage(
        counts.filter(
            is_significant
            & (n_confirmed >= thresholds.min_names)
            & (n_confirmed >= thresholds.min_share * n_total)
        )
    )
    matched = LookupTable(predictive, ["slot", "word"]).onto(
        labelled.filter("kind IS NULL"), "left_semi"
    )
    scored = matched.groupBy("given", "family").agg(
        F.expr("sum(if(slot = 'given', 2, 1)) AS weight")
    )
    return scored.filter("weight >= 2").select(
        "given", "family", F.lit(GIVEN).alias("kind")
    )


def extract_name_parts(
    candidates: DataFrame, thresholds: EvidenceThresholds = EvidenceThresholds()
) -> DataFrame:
    """Return ``digest``, ``kind`` and ``value`` for each word of a confirmed or inferred name.

    ``candidates`` holds staged ``NameCandidate`` rows with the digest of their source text.
    """
    # Prefer a kind from a gendered title over a gender-neutral one.
    best_kind = F.min_by("kind", F.struct(F.col("kind") == GIVEN, "kind")).alias("kind")
    confirmed = stage(
        candidates.filter("kind IS NOT NULL").groupBy("given", "family").agg(best_kind)
    )
    all_names = (
        confirmed
        if confirmed.isEmpty()
        else stage(confirmed.union(_infer_names(candidates, confirmed, thresholds)))
    )
    occurrences = LookupTable(all_names, ["given", "family"]).onto(
        candidates.drop("kind")
    )
    parts = occurrences.selectExpr(
        "digest", f"stack(2, kind, given, '{FAMILY}', family) AS (kind, value)"
    )
    return (
        parts.groupBy("digest", "value")
        .agg(best_kind)
        .select("digest", "kind", "value")
    )
