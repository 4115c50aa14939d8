"""Replace each detected entity in a corpus with a unique keyed surrogate.

A surrogate is a deterministic function of the key, the entity and an attempt number, so any task can compute it. Spark
checks all initial surrogates for collisions with each other and with real values. Only the few resulting overrides are
joined back to the texts: entities that need a new surrogate, and names or genders inferred from other texts.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial
from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.llm.arrays import struct_array
from firmlake.llm.columns import (
    pack_row,
    map_rows,
    text_digest,
    make_text_udf,
    unpack_row,
)
from firmlake.llm.pii.detection import Mention, find_mentions, replace_mentions
from firmlake.llm.pii.forms import generate_surrogate, entity_id, format_surrogate
from firmlake.llm.pii.names import FEMALE, GIVEN, KNOWN_NAMES, MALE
from firmlake.llm.pii.people import (
    PAIR_HINT,
    NAME_CANDIDATES_TYPE,
    EvidenceThresholds,
    NameCandidate,
    find_name_candidates,
    extract_name_parts,
    add_name_mentions,
)
from firmlake.operators.joins import LookupTable
from firmlake.operators.relational import union_all
from firmlake.storage.scratch import checkpoint, stage, temporary_stages

_SURROGATE_SCHEMA = pa.schema(
    dict.fromkeys(("entity", "kind", "value", "surrogate"), pa.string())
)
_NAME_SURROGATE_SCHEMA = pa.schema(
    {"digest": pa.binary(), "word": pa.string()}
    | dict(zip(_SURROGATE_SCHEMA.names, _SURROGATE_SCHEMA.types))
)
# Name words are hashed under this kind, so that overrides can identify them without storing real values.
_WORD_KIND = "word"
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})


def _scan_entities(key: bytes, texts: pa.Array) -> pa.Array:
    """Return the initial surrogates for each text's distinct entities (``draws``) and its name candidates (``pairs``).

    Known names are omitted from ``draws``: they are only permuted among themselves, so they can't collide.
    """
    mentions = find_mentions(texts)
    surrogates = [None] * len(texts)
    candidates = [None] * len(texts)
    for row, row_mentions in mentions.items():
        entities = {
            (mention.kind, mention.value)
            for mention in row_mentions
            if mention.value not in KNOWN_NAMES
        }
        surrogates[row] = [
            (entity_id(key, *entity), *entity, generate_surrogate(key, *entity, 0))
            for entity in entities
        ]
    for row in {
        *mentions,
        *pc.indices_nonzero(pc.match_substring_regex(texts, PAIR_HINT)).to_pylist(),
    }:
        candidates[row] = [
            *map(tuple, find_name_candidates(texts[row].as_py(), mentions.get(row, [])))
        ] or None
    return struct_array(
        draws=pa.array(surrogates, pa.list_(pa.struct(_SURROGATE_SCHEMA))),
        pairs=pa.array(candidates, NAME_CANDIDATES_TYPE),
    )


def _generate_name_surrogates(key: bytes, parts: Iterator[tuple]) -> Iterator[tuple]:
    for digest, kind, value in parts:
        yield digest, entity_id(key, _WORD_KIND, value), entity_id(
            key, kind, value
        ), kind, value, generate_surrogate(key, kind, value, 0)


def _regenerate_surrogates(
    key: bytes, attempt: int, entities: Iterator[tuple]
) -> Iterator[tuple]:
    return (
        (entity, kind, value, generate_surrogate(key, kind, value, attempt))
        for entity, kind, value in entities
    )


def _resolve_collisions(initial_surrogates: DataFrame, key: bytes) -> DataFrame:
    """Return the final ``attempt`` per ``entity`` whose surrogate collided with a real value or another surrogate."""
    reserved = initial_surrogates.select(F.col("value").alias("surrogate"))
    candidates = initial_surrogates
    retries = [initial_surrogates.selectExpr("entity", "0 AS attempt").limit(0)]
    for attempt in count(1):
        # On a collision, the lowest entity ID keeps the surrogate. Reserved values use an empty ID, which sorts first.
        claims = candidates.select("surrogate", "entity").union(
            reserved.select("surrogate", F.lit(""))
        )
        owners = claims.groupBy("surrogate").agg(
            F.min("entity").alias("owner"), F.count("*").alias("claims")
        )
        collisions = candidates.join(owners.filter("claims > 1"), "surrogate").filter(
            "entity != owner"
        )
        reserved = reserved.union(candidates.select("surrogate"))
        candidates = stage(
            map_rows(
                collisions.select("entity", "kind", "value"),
                partial(_regenerate_surrogates, key, attempt),
                _SURROGATE_SCHEMA,
            )
        )
        if candidates.isEmpty():
            return (
                union_all(retries)
                .groupBy("entity")
                .agg(F.max("attempt").alias("attempt"))
            )
        retries.append(candidates.select("entity", F.lit(attempt).alias("attempt")))


def _build_overrides(initial_surrogates: DataFrame, key: bytes) -> DataFrame:
    """Return the ``gender`` or ``attempt`` override for each ``entity`` that doesn't keep its initial surrogate."""
    gendered_names = initial_surrogates.filter(
        F.col("kind").isin(FEMALE, MALE)
    ).groupBy("value")
    genders = gendered_names.agg(
        F.min("kind").alias("gender"),
        F.min("entity").alias("same"),
        F.count("*").alias("genders"),
    )
    ungendered_names = initial_surrogates.filter(F.col("kind") == GIVEN)
    aliases = stage(
        ungendered_names.join(genders.filter("genders = 1"), "value").select(
            "entity", "gender", "same"
        )
    )
    attempts = stage(
        _resolve_collisions(
            initial_surrogates.join(aliases, "entity", "left_anti"), key
        )
    )
    alias_overrides = aliases.join(
        attempts.withColumnRenamed("entity", "same"), "same", "left"
    ).drop("same")
    return alias_overrides.unionByName(attempts, allowMissingColumns=True)


def _build_overrides_by_text(
    docs: DataFrame, key: bytes, thresholds: EvidenceThresholds
) -> DataFrame:
    """Return ``digest`` and ``exceptions`` (a JSON object keyed by entity or word ID) for each text with overrides."""
    surrogate_fields, candidate_fields = (
        ", ".join(f"{name}: string" for name in names)
        for names in (_SURROGATE_SCHEMA.names, NameCandidate._fields)
    )
    schema = f"draws array<struct<{surrogate_fields}>>, pairs array<struct<{candidate_fields}>>"
    scanned = docs.select(
        "text",
        make_text_udf(lambda: partial(_scan_entities, key), schema)("text").alias(
            "found"
        ),
    )
    # The staged data contains raw PII, so it must be deleted when this step ends.
    with temporary_stages(docs.sparkSession):
        with_detections = scanned.filter(
            "found.draws IS NOT NULL OR found.pairs IS NOT NULL"
        )
        detections = stage(
            with_detections.select(text_digest("text").alias("digest"), "found.*")
        )
        name_parts = extract_name_parts(
            detections.select("digest", F.inline("pairs")), thresholds
        )
        name_surrogates = stage(
            map_rows(
                name_parts,
                partial(_generate_name_surrogates, key),
                _NAME_SURROGATE_SCHEMA,
            )
        )
        unknown_names = name_surrogates.filter(~F.col("value").isin(*KNOWN_NAMES)).drop(
            "word"
        )
        text_entities = detections.select("digest", F.inline("draws")).union(
            unknown_names
        )
        override_lookup = LookupTable(
            stage(
                _build_overrides(stage(text_entities.drop("digest").distinct()), key)
            ),
            ["entity"],
        )
        entity_overrides = override_lookup.onto(text_entities).selectExpr(
            "digest", "entity", "gender AS kind", "attempt"
        )
        overrides_by_text = entity_overrides.union(
            name_surrogates.selectExpr("digest", "word", "kind", "NULL")
        ).groupBy("digest")
        override_map = F.map_from_entries(
            F.collect_set(F.struct("entity", F.struct("kind", "attempt")))
        )
        return checkpoint(
            overrides_by_text.agg(F.to_json(override_map).alias("exceptions"))
        )


def _rewrite_text(
    key: bytes, text: str, mentions: list[Mention], exceptions: dict[str, dict]
) -> tuple[str, list[tuple]]:
    if exceptions:
        mentions = add_name_mentions(
            text,
            mentions,
            lambda word: exceptions.get(entity_id(key, _WORD_KIND, word), {}).get(
                "kind"
            ),
        )
    replacements, spans, offset = [], [], 0
    for start, end, kind, value in mentions:
        override = exceptions.get(entity_id(key, kind, value), {})
        surrogate = generate_surrogate(
            key, override.get("kind") or kind, value, override.get("attempt") or 0
        )
        replacements.append(format_surrogate(kind, surrogate, text[start:end]))
        spans.append((kind, start + offset, start + offset + len(replacements[-1])))
        offset += len(replacements[-1]) - (end - start)
    return replace_mentions(text, zip(mentions, replacements)), spans


def _rewrite_batch(key: bytes, texts: pa.Array, exceptions: pa.Array) -> pa.Array:
    rewritten = [None] * len(texts)
    spans = [()] * len(texts)
    mentions = find_mentions(texts)
    for row in {*mentions, *pc.indices_nonzero(exceptions.is_valid()).to_pylist()}:
        row_overrides = json.loads(exceptions[row].as_py() or "{}")
        rewritten[row], spans[row] = _rewrite_text(
            key, texts[row].as_py(), mentions.get(row, []), row_overrides
        )
    return struct_array(
        text=pa.array(rewritten, pa.string()),
        spans=pa.array(spans, pa.list_(_SPAN_TYPE)),
    )


def replace_entities(
    docs: DataFrame,
    key: bytes,
    text_col: str = "text",
    thresholds: EvidenceThresholds = EvidenceThresholds(),
) -> DataFrame:
    """Replace entities with surrogates, adding ``n_replaced`` and ``spans`` (kind, start and end in the new text).

    Each entity maps to one surrogate across the corpus, regardless of formatting. Surrogates are unique and never equal
    another entity's real value, except that known given names are permuted among themselves. Names keep their gender,
    script and case; numbers keep their format and a valid check digit. A given name after a gender-neutral title takes
    its gender from other texts, if they agree. The result is deterministic for a given corpus and ``key``.

    A full name that is confirmed in any text, or whose corpus evidence meets ``thresholds``, is replaced in every text
    that contains it, as are its individual parts within those texts.

    Texts without entities, including null and empty ones, are unchanged. Texts are scanned without truncation, and
    duplicate rows produce identical texts. Existing columns with an output column's name are overwritten. Empty input
    produces empty output.
    """
    if not key:
        raise ValueError("Surrogates need a key.")
    packed = pack_row(docs, text=F.col(text_col), digest=text_digest(text_col))
    with_overrides = LookupTable(
        _build_overrides_by_text(packed, key, thresholds), ["digest"]
    ).onto(packed, "left")
    schema = (
        "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
    )
    rewrite_udf = make_text_udf(lambda: partial(_rewrite_batch, key), schema)
    return unpack_row(
        with_overrides.withColumn("result", rewrite_udf("text", "exceptions")),
        **{text_col: F.coalesce("result.text", "text")},
        n_replaced=F.size("result.spans"),
        spans=F.col("result.spans"),
    )
