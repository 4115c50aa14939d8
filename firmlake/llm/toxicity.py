"""Score texts for toxicity with a factorization machine over hashed terms.

Pairwise interactions let the model distinguish an insult aimed at a group from a text that only contains an offensive
word or only mentions the group, which a linear model can't always do. Spark hashes and counts the terms and trains a
model replica on each shard of the examples; their parameters are averaged after every round (McDonald, Hall and Mann,
"Distributed training strategies for the structured perceptron", 2010). Scoring uses the full text and needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlake.llm.arrays import list_array, splitmix64_mix, parent_indices, runs
from firmlake.llm.columns import make_text_udf
from firmlake.llm.factorization import FactorizationMachine, SparseRows
from firmlake.llm.words import split_words, hash_strings
from firmlake.storage.scratch import checkpoint

# Word prefixes of these lengths are also terms, so learned weights generalize to other forms of a word.
STEM_LENGTHS = (4, 5, 6)

# Relevance is stored per hash slot. Slots far outnumber buckets, so collisions are rare while the size stays bounded.
_SLOT_SHIFT = 8
_NON_WORD_PATTERN = r"[^\pL\pM\pN ]+"


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    ``max_examples`` caps the number of distinct labelled texts used; those with the lowest hashes are selected. Each
    term is hashed into one of ``buckets`` buckets, each with ``factors`` latent factors. ``caution`` is the z-score of
    the lower confidence bound on a term's association with the label. Each of the ``rounds`` runs ``steps`` training
    steps on every shard of ``shard_examples`` examples.
    """

    max_examples: int = 50_000
    buckets: int = 1 << 17
    factors: int = 8
    caution: float = 3.0
    rounds: int = 3
    shard_examples: int = 5_000
    steps: int = 400
    batch: int = 8
    rate: float = 6.0
    decay: float = 1e-4
    seed: int = 0


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct 32-bit term hashes, and the term count per text."""
    words = split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), _NON_WORD_PATTERN, " ")
    )
    text_word_keys, _ = runs(np.sort(parent_indices(words.counts) << 32 | words.codes))
    text_id_bits = text_word_keys >> 32 << 32
    codes = text_word_keys & 0xFFFFFFFF
    term_keys = [text_id_bits | hash_strings(words.distinct).astype(np.uint32)[codes]]
    word_lengths = pc.utf8_length(words.distinct).to_numpy()[codes]
    for stem_length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(
            words.distinct, 0, stem_length
        ).dictionary_encode()
        stem_hashes = splitmix64_mix(hash_strings(stems.dictionary)).astype(np.uint32)[
            stems.indices.to_numpy()
        ]
        term_keys.append(
            (text_id_bits | stem_hashes[codes])[word_lengths >= stem_length]
        )
    distinct_keys, _ = runs(np.sort(np.concatenate(term_keys)))
    return distinct_keys.astype(np.int32), np.bincount(
        distinct_keys >> 32, minlength=len(texts)
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine over term buckets, with ``relevance`` weights for ``slots`` associated with label 1."""

    slots: pd.Index
    relevance: np.ndarray
    machine: FactorizationMachine

    def features(self, terms: np.ndarray, counts: np.ndarray) -> SparseRows:
        """Build L2-normalized term features, then add relevance so that long texts don't dilute predictive terms."""
        values = np.repeat((np.maximum(counts, 1) ** -0.5).astype(np.float32), counts)
        slot_indices = self.slots.get_indexer(terms >> _SLOT_SHIFT)
        values[slot_indices >= 0] += self.relevance[slot_indices[slot_indices >= 0]]
        return SparseRows(
            counts, terms.astype(np.intp) % self.machine.parameters.shape[1], values
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text is toxic. Null texts and texts with no words use only the bias."""

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(self.machine.predict(self.features(*_hash_terms(texts))))

        return make_text_udf(lambda: score_batch, "double")(text)


def _checkpoint_distinct(examples: DataFrame) -> DataFrame:
    """Deduplicate by ``key``, preserving partitioning. Duplicate row IDs are collected to the driver and must be few."""
    with_row_ids = checkpoint(
        examples.withColumn("row_no", F.monotonically_increasing_id())
    )
    rank = F.row_number().over(Window.partitionBy("key").orderBy("row_no"))
    duplicates = (
        with_row_ids.select("row_no", rank.alias("nth")).where("nth > 1").collect()
    )
    return with_row_ids.where(
        ~F.col("row_no").isin([row.row_no for row in duplicates])
    ).drop("row_no")


def _build_training_shards(
    labelled: DataFrame, text: str, label: str, training: TrainingConfig
) -> DataFrame:
    """Return ``key``, ``label`` and ``terms`` of the lowest-keyed distinct examples, with one partition per shard."""
    rows = labelled.select(
        F.col(text).alias("text"), F.col(label).cast("boolean").alias("label")
    )
    keyed = rows.where("label IS NOT NULL").withColumn(
        "key", F.xxhash64("text", "label")
    )
    sample_keys = (
        keyed.groupBy("key").count().orderBy("key").limit(training.max_examples)
    )
    max_key, num_keys, num_duplicates = sample_keys.selectExpr(
        "max(key)", "count(*)", "nvl(sum(count - 1), 0)"
    ).first()
    sample = keyed.where(F.col("key") <= F.lit(max_key))
    num_shards = -(-num_keys // training.shard_examples) or 1
    # Duplicates of a text share a shard. An extra deduplication shuffle only pays off if they could cause heavy skew.
    if num_duplicates > training.shard_examples // 2:
        sample = sample.dropDuplicates(["key"])
        num_duplicates = 0
    # Hash terms after the shuffle, since raw text compresses well and hashes don't.
    sharded = sample.repartitionById(
        num_shards, F.pmod("key", F.lit(num_shards)).cast("int")
    )
    terms_udf = make_text_udf(
        lambda: lambda texts: list_array(*_hash_terms(texts)), "array<int>"
    )
    examples = sharded.select("key", "label", terms_udf("text").alias("terms"))
    return _checkpoint_distinct(examples) if num_duplicates else checkpoint(examples)


def _log_odds_lower_bound(hits: Column, total: Column, errors: float) -> Column:
    """Return the log odds of the Wilson lower bound on ``hits / total`` at z-score ``errors``, or null if no hits."""
    margin = errors * F.sqrt(hits * (total - hits) / total + errors**2 / 4)
    lower_bound = (hits + errors**2 / 2 - margin) / (total + errors**2)
    return F.when(hits > 0, F.log(lower_bound / (1 - lower_bound)))


def _find_relevant_slots(
    examples: DataFrame, baseline_log_odds: float, z_score: float
) -> pa.Table:
    """Return ``slot`` and ``relevance`` for terms whose toxicity rate is significantly above the baseline."""
    by_term = examples.select("label", F.explode("terms").alias("term")).groupBy("term")
    term_counts = by_term.agg(
        F.count("*").alias("texts"), F.count_if("label").alias("toxic")
    ).where("texts > 1")
    log_odds_ratio = (
        _log_odds_lower_bound(F.col("toxic"), F.col("texts"), z_score)
        - baseline_log_odds
    )
    by_slot = term_counts.where(log_odds_ratio > 0).groupBy(
        F.shiftright("term", _SLOT_SHIFT).alias("slot")
    )
    return by_slot.agg(F.max(log_odds_ratio).cast("float").alias("relevance")).toArrow()


def _train_round(
    model: ToxicityModel, shards: DataFrame, training: TrainingConfig, seed: int
) -> ToxicityModel:
    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (shard_batches := list(batches)):
            return
        shard = pa.Table.from_batches(shard_batches).sort_by("key")
        terms = shard["terms"].combine_chunks()
        features = model.features(
            terms.flatten().to_numpy(), terms.value_lengths().to_numpy()
        )
        machine = model.machine.trained(
            features,
            shard["label"].to_numpy(),
            training.steps,
            training.batch,
            training.rate,
            training.decay,
            seed,
        )
        key = shard["key"][0].as_py()
        yield pa.record_batch(
            {
                "key": [key],
                "bias": [machine.bias],
                "parameters": [machine.parameters.tobytes()],
            }
        )

    replicas = (
        shards.mapInArrow(train_shard, "key bigint, bias double, parameters binary")
        .toArrow()
        .sort_by("key")
    )
    parameters = sum(
        np.frombuffer(blob.as_buffer(), np.float32) for blob in replicas["parameters"]
    ) / len(replicas)
    bias = float(replicas["bias"].to_numpy().mean())
    return replace(
        model,
        machine=FactorizationMachine(
            bias, parameters.reshape(model.machine.parameters.shape)
        ),
    )


def fit(
    labelled: DataFrame,
    text: str = "text",
    label: str = "toxic",
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model using only the text and binary label columns. Training is deterministic for the same rows.

    Rows with a null label are dropped, null text is treated as empty, and examples are deduplicated. If the input is
    empty or has no toxic examples, the model classifies every text as non-toxic.
    """
    shards = _build_training_shards(labelled, text, label, training)
    counts = shards.selectExpr(
        "count(*) AS texts",
        "count_if(label) AS toxic",
        "nvl(sum(size(terms)) FILTER (WHERE label), 0) AS toxic_terms",
        "nvl(sum(size(terms)) FILTER (WHERE NOT label), 0) AS clean_terms",
    ).first()
    slots = _find_relevant_slots(
        shards,
        math.log((counts.toxic_terms + 1) / (counts.clean_terms + 1)),
        training.caution,
    )
    bias = math.log((counts.toxic + 0.5) / (counts.texts - counts.toxic + 1))
    machine = FactorizationMachine.untrained(
        training.buckets, training.factors, bias, training.seed
    )
    model = ToxicityModel(
        pd.Index(slots["slot"].to_numpy()), slots["relevance"].to_numpy(), machine
    )
    for round_index in range(training.rounds if counts.texts else 0):
        model = _train_round(model, shards, training, training.seed + round_index)
    return model


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, text: str = "text"
) -> DataFrame:
    """Add a toxicity ``score`` and a ``predicted`` label: 1 if the score is at least ``threshold``, otherwise 0.

    Existing columns with those names are overwritten. Texts are never truncated, and null text is treated as empty.
    Duplicate rows get identical scores. Empty input returns an empty DataFrame.
    """
    scored = docs.withColumn("score", model.score(text))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
