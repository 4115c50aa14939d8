"""Predefined queries over a directory of Parquet tables: ``documents``, ``labels``, ``pages`` and ``benchmark``."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.llm import toxicity
from firmlake.llm.languages.counting import build_context_trees
from firmlake.llm.languages.model import LanguageModel, with_language
from firmlake.llm.line_frequency import remove_frequent_lines
from firmlake.llm.packing import SequencePacker
from firmlake.llm.pieces.codec import PieceCodec
from firmlake.llm.pii.surrogates import replace_entities
from firmlake.llm.resampling import resample
from firmlake.llm.similarity.join import similarity_classes
from firmlake.llm.text_stats import METRICS
from firmlake.llm.token_ids import vocabulary_path
from firmlake.llm.url_rules import (
    ALLOW,
    BLOCK,
    contains_spam_words,
    classify_urls,
    mine_rules,
    create_rule_table,
)
from firmlake.operators.joins import LookupTable
from firmlake.session import set_default_batch_size
from firmlake.storage.parquet import load_table
from firmlake.storage.scratch import checkpoint

log = logging.getLogger(__name__)

URL_RULES = (
    ("net/", BLOCK),
    ("example.net/en/", ALLOW),
    ("example.com/de/", BLOCK),
    ("org/fr/", ALLOW),
)
PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
PIECE_MODEL = "piece_bpe_32k.model"
# Spark redacts the values of config keys that contain "secret".
SURROGATE_KEY_CONF = "spark.firmlake.surrogates.secret"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table and set an Arrow batch size suited to text, unless one is already configured."""
    set_default_batch_size(spark)
    return load_table(spark, data_dir, "documents")


def is_held_out(id_col: str = "doc_id", fold: int = 0, folds: int = 5) -> Column:
    """Return whether a document hashes to the test ``fold`` out of ``folds``. Null IDs are always held out."""
    return F.coalesce(
        F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(True)
    )


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Train a toxicity model, excluding held-out labels. A document is toxic if any of its labels is toxic."""
    train_labels = (
        labels.filter(~is_held_out())
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    return toxicity.fit(
        LookupTable(checkpoint(train_labels), ["doc_id"]).onto(
            docs.select("doc_id", "text")
        )
    )


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Return the key set in ``SURROGATE_KEY_CONF``, falling back to a public key suitable only for experimentation."""
    key = spark.conf.get(SURROGATE_KEY_CONF, None)
    if not key:
        log.warning(
            "%s is not set, so anyone can test guesses against these surrogates.",
            SURROGATE_KEY_CONF,
        )
    return (key or "public").encode()


def build_piece_index(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences and return one row per piece, with a checksum in place of its token IDs."""
    pieces = SequencePacker(
        docs, vocabulary_path(PACKING_VOCABULARY), END_OF_DOCUMENT
    ).pieces()
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL using ``URL_RULES``, falling back to rules mined from page content.

    Pages matching ``contains_spam_words`` are labelled unwanted. The 20% holdout set is classified but not mined.
    """
    pages = load_table(spark, data_dir, "pages")
    held_out = is_held_out("page_id")
    mined_rules = mine_rules(
        pages.filter(~held_out).select(
            "url", contains_spam_words("html").alias("unwanted")
        )
    )
    classified = classify_urls(
        pages.select("page_id", "url"), create_rule_table(spark, URL_RULES), mined_rules
    )
    return classified.select(
        *(
            "page_id",
            "host",
            "path",
            "rule",
            "verdict",
            "url",
            "mined_rule",
            "confidence",
        ),
        held_out.alias("held_out"),
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII and secrets in each document with surrogates."""
    return replace_entities(
        read_documents(spark, data_dir).select("doc_id", "text"),
        get_surrogate_key(spark),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of each document's tokens within packed 2,048-token sequences."""
    return build_piece_index(read_documents(spark, data_dir))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's similarity class and link count, using five-word shingles and a threshold of 0.8."""
    return similarity_classes(read_documents(spark, data_dir)).select(
        "doc_id", "class_id", "n_links"
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, counts of source-level boilerplate, and whether it is kept."""
    cleaned = remove_frequent_lines(read_documents(spark, data_dir), host="source")
    return cleaned.select(
        "doc_id",
        *METRICS,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
        "depleted",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained without the held-out labels."""
    docs = read_documents(spark, data_dir)
    scored = toxicity.with_toxicity(
        docs, train_toxicity_model(docs, load_table(spark, data_dir, "labels"))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token IDs and whether they round-trip to the original text."""
    codec = PieceCodec(vocabulary_path(PIECE_MODEL))
    encoded = read_documents(spark, data_dir).select(
        "doc_id", codec.encode_checked("text").alias("encoding")
    )
    return encoded.selectExpr(
        "doc_id", "bigint(size(encoding.ids)) AS n_tokens", "encoding.*"
    )


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight against the benchmark texts, and its rank if it is in the 25% sample."""
    ranked = resample(
        read_documents(spark, data_dir), load_table(spark, data_dir, "benchmark")
    )
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using context trees trained without the held-out third of the corpus."""
    docs = read_documents(spark, data_dir)
    held_out = is_held_out(fold=1, folds=3)
    predictions = with_language(
        docs.select("doc_id", "text"),
        LanguageModel(build_context_trees(docs.filter(~held_out))),
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
