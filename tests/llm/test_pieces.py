"""Test the Viterbi encoder and the decoder against the SentencePiece library."""

import struct
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor

from firmlake.llm import queries
from firmlake.llm.pieces.codec import PieceCodec
from firmlake.llm.token_ids import vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents,
    make_df,
    get_physical_plan,
    generate_text,
)


@pytest.fixture(scope="module")
def model_file():
    return vocabulary_path(queries.PIECE_MODEL)


def make_edge_case_texts(processor):
    """Build texts with randomly concatenated pieces, repeats that cause score ties, and words too long for a batch."""
    rng = Random(1)
    pieces = [
        processor.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(processor.get_piece_size())
    ]
    concatenated = [
        "".join(rng.choices(pieces[: rng.choice([400, 3_000, 32_000])], k=40))
        for _ in range(600)
    ]
    patterns = " ", "a", "ab", "=", "\r", "\U0001d11e"
    repeats = [
        pattern * count + suffix
        for pattern in patterns
        for count in range(40)
        for suffix in ("", "x")
    ]
    long_word = "".join(rng.choices("etaoinshr", k=3_000))
    return [
        *EDGE_CASE_TEXTS,
        *concatenated,
        *repeats,
        "a▁b",
        "<s>",
        long_word,
        "z" * 20_000,
        " " * 500,
        generate_text(1, 50_000),
    ]


def test_bpe_ids_match_sentencepiece_and_round_trip(spark, model_file):
    processor = SentencePieceProcessor(str(model_file))
    codec = PieceCodec(model_file)
    texts = make_edge_case_texts(processor)
    encoded_df = make_documents(spark, [(None, text) for text in texts]).withColumn(
        "ids", codec.encode("text")
    )
    result = encoded_df.withColumn("decoded", codec.decode("ids"))
    assert "Exchange" not in get_physical_plan(result)
    rows = result.collect()
    assert_columns_preserved(rows)
    assert [row.ids for row in rows] == [processor.encode(text or "") for text in texts]
    assert [row.decoded for row in rows] == [
        (text or "").replace("▁", " ") for text in texts
    ]
    assert (
        make_documents(spark, []).select(codec.decode(codec.encode("text"))).collect()
        == []
    )


def test_unigram_ids_match_sentencepiece(spark, model_file, tmp_path):
    # Append a trainer spec with model type 1 to get a unigram model. Replace the -1e9 scores: they lose precision in sums.
    unigram_path = tmp_path / "unigram.model"
    rescored = model_file.read_bytes().replace(
        struct.pack("<f", -1e9), struct.pack("<f", -30_000)
    )
    unigram_path.write_bytes(rescored + b"\x12\x02\x18\x01")
    processor = SentencePieceProcessor(str(unigram_path))
    rng = Random(2)
    words = [
        "t" + "".join(rng.choices("etaoinshré\U0001d11e", k=rng.choice([3, 9, 20])))
        for _ in range(400)
    ]
    words.append("there" * 30)
    rows = (
        make_df(spark, zip(words), "text string")
        .select(PieceCodec(unigram_path).encode("text"))
        .collect()
    )
    assert [row[0] for row in rows] == processor.encode(words)
    assert processor.encode(words) != SentencePieceProcessor(str(model_file)).encode(
        words
    )


def test_decodes_special_and_invalid_ids(spark, model_file):
    processor = SentencePieceProcessor(str(model_file))
    id_lists = [
        [],
        [1, *processor.encode("a b"), 2],
        [0],
        [3 + 0xE2, 3 + 0x96, 300],
        [3 + 0x20, 300],
        [1, 0, 264],
    ]
    ids_df = make_df(
        spark, zip([*id_lists, None, [None], [-1], [10**6]]), "ids array<int>"
    )
    decoded = [
        row[0] for row in ids_df.select(PieceCodec(model_file).decode("ids")).collect()
    ]
    assert decoded == [processor.decode(ids) for ids in (*id_lists, [], [0], [0], [0])]


def test_piece_ids_query_encodes_every_document(spark, data_dir, model_file):
    docs = spark.read.parquet(str(data_dir / "sf0.01/documents.parquet")).collect()
    processor = SentencePieceProcessor(str(model_file))
    rows = queries.piece_ids(spark, str(data_dir / "sf0.01")).collect()
    assert {row.doc_id: row.ids for row in rows} == {
        doc.doc_id: processor.encode(doc.text) for doc in docs
    }
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in rows)
