"""Test that sequence packing emits each reference token exactly once and places similar documents together."""

import zlib
from collections import Counter, defaultdict
from itertools import pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from firmlake.llm import queries
from firmlake.llm.hilbert import hilbert_keys
from firmlake.llm.packing import SequencePacker
from firmlake.llm.token_ids import TokenEncoder, vocabulary_path
from firmlake.llm.words import WordCache, split_words
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text

EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    "~",
    "'s",
    "Σ",
    "\u0301",
    "\u00a0",
    "\x1c",
    "<|endoftext|>",
    "İ",
    "12",
    "Word",
    "É",
    ".",
    "#",
]


@pytest.fixture(scope="module")
def vocabulary():
    return vocabulary_path(queries.PACKING_VOCABULARY)


def reference_token_ids(vocabulary, texts):
    tokenizer = Tokenizer.from_file(str(vocabulary))
    return [
        (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1)
        for text in texts
    ]


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    path = vocabulary_path(name)
    encoder = TokenEncoder(path.read_text(encoding="utf-8"))
    tokenizer = Tokenizer.from_file(str(path))

    @settings(deadline=None, max_examples=300, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
                "".join
            ),
            min_size=1,
            max_size=4,
        )
    )
    def assert_encodings_match(texts):
        encoded = [
            np.frombuffer(ids, encoder.dtype).tolist()
            for ids in encoder.encode(pa.array(texts))
        ]
        assert encoded == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_encodings_match()


def test_word_cache_resets_when_full():
    cache = WordCache(
        lambda words: [word.upper().encode() for word in words], capacity=2
    )
    words = split_words(pa.array(["a b c a", ""]))
    assert [words.joined(cache.encode(words.distinct)) for _ in range(2)] == [
        [b"ABCA", b""]
    ] * 2


def test_sequences_unpack_to_original_documents(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 20_000),
        *(generate_text(seed, seed) for seed in range(60)),
        *[generate_text(2, 40)] * 200,
    ]
    rows = [*enumerate(texts), (3, "one"), (3, "the same id"), (None, "no id")]
    packer = SequencePacker(
        make_documents(spark, rows),
        vocabulary,
        end_id=1,
        length=128,
        shard_sequences=100,
    )
    sequences = {row.sequence_id: row for row in packer.sequences(pad_id=-1).collect()}
    pieces = sorted(
        packer.pieces().collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    assert sorted(sequences) == list(range(len(sequences)))

    unpacked, piece_lengths = [], defaultdict(list)
    for piece in pieces:
        ids = sequences[piece.sequence_id].input_ids[
            piece.offset : piece.offset + piece.length
        ]
        assert ids == np.frombuffer(piece.ids, "<u4").tolist()
        assert piece.offset == sum(piece_lengths[piece.sequence_id])
        piece_lengths[piece.sequence_id].append(piece.length)
        prefix_ids = unpacked.pop()[1] if piece.start else ()
        assert len(prefix_ids) == piece.start
        unpacked.append((piece.doc_id, (*prefix_ids, *ids)))
    doc_ids, texts = zip(*rows)
    assert Counter(unpacked) == Counter(
        zip(doc_ids, reference_token_ids(vocabulary, texts))
    )
    assert all(
        len(row.input_ids) == 128
        and row.piece_lengths == piece_lengths[row.sequence_id]
        for row in sequences.values()
    )
    # The duplicate documents alone fill several shards, and only the last sequence in each shard is padded.
    assert (
        3
        < sum(-1 in row.input_ids for row in sequences.values())
        <= len(sequences) / 100 + 1
    )

    reordered_packer = SequencePacker(
        make_documents(spark, rows[::-1]).repartition(2),
        vocabulary,
        end_id=1,
        length=128,
        shard_sequences=100,
    )
    assert (
        sorted(
            reordered_packer.pieces().collect(),
            key=lambda piece: (piece.sequence_id, piece.offset),
        )
        == pieces
    )


def test_hilbert_order_clusters_documents_by_topic(spark, vocabulary):
    topics = [
        "cat dog bird fish horse cow",
        "red blue green pink black white",
        "run walk swim jump climb fly",
    ]
    rows = [
        (doc_id, " ".join(Random(doc_id).choices(topics[doc_id % 3].split(), k=80)))
        for doc_id in range(150)
    ]
    pieces = (
        SequencePacker(make_documents(spark, rows), vocabulary, end_id=1)
        .pieces()
        .filter("start = 0")
        .collect()
    )
    topic_order = [
        piece.doc_id % 3
        for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    ]
    assert sum(left != right for left, right in pairwise(topic_order)) < 15


def test_no_documents(spark, vocabulary):
    assert (
        SequencePacker(make_documents(spark, []), vocabulary, end_id=1)
        .sequences()
        .collect()
        == []
    )


def test_packed_pieces_query_returns_correct_checksums(spark, data_dir, vocabulary):
    docs = spark.read.parquet(str(data_dir / "sf0.001/documents.parquet")).collect()
    tokens_by_doc = dict(
        zip(
            (doc.doc_id for doc in docs),
            reference_token_ids(vocabulary, [doc.text for doc in docs]),
        )
    )
    pieces = queries.packed_pieces(spark, str(data_dir / "sf0.001")).collect()
    assert sum(piece.length for piece in pieces) == sum(
        map(len, tokens_by_doc.values())
    )
    for piece in pieces:
        token_ids = np.array(tokens_by_doc[piece.doc_id], "<u4")
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(token_ids[piece.start :][: piece.length]),
            len(token_ids),
        )
