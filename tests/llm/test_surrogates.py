"""Test PII detection and surrogate replacement. All names, addresses, numbers and credentials are synthetic."""

import re
import time
import unicodedata
from collections import Counter
from random import Random

import pyarrow as pa
import pytest

from firmlake.llm import queries
from firmlake.llm.pii.detection import normalize_entity, find_mentions
from firmlake.llm.pii.forms import generate_surrogate, format_surrogate
from firmlake.llm.pii.names import KNOWN_NAMES
from firmlake.llm.pii.people import find_name_candidates
from firmlake.llm.pii.surrogates import replace_entities
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents,
    generate_text,
)

KEY = b"made up"
ENTITIES = [
    ("email", "", "Jo.Doe+x@mail7.example.com"),
    ("email", "", "иван@пример.рф"),
    ("phone", "+1 ", "(017) 555-7713"),
    ("phone", "", "415-555-0132"),
    ("phone", "", "+45 12 34 56 78"),
    ("phone", "Tel.: ", "(030) 1234567"),
    ("phone", "tlf. ", "12 34 56 78"),
    ("street_address", "", "221B Madeup Street"),
    ("street_address", "", "Musterstraße 12"),
    ("street_address", "", "Prøvevej 7"),
    ("street_address", "", "10 rue Jean Exemple"),
    ("street_address", "", "Calle Falsa, 123"),
    ("card", "", "4111111111111111"),
    ("card", "", "5500-0000-0000-0004"),
    ("iban", "", "GB82 WEST 1234 5698 7654 32"),
    ("national_id", "", "078-05-1120"),
    ("national_id", "", "010203-1234"),
    ("ipv4", "", "192.0.2.44"),
    ("hex_address", "", "2001:db8::8a2e:370:7334"),
    ("hex_address", "", "00:1A:2B:3C:4D:5E"),
    ("secret", "AKIA", "MADEUP0EXAMPLE00"),
    ("secret", "password=", "0123456789abcdef01"),
    ("secret", "api_key: ", "Made-Up-42"),
]


def extract_mentions(text):
    return [
        (mention.kind, text[mention.start : mention.end])
        for mention in find_mentions(pa.array([text])).get(0, [])
    ]


def shape(text):
    return [
        (
            unicodedata.name(char).split()[0] + unicodedata.category(char)
            if char.isalnum()
            else char
        )
        for char in text
    ]


def get_surrogate_values(spark, texts, key=KEY):
    rows = replace_entities(make_documents(spark, enumerate(texts)), key).collect()
    return [
        [row.text[start:end] for _, start, end in row.spans]
        for row in sorted(rows, key=lambda row: row.doc_id)
    ]


@pytest.mark.parametrize(("kind", "lead", "written"), ENTITIES)
def test_surrogate_preserves_entity_format_and_kind(kind, lead, written):
    assert extract_mentions(f"See {lead}{written}, 12 times.") == [(kind, written)]
    surrogate = format_surrogate(
        kind, generate_surrogate(KEY, kind, normalize_entity(kind, written), 0), written
    )
    assert surrogate != written
    assert shape(surrogate) == shape(written)
    assert extract_mentions(f"See {lead}{surrogate}.") == [(kind, surrogate)]
    assert generate_surrogate(
        b"another key", kind, normalize_entity(kind, written), 0
    ) != normalize_entity(kind, surrogate)


def test_detects_adjacent_entities():
    text = (
        " ".join(prefix + value for _, prefix, value in ENTITIES)
        + ' token = "made up words"'
    )
    assert extract_mentions(text) == [
        *((kind, value) for kind, _, value in ENTITIES),
        ("secret", "made up words"),
    ]


@pytest.mark.parametrize(
    ("before", "kind", "written", "after"),
    [
        ("IBAN ", "iban", "BE68 5390 0754 7034", " BIC GKCCBEBB"),
        ("", "iban", "ES91 2100 0418 4502 0005 1332", " EUR"),
        ("", "card", "4111 1111 1111 1111", "-12/27"),
        ("in 2024 ", "card", "4111 1111 1111 1111", " 123"),
        ("password=", "secret", "Tr0ub4dor&3xyz", "!"),
        ("?password=", "secret", "Tr0ub4dor", "&page=2"),
    ],
)
def test_detects_entity_despite_surrounding_text(before, kind, written, after):
    assert extract_mentions(before + written + after) == [(kind, written)]
    assert (
        extract_mentions(f"{before}{written} {before}{written}")
        == [(kind, written)] * 2
    )


def test_no_false_positives_on_pii_like_text():
    assert (
        extract_mentions(
            "Order 4111111111111112 of 2024-05-06 at 12:30:45, versions 1.2.3.4.5 and 300.1.1.1"
        )
        == []
    )
    assert extract_mentions("Anna is @home and knows the secret: patience.") == []
    assert extract_mentions("From St. Paul Minnesota to San Antonio Texas") == []
    assert (
        extract_mentions(
            "Wall Street paid the hotel 12345678 for 12 Road Trips, and they rue May."
        )
        == []
    )


@pytest.mark.parametrize(
    "unit",
    [
        "a@",
        "1.",
        "password=",
        "Dr. ",
        "a.",
        "token:",
        "+4 ",
        "sk-",
        "Anna ",
        "://a:",
        "1 A",
        "4111 ",
        "AB12 ",
    ],
)
def test_detection_takes_linear_time_on_adversarial_input(unit):
    start_time = time.perf_counter()
    text = "@ 1.1.1.1 " + unit * 30_000
    find_name_candidates(text, find_mentions(pa.array([text])).get(0, []))
    assert time.perf_counter() - start_time < 10


def test_name_surrogates_preserve_gender_script_case_and_coreference(spark):
    texts = [
        "Maria Keller met Dr. Peter Keller. KELLER and Maria left.",
        "Mrs. Keller",
        "Ольга Петрова",
    ]
    first, second, russian, unlisted, chinese = get_surrogate_values(
        spark, [*texts, "Ms Xanthe Oak", "请问王先生"]
    )
    maria, keller, peter = first[:3]
    assert first == [maria, keller, peter, keller, keller.upper(), maria]
    assert second == [keller] != ["Keller"]
    for surrogate, name in [
        (maria, "maria"),
        (peter, "peter"),
        (russian[0], "ольга"),
        (chinese[0], "王"),
    ]:
        assert surrogate.lower() != name
        assert KNOWN_NAMES[surrogate.lower()] == KNOWN_NAMES[name]
    assert re.fullmatch("[А-Я][а-я]+ова", russian[1])
    assert re.fullmatch("[A-Z][a-z]+a", unlisted[0])


def test_person_surrogate_is_consistent_across_titles(spark):
    texts = [
        "Ms Xanthe Oak",
        "Dr. Xanthe Oak",
        "Ms Robin Elm",
        "Mr Robin Ash",
        "Dr. Robin Fir",
    ]
    with_gendered_title, with_neutral_title, *namesakes = get_surrogate_values(
        spark, texts
    )
    assert with_neutral_title == with_gendered_title
    assert len({given_name for given_name, _ in namesakes}) == 3


def test_name_detected_in_one_document_is_replaced_across_corpus(spark, salted_joins):
    texts = [
        "Maria Keller",
        "by Keller, Maria",
        "MARIA KELLER",
        "KELLER Maria",
        "Ms Xanthe Oak",
        "Xanthe Oak, or Oak",
    ]
    (maria, keller), *variants, (xanthe, oak), untitled, common_nouns = (
        get_surrogate_values(spark, [*texts, "Der Keller ist aus Oak"])
    )
    assert variants == [
        [keller, maria],
        [maria.upper(), keller.upper()],
        [keller.upper(), maria],
    ]
    assert (untitled, common_nouns) == ([xanthe, oak, oak], [])


def test_learns_untitled_names_from_corpus_context(spark):
    def generate_word():
        return "".join(
            rng.choice("bdgklnprst") + rng.choice("aeiou") for _ in range(4)
        ).title()

    rng = Random(1)
    given_names = [generate_word() for _ in range(60)]
    people = [f"{rng.choice(given_names)} {generate_word()}" for _ in range(300)]
    places = [f"{generate_word()} {generate_word()}" for _ in range(400)]
    person_templates = [
        "then {} said so",
        "and {} told us",
        "the minister {} resigned",
        "we like {} very much",
    ]
    place_templates = [
        "then {} flooded",
        "a train to {} and back",
        "the town {} grew",
        "we like {} very much",
    ]
    texts = [f"ask Dr. {name}" for name in people[:120]]
    texts += [
        ". ".join(rng.sample(person_templates, 2)).format(name, name) for name in people
    ]
    texts += [
        ". ".join(rng.sample(place_templates, 2)).format(name, name) for name in places
    ]
    surrogates = get_surrogate_values(spark, texts)
    false_negatives = [
        text
        for text, doc_surrogates in zip(texts[240:420], surrogates[240:420])
        if len(doc_surrogates) != 4
    ]
    # A name may be missed only when "said" is its sole informative context word.
    assert all("said so" in text and "very much" in text for text in false_negatives)
    assert len(false_negatives) < 0.2 * 180
    assert not any(surrogates[420:])


def test_entity_surrogate_is_consistent_across_formats(spark):
    texts = [
        "(415) 555-0132",
        "+1 415.555.0132",
        "+14155550132",
        "JO@EXAMPLE.COM",
        "jo@example.com",
    ]
    *phones, (uppercase_email,), (lowercase_email,) = get_surrogate_values(spark, texts)
    assert len({re.sub(r"\D", "", phone) for (phone,) in phones}) == 1
    assert uppercase_email == lowercase_email.upper()


def test_surrogates_avoid_collisions_and_real_values_in_small_value_space(
    spark, salted_joins
):
    addresses = [".".join(f"{number:04}") for number in range(0, 10_000, 4)]
    initial_candidates = [
        generate_surrogate(KEY, "ipv4", address, 0) for address in addresses
    ]
    assert len(set(initial_candidates) - set(addresses)) < 0.8 * len(addresses)
    all_surrogates, subset_surrogates = get_surrogate_values(
        spark, [" ".join(addresses), " ".join(addresses[:100])]
    )
    assert len(set(all_surrogates) - set(addresses)) == len(addresses)
    assert subset_surrogates == all_surrogates[:100]


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = generate_text(1, 200_000)
    rows = [
        (None, text) for text in (*EDGE_CASE_TEXTS, f"{long_text} jo@example.com") * 2
    ]
    result = replace_entities(make_documents(spark, rows), KEY).collect()
    assert_columns_preserved(result)
    expected_text = (
        f"{long_text} {generate_surrogate(KEY, 'email', 'jo@example.com', 0)}"
    )
    assert Counter(row.text for row in result) == Counter(
        (*EDGE_CASE_TEXTS, expected_text) * 2
    )
    assert replace_entities(make_documents(spark, []), KEY).collect() == []


def test_query_modifies_only_documents_with_pii(spark, data_dir):
    pii_pattern = r"\S+@\S+\.com|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+|AKIA\w{16}|\b[0-9a-fA-F]{18,}"
    texts = dict(
        spark.read.parquet(str(data_dir / "sf0.01/documents.parquet"))
        .select("doc_id", "text")
        .collect()
    )
    rows = queries.surrogate_texts(spark, str(data_dir / "sf0.01")).collect()
    assert len(rows) == len(texts)
    assert any(row.n_replaced for row in rows)
    for row in rows:
        assert not any(
            value in row.text for value in re.findall(pii_pattern, texts[row.doc_id])
        )
        assert row.text == texts[row.doc_id] or re.search(
            rf"(?i){pii_pattern}|\d{{16}}", texts[row.doc_id]
        )


def test_query_matches_row_by_row_replacement(spark, data_dir):
    texts = dict(
        spark.read.parquet(str(data_dir / "sf0.01/documents.parquet"))
        .select("doc_id", "text")
        .collect()
    )
    mentions = {
        doc_id: find_mentions(pa.array([text])).get(0, [])
        for doc_id, text in texts.items()
    }
    entities = {
        mention[2:] for doc_mentions in mentions.values() for mention in doc_mentions
    }
    surrogates = {
        entity: generate_surrogate(b"public", *entity, 0) for entity in entities
    }
    assert len(set(surrogates.values()) - {value for _, value in entities}) == len(
        entities
    )
    for row in queries.surrogate_texts(spark, str(data_dir / "sf0.01")).collect():
        text = texts[row.doc_id]
        for start, end, kind, value in reversed(mentions[row.doc_id]):
            text = (
                text[:start]
                + format_surrogate(kind, surrogates[kind, value], text[start:end])
                + text[end:]
            )
        assert row.text == text
