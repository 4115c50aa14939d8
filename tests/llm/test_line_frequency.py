"""Test text metrics and boilerplate removal against a pure Python reference implementation."""

import re
import string
import unicodedata
from collections import Counter

import pytest

from firmlake.llm import line_frequency, queries
from firmlake.llm.line_frequency import remove_frequent_lines
from firmlake.llm.text_stats import METRICS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents,
    get_physical_plan,
    generate_text,
    split_words,
)

MENU = "Home | About us | Contact | Privacy policy and terms of use"


def compute_text_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def normalised(line):
    deletion_table = str.maketrans("", "", string.whitespace + string.punctuation)
    return unicodedata.normalize("NFKC", line).casefold().translate(deletion_table)


def find_frequent_lines(rows):
    def filter_frequent(counts):
        return {
            key
            for key, count in counts.items()
            if count > 25 or count >= 5 and count > 0.1 * docs_per_host[key[0]]
        }

    distinct_docs = {}
    for _, text, host in rows:
        words_per_line = Counter()
        for line in filter(normalised, (text or "").split("\n")):
            words_per_line[host, normalised(line)] += len(split_words(line))
        distinct_docs[host, frozenset(words_per_line)] = words_per_line
    docs_per_host = Counter(host for host, _ in distinct_docs)
    candidates = filter_frequent(
        Counter(
            line for words_per_line in distinct_docs.values() for line in words_per_line
        )
    )
    counts_in_unique_docs = Counter()
    near_duplicate_lines = set()
    for words_per_line in distinct_docs.values():
        remaining_words = sum(
            count for line, count in words_per_line.items() if line not in candidates
        )
        (
            counts_in_unique_docs
            if remaining_words >= 10 and 5 * remaining_words >= words_per_line.total()
            else near_duplicate_lines
        ).update(candidates & set(words_per_line))
    return filter_frequent(counts_in_unique_docs + Counter(near_duplicate_lines))


def expected_rows(rows):
    frequent_lines = find_frequent_lines(rows)
    for doc_id, text, host in rows:
        cleaned_text = text and "\n".join(
            line
            for line in text.split("\n")
            if (host, normalised(line)) not in frequent_lines
        )
        metrics = compute_text_metrics(text)
        remaining_words = len(split_words(cleaned_text))
        base_failed = metrics[0] < 10 or 100 * metrics[4] > 20 * metrics[0]
        yield doc_id, cleaned_text, *metrics, base_failed, not base_failed and remaining_words >= 10 and 5 * remaining_words >= metrics[
            0
        ]


def make_corpus():
    menu_variants = [MENU, MENU.upper(), f"  {MENU}!\r"]
    rows = [
        (f"{menu_variants[n % 3]}\n{generate_text(n, 40)}\n\n---", "big")
        for n in range(26)
    ]
    rows += [
        (f"{generate_text(n, 40)}\nseen twenty-five times", "big")
        for n in range(100, 125)
    ]
    rows += [(generate_text(n, 12), "big") for n in range(200, 500)]
    rows += [(f"{MENU}\n{generate_text(n, 40)}", None) for n in range(5)]
    rows += [(f"{MENU}\n{generate_text(n, 40)}", "small") for n in range(4)]
    rows += [(f"{MENU}\nthree own words", "big"), *[(generate_text(7, 50), "big")] * 60]
    rows += [
        ("a b c d e a b c d e\nx\nx\n \n \nx " + generate_text(8, 60), "big"),
        ("ha " * 6, "big"),
        ("ha " * 5, "big"),
    ]
    rows += [
        (generate_text(9, 200_000) + f"\n{MENU}", "big"),
        *((text, "big") for text in EDGE_CASE_TEXTS),
    ]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return [*rows_with_ids, *rows_with_ids[26:30], (None, generate_text(10, 20), "big")]


@pytest.mark.parametrize("is_large", [False, True])
def test_remove_frequent_lines_matches_reference(spark, monkeypatch, request, is_large):
    if is_large:
        monkeypatch.setattr(line_frequency, "BROADCAST_LINES", 0)
        request.getfixturevalue("salted_joins")
    result = remove_frequent_lines(make_documents(spark, make_corpus()), "source")
    assert ("Exchange" in get_physical_plan(result)) == is_large
    rows = result.collect()
    assert_columns_preserved(rows)
    columns = "doc_id", "text", *METRICS, "base_failed", "kept"
    assert Counter(tuple(row[name] for name in columns) for row in rows) == Counter(
        expected_rows(make_corpus())
    )
    assert {row.source for row in rows if row.n_removed_lines} == {"big", None}
    assert [row.text for row in rows if row.depleted] == ["three own words"]


def test_preserves_popular_articles_and_scales_threshold_with_host_size(spark):
    rows = [
        (n, f"{MENU}\n{generate_text(1, 50)}\n{generate_text(2, 50)}\nSeen {n} times")
        for n in range(26)
    ]
    rows += [(n, f"{MENU}\n{generate_text(n, 40)}") for n in range(100, 125)] + [
        (n, generate_text(n, 12)) for n in range(200, 700)
    ]
    cleaned_rows = remove_frequent_lines(
        make_documents(spark, rows), "source"
    ).collect()
    assert {row.text for row in cleaned_rows if row.kept} == {
        text.removeprefix(f"{MENU}\n") for _, text in rows
    }
    lenient_df = remove_frequent_lines(
        make_documents(spark, rows),
        "source",
        line_frequency.BoilerplateThresholds(min_share=0.1),
    )
    assert lenient_df.filter("n_removed_lines > 0").isEmpty()


def test_no_documents(spark):
    assert remove_frequent_lines(make_documents(spark, []), "source").collect() == []


def test_line_quality_query_matches_reference(spark, data_dir):
    docs = (
        spark.read.parquet(str(data_dir / "sf0.01/documents.parquet"))
        .select("doc_id", "text", "source")
        .collect()
    )
    result = queries.line_quality(spark, str(data_dir / "sf0.01")).collect()
    assert sorted(row[:8] for row in result) == sorted(
        (doc_id, *rest) for doc_id, _, *rest in expected_rows(docs)
    )
