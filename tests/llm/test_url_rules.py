"""Test URL rule mining and classification against a row-by-row reference. The URLs are synthetic."""

import re
import zlib
from collections import Counter
from itertools import combinations, product
from random import Random

import pyarrow.parquet as pq
import pytest

from firmlake.llm import queries
from firmlake.llm.url_rules import (
    SPAM_WORDS,
    contains_spam_words,
    classify_urls,
    mine_rules,
    create_rule_table,
)
from tests.llm.corpus import make_df, get_physical_plan

LABELLED_SCHEMA = "url string, unwanted boolean"
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/1",
    "http://example.net",
    "http://NET/",
    "HTTP://WWW.Example.NET/en/x?y=/de/",
    "http://example.net/EN/",
    "http://badexample.com/de/",
    "http://a.b.example.com/de/#x",
    "http://example.com:80/de/",
    "http://É.org/fr/\nnext://net/",
    "http://example.org?next=http://x.net/",
    "://" + "a." * 5_000 + "net/" + "b/" * 5_000,
]


def split_host_and_path(url):
    without_scheme = (url or "").partition("://")[2]
    host, path = re.match(r"([^/?#]*)([^?#]*)", without_scheme).groups()
    return re.sub("[A-Z]", lambda match: match[0].lower(), host), path


def match_url_lists(url):
    host, path = split_host_and_path(url)
    for rule, verdict in sorted(queries.URL_RULES, key=lambda entry: -len(entry[0])):
        domain, _, path_prefix = rule.partition("/")
        if f".{host}".endswith(f".{domain}") and path.startswith(f"/{path_prefix}"):
            return rule, verdict
    return None, None


def tokens(url):
    query = re.match(r"[^?#]*([^#]*)", (url or "").partition("://")[2])[1]
    components = zip(("host", "path", "query"), (*split_host_and_path(url), query))
    return {
        f"{name}:{word}"
        for name, part in components
        for word in re.findall(r"[^\W\d_][^\W_]*", part.lower())
    }


def brute_force_rules(rows):
    """Enumerate all token itemsets and return confidence and support for the minimal ones that meet both thresholds."""
    total_counts = Counter()
    unwanted_counts = Counter()
    for url, is_unwanted in set(rows):
        url_tokens = tokens(url)
        itemsets = [
            frozenset(itemset)
            for size in range(len(url_tokens))
            for itemset in combinations(url_tokens, size + 1)
        ]
        total_counts.update(itemsets)
        unwanted_counts.update(itemsets * is_unwanted)
    candidates = {
        itemset
        for itemset in unwanted_counts
        if unwanted_counts[itemset] >= 10
        and unwanted_counts[itemset] / total_counts[itemset] >= 0.8
    }
    minimal_rules = []
    for itemset in sorted(candidates, key=len):
        if not any(other < itemset for other in minimal_rules):
            minimal_rules.append(itemset)
    return {
        rule: pytest.approx(
            (
                unwanted_counts[rule] / total_counts[rule],
                unwanted_counts[rule] / len(set(rows)),
            )
        )
        for rule in minimal_rules
    }


def expand_rules(rules_df):
    """Expand each mined rule into one entry per combination of its terms' alternative tokens."""
    return {
        frozenset(combination): (row.confidence, row.support)
        for row in rules_df.collect()
        for combination in product(*(term.split("|") for term in row.tokens.split()))
    }


def make_labelled_urls(seed):
    """Yield labelled URLs where 'free' and 'bets' are unwanted only together and 'casino' is unwanted 90% of the time."""
    rng = Random(seed)
    for index in range(600):
        site = rng.choice(["free", "casino", "news", "shop"])
        topic = rng.choice(["bets", "books", "maps"])
        is_unwanted = (
            (site, topic) == ("free", "bets") or site == "casino" and index % 10 > 0
        )
        yield f"https://{site}.{rng.choice(['com', 'org'])}/{topic}/{seed}{index}", is_unwanted


@pytest.fixture(scope="module")
def mined(spark):
    edge_case_rows = [
        (None, True),
        ("https://news.com/maps/", None),
        *[("https://once.com/", True)] * 50,
    ]
    return mine_rules(
        make_df(spark, [*make_labelled_urls(1), *edge_case_rows], LABELLED_SCHEMA)
    ).cache()


def test_mined_rules_are_minimal_high_confidence_itemsets(mined):
    expected = brute_force_rules([*make_labelled_urls(1), ("https://once.com/", True)])
    assert set(expected) == {
        frozenset({"host:casino"}),
        frozenset({"host:free", "path:bets"}),
    }
    assert expand_rules(mined) == expected


def test_mining_uses_every_token_of_long_url(spark):
    template = "/".join(f"part{index}" for index in range(11))
    rows = [(f"http://a/{template}/last/casino/{n}", True) for n in range(40)]
    rows += [(f"http://a/casino/{n}", False) for n in range(4)] + [
        (f"http://a/{n}", False) for n in range(200)
    ]
    rows += [
        (f"http://a/{path}/{n}", path == "x/y/z")
        for path in ("x/y/z", "x/y", "z")
        for n in range(20)
    ]
    expected = brute_force_rules(rows)
    assert {frozenset({"path:casino"}), frozenset({"path:y", "path:z"})} <= set(
        expected
    )
    rules_df = mine_rules(make_df(spark, rows, LABELLED_SCHEMA))
    assert expand_rules(rules_df) == expected
    classified_df = classify_urls(
        make_df(spark, [("http://b/z/y",), ("http://b/x/y",)], "url string"),
        create_rule_table(spark, []),
        rules_df,
    )
    assert dict(classified_df.select("path", "verdict").collect()) == {
        "/z/y": "block",
        "/x/y": "allow",
    }


@pytest.mark.parametrize("is_large", [False, True])
def test_listed_rules_take_precedence_over_mined_rules(spark, mined, request, is_large):
    if is_large:
        request.getfixturevalue("salted_joins")
    urls = (
        [url for url, _ in make_labelled_urls(2)][:60]
        + EDGE_CASE_URLS * 2
        + ["https://casino.org/fr/"] * 20
    )
    pages_df = make_df(
        spark,
        [(url, "kept", "old") for url in urls],
        "url string, entry string, Verdict string",
    )
    result = classify_urls(pages_df, create_rule_table(spark, queries.URL_RULES), mined)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))
    rows = result.collect()
    assert Counter(row.url for row in rows) == Counter(urls)
    for row in rows:
        rule, verdict = match_url_lists(row.url)
        matches_mined_rule = "host:casino" in tokens(row.url) or {
            "host:free",
            "path:bets",
        } <= tokens(row.url)
        expected = (
            *split_host_and_path(row.url),
            rule,
            verdict or ("block" if matches_mined_rule else "allow"),
            matches_mined_rule,
            "kept",
        )
        assert (
            row.host,
            row.path,
            row.rule,
            row.verdict,
            row.mined_rule is not None,
            row.entry,
        ) == expected


def test_block_wins_rule_length_tie_and_empty_inputs_are_handled(spark):
    empty_mined_df = mine_rules(make_df(spark, [], LABELLED_SCHEMA))
    rules_df = create_rule_table(spark, [("a.com/x", "allow"), ("com/xyz", "block")])
    assert (
        classify_urls(
            make_df(spark, [("http://a.com/xyz",)], "url string"),
            rules_df,
            empty_mined_df,
        )
        .first()
        .verdict
        == "block"
    )
    assert (
        classify_urls(
            make_df(spark, [], "url string"),
            create_rule_table(spark, []),
            empty_mined_df,
        ).collect()
        == []
    )


def test_long_shared_template_does_not_cause_combinatorial_explosion(spark):
    spam_path, benign_path = (
        "/".join(f"{word}{index}" for index in range(60)) for word in ("spam", "shop")
    )
    rows = [
        (f"http://a.com/{path}/{n}", True)
        for path in (spam_path, f"{benign_path}/free")
        for n in range(20)
    ]
    rows += [
        (f"http://a.com/{path}/{n}", False)
        for path in (benign_path, "free")
        for n in range(40)
    ]
    assert Counter(
        map(len, expand_rules(mine_rules(make_df(spark, rows, LABELLED_SCHEMA))))
    ) == {1: 60, 2: 60}


def test_spam_words_match_only_visible_text(spark):
    expected = {
        "<p>Best CASINO-bonus</p>": True,
        '<a href="/casino">alphabets</a>': False,
        "": False,
        None: None,
    }
    labelled_df = make_df(spark, [(html,) for html in expected], "html string").select(
        "html", contains_spam_words("html")
    )
    assert dict(labelled_df.collect()) == expected


def test_query_matches_brute_force_and_blocks_held_out_spam(spark, data_dir):
    pages = pq.read_table(data_dir / "sf0.1/pages.parquet").to_pylist()
    visible_words = {
        page["page_id"]: re.findall(
            "[a-z]+", re.sub("<[^<>]*>", " ", page["html"]).lower()
        )
        for page in pages
    }
    is_spam = {
        page_id: not set(SPAM_WORDS).isdisjoint(words)
        for page_id, words in visible_words.items()
    }
    held_out_ids = {
        page_id
        for page_id in visible_words
        if zlib.crc32(str(page_id).encode()) % 5 == 0
    }
    rules = brute_force_rules(
        [
            (p["url"], is_spam[p["page_id"]])
            for p in pages
            if p["page_id"] not in held_out_ids
        ]
    )

    rows = queries.url_verdicts(spark, str(data_dir / "sf0.1")).collect()
    assert sorted(row.page_id for row in rows) == sorted(visible_words)
    for row in rows:
        rule, verdict = match_url_lists(row.url)
        matches_mined_rule = any(itemset <= tokens(row.url) for itemset in rules)
        assert (row.rule, row.verdict) == (
            rule,
            verdict or ("block" if matches_mined_rule else "allow"),
        )
    blocked_ids = [
        row.page_id
        for row in rows
        if row.page_id in held_out_ids and not row.rule and row.verdict == "block"
    ]
    assert len(blocked_ids) >= 10
    assert all(is_spam[page_id] for page_id in blocked_ids)
