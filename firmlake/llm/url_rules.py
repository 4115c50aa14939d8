"""Classify URLs using a host/path rule list and token association rules mined from labelled URLs with FP-growth.

This module uses only DataFrame operations and MLlib; no Python runs on the executors.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.llm.columns import pack_row, null_to_empty, unpack_row
from firmlake.operators.joins import LookupTable
from firmlake.storage.scratch import checkpoint, stage

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# The item that represents the label in a transaction. It cannot collide with a token, as every token has a colon.
_LABEL = "unwanted"

# Keywords for gambling, pharmaceutical and pornography spam.
SPAM_WORDS = (
    *("bets", "betting", "casino", "casinos", "jackpot", "poker", "roulette"),
    *("cialis", "pills", "viagra"),
    *("escorts", "porn", "xxx"),
)


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if missing."""
    return F.translate(
        F.regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 1),
        _ASCII_UPPERCASE,
        _ASCII_UPPERCASE.lower(),
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if there is no host."""
    return F.regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 2)


def url_tokens(url: Column | str) -> Column:
    """Return the distinct tokens prefixed by URL component, such as ``host:casino``. Plain numbers are skipped."""

    def tokenize(component: str, group: int) -> Column:
        text = F.lower(F.regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, group))
        words = F.regexp_extract_all(text, F.lit(r"\p{L}[\p{L}\p{N}]*"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{component}:"), word))

    return F.array_distinct(
        F.concat(tokenize("host", 1), tokenize("path", 2), tokenize("query", 3))
    )


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Build a table of ``host``, ``path`` and ``verdict`` from pairs such as ``("example.com/de/", "block")``."""
    entries = [
        F.struct(*map(F.lit, (*_split_rule(rule), verdict))) for rule, verdict in rules
    ]
    rule_array = F.array(*entries).cast(
        "array<struct<host: string, path: string, verdict: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(rule_array))


def _split_rule(rule: str) -> tuple[str, str]:
    host, slash, rest = rule.partition("/")
    return host, slash + rest


def contains_spam_words(
    html: Column | str, words: Iterable[str] = SPAM_WORDS
) -> Column:
    """Check whether the HTML contains any of ``words`` outside its tags. Null HTML gives null.

    This is a cheap but noisy label. Rules mined from it can also classify URLs that have not been fetched.
    """
    return F.regexp_like(
        html,
        F.lit(
            rf"(?i)(?<![a-z])(?:{'|'.join(map(re.escape, words))})(?![a-z]|[^<>]{{0,999}}>)"
        ),
    )


def _find_frequent_terms(tokens: DataFrame, min_count: float) -> DataFrame:
    """Find frequent tokens, merging those with identical example sets into one ``term`` keyed by its first token."""
    fingerprint = F.struct(
        F.bit_xor(F.xxhash64("url", "unwanted")),
        F.bit_xor(F.xxhash64("unwanted", "url")),
    )
    aggregates = (
        F.count_if("unwanted").alias("hits"),
        F.count("*").alias("urls"),
        fingerprint.alias("examples"),
    )
    frequent = (
        tokens.groupBy("token").agg(*aggregates).filter(F.col("hits") >= min_count)
    )
    term = F.array_join(F.sort_array(F.collect_list("token")), "|").alias("term")
    return (
        frequent.groupBy("hits", "urls", "examples")
        .agg(term, F.min("token").alias("token"))
        .drop("examples")
    )


def _mine_itemsets(
    tokens: DataFrame, terms: DataFrame, min_count: float, min_confidence: float
) -> DataFrame:
    """Return ``tokens``, ``confidence`` and ``hits`` for the minimal multi-term itemsets that meet both thresholds."""
    by_example = (
        LookupTable(terms.select("token", "term"), ["token"])
        .onto(tokens)
        .groupBy("url", "unwanted")
    )
    multi_term = by_example.agg(F.collect_list("term").alias("items")).filter(
        "size(items) > 1"
    )
    transactions = stage(
        multi_term.selectExpr(
            f"if(unwanted, array_append(items, '{_LABEL}'), items) AS items"
        )
    )
    total = transactions.count()
    if total < min_count:
        return terms.selectExpr("term AS tokens", "0D AS confidence", "hits").limit(0)

    # Lower minSupport slightly so that floating-point rounding cannot raise the threshold to ``min_count + 1``.
    all_rules = (
        FPGrowth(
            minSupport=min_count / total * (1 - 1e-12), minConfidence=min_confidence
        )
        .fit(transactions)
        .associationRules
    )
    label_rules = all_rules.filter(F.array_contains("consequent", _LABEL)).filter(
        "size(antecedent) > 1"
    )
    rules = stage(
        label_rules.selectExpr(
            "antecedent", "confidence", f"bigint(round(support * {total})) AS hits"
        )
    )
    # Nearly every redundant rule extends another by exactly one term, so prune those first with an equi-join.
    keyed_rules = rules.withColumn("tokens", F.array_join("antecedent", " "))
    subsets_expr = "explode(transform(antecedent, term -> sort_array(array_remove(antecedent, term)))) AS part"
    supersets = keyed_rules.selectExpr("tokens", subsets_expr).join(
        rules.selectExpr("sort_array(antecedent) AS part"), "part"
    )
    candidates = stage(
        keyed_rules.join(supersets, "tokens", "left_anti").drop("antecedent")
    )
    matches = _matches(
        candidates.select(
            F.col("tokens").alias("wider"), F.split("tokens", "[ |]").alias("present")
        ),
        candidates,
    )
    return candidates.join(
        matches.filter("wider != tokens").selectExpr("wider AS tokens"),
        "tokens",
        "left_anti",
    )


def mine_rules(
    labelled: DataFrame,
    min_support: float = 0.001,
    min_urls: int = 10,
    min_confidence: float = 0.8,
) -> DataFrame:
    """Mine association rules that predict unwanted URLs from rows of ``url`` and the boolean label ``unwanted``.

    Returns ``tokens``, ``confidence`` and ``support``. ``tokens`` holds a rule's space-separated terms, rarest first.
    A term is one token, or several ``|``-separated tokens that occur in exactly the same examples; a URL matches if it
    has a token from every term. A rule must match at least ``min_urls`` unwanted examples, which must make up at least
    ``min_support`` of all examples and ``min_confidence`` of those it matches. Supersets of other rules are pruned.

    All tokens of all examples are used. A transaction has exponentially many subsets, so FP-growth receives only terms
    that can be part of a multi-term rule. This excludes single-term rules and terms found in every negative example.

    Examples are deduplicated and those containing a null are dropped. Empty input produces no rules.
    """
    examples = stage(
        labelled.select("url", F.col("unwanted").cast("boolean")).distinct()
    ).dropna()
    total, num_negatives = examples.selectExpr(
        "count(*)", "count_if(NOT unwanted)"
    ).first()
    min_count = max(min_urls, min_support * total, 1)
    tokens = examples.withColumn("token", F.explode(url_tokens("url")))
    terms = stage(_find_frequent_terms(tokens, min_count)).withColumn(
        "confidence", F.col("hits") / F.col("urls")
    )

    is_rule = F.col("confidence") >= min_confidence
    multi_term_rules = _mine_itemsets(
        tokens,
        terms.filter(~is_rule).filter(f"urls - hits < {num_negatives}"),
        min_count,
        min_confidence,
    )
    rules = (
        terms.filter(is_rule)
        .selectExpr("term AS tokens", "confidence", "hits")
        .unionByName(multi_term_rules)
    )
    return rules.selectExpr(
        "tokens", "confidence", f"hits / {max(total, 1)} AS support"
    )


def _matches(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose terms all have a token in its ``present`` array. May return duplicates.

    The inverted index is keyed only on the tokens of each rule's first term, which limits the join fan-out.
    """
    first_term = F.explode(F.split(F.substring_index("tokens", " ", 1), "[|]")).alias(
        "token"
    )
    index = LookupTable(
        checkpoint(rules.select(first_term, "tokens", "confidence")), ["token"]
    )
    all_terms_match = F.forall(
        F.split("tokens", " "),
        lambda term: F.arrays_overlap(F.split(term, "[|]"), "present"),
    )
    return index.onto(df.withColumn("token", F.explode("present"))).filter(
        all_terms_match
    )


def _match_rule_entries(urls: DataFrame, rule_table: DataFrame) -> DataFrame:
    """Return ``url`` and ``entry`` for each matching rule table entry. The maximum ``entry`` takes precedence.

    Each path is truncated to the prefix lengths used by its domain and equi-joined, to avoid comparing it with every
    entry for that domain.
    """
    entries = checkpoint(
        rule_table.selectExpr(
            "host AS domain", "nvl(path, '') AS prefix", "verdict"
        ).dropna()
    )
    prefix_lengths = checkpoint(
        entries.select("domain", F.length("prefix").alias("cut")).distinct()
    )
    max_depth = (
        prefix_lengths.select(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    )
    domains = F.array_distinct(
        F.array(
            *(
                F.substring_index("host", ".", -depth)
                for depth in range(1, max_depth + 1)
            )
        )
    )
    url_parts = urls.select(
        "url", url_host("url").alias("host"), url_path("url").alias("path")
    )
    domain_matches = LookupTable(prefix_lengths, ["domain"]).onto(
        url_parts.withColumn("domain", F.explode(domains))
    )
    prefixes = domain_matches.selectExpr("url", "domain", "left(path, cut) AS prefix")
    rule = F.concat("domain", "prefix")
    entry = F.struct(F.length(rule).alias("length"), "verdict", rule.alias("rule"))
    return (
        LookupTable(entries, ["domain", "prefix"])
        .onto(prefixes)
        .select("url", entry.alias("entry"))
    )


def classify_urls(
    pages: DataFrame, rule_table: DataFrame, mined_rules: DataFrame, url: str = "url"
) -> DataFrame:
    """Classify each URL, adding ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and its ``confidence``.

    ``rule_table`` has ``host``, ``path`` and ``verdict``. An entry matches URLs on its host or any subdomain by path
    prefix. The longest match becomes ``rule`` and sets the verdict, with block taking precedence on a tie. Other URLs
    are blocked if any of ``mined_rules`` matches; ``mined_rule`` is the match with the highest confidence.

    A URL that is null or has no ``://`` gets an empty host and path, matches nothing and is allowed. URLs are
    deduplicated before matching, and all their tokens are used regardless of length. Existing columns with the same
    name as an output column are overwritten. Empty input produces empty output.
    """
    urls = stage(pages.select(F.col(url).alias("url")).dropna().distinct())
    mined_matches = _matches(urls.withColumn("present", url_tokens("url")), mined_rules)
    sorted_terms = F.array_join(F.sort_array(F.split("tokens", " ")), " ").alias(
        "tokens"
    )
    best_matches = (
        _match_rule_entries(urls, rule_table)
        .unionByName(
            mined_matches.select(
                "url", F.struct("confidence", sorted_terms).alias("mined")
            ),
            allowMissingColumns=True,
        )
        .groupBy("url")
        .agg(F.max("entry").alias("entry"), F.max("mined").alias("mined"))
    )
    return unpack_row(
        LookupTable(stage(best_matches), ["url"]).onto(
            pack_row(pages, url=F.col(url)), "left"
        ),
        host=url_host("url"),
        path=url_path("url"),
        rule=F.col("entry.rule"),
        verdict=F.coalesce(
            "entry.verdict", F.when(F.col("mined").isNull(), ALLOW).otherwise(BLOCK)
        ),
        mined_rule=F.col("mined.tokens"),
        confidence=F.col("mined.confidence"),
    )
