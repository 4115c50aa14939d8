"""Test the similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from firmlake.llm import queries
from firmlake.llm.similarity import exact
from firmlake.llm.similarity.chosen_path import ChosenPathSearch
from firmlake.llm.similarity.join import drop_near_duplicates, similarity_classes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents,
    make_df,
    generate_text,
    split_words,
)


def shingles(text):
    words = split_words(text)
    return {
        hash(tuple(words[start : start + 5])) for start in range(max(len(words) - 4, 1))
    }


def brute_force_clusters(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    link_counts = Counter()
    clusters = [{index} for index in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        min_size, max_size = sorted((len(shingle_sets[left]), len(shingle_sets[right])))
        if 5 * min_size >= 4 * max_size and 9 * len(
            shingle_sets[left] & shingle_sets[right]
        ) >= 4 * (min_size + max_size):
            link_counts.update((left, right))
            if clusters[left] is not clusters[right]:
                for index in (merged := clusters[left] | clusters[right]):
                    clusters[index] = merged
    cluster_ids = [
        min({rows[index][0] for index in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return Counter(
        (doc_id, cluster_ids[index], link_counts[index])
        for index, (doc_id, _) in enumerate(rows)
    )


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_corpus():
    chain_words = generate_text(1, 600).split()
    texts = [
        *EDGE_CASE_TEXTS,
        "one ",
        "two",
        *(generate_text(seed, 40) for seed in range(100, 140)),
    ]
    texts += [
        generate_text(2, 44),
        generate_text(2, 54),
        generate_text(3, 43),
        generate_text(3, 54),
    ]  # Jaccard similarities of exactly 0.8 and 0.78.
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 8)]
    texts += [
        apply_random_edits(generate_text(4, 200), seed, seed % 5) for seed in range(150)
    ]
    texts += [
        generate_text(8, 40).replace(word, f"own{n}")
        for n in range(3)
        for word in generate_text(8, 40).split()[::3]
    ]
    texts += [
        f"{generate_text(5, 100)} {generate_text(seed, 18 + seed % 15)}"
        for seed in range(200, 260)
    ]
    texts += [
        generate_text(6, 30_000),
        apply_random_edits(generate_text(6, 30_000), 0, 200),
        *[generate_text(7, 30)] * 50,
    ]
    return [
        *enumerate(texts),
        (6, "two"),
        (7, "two"),
        (None, generate_text(7, 30)),
        (None, "alone"),
    ]


def count_cluster_assignments(rows):
    return Counter((row.doc_id, row.class_id, row.n_links) for row in rows)


def test_clusters_and_link_counts_match_brute_force(spark):
    rows = similarity_classes(make_documents(spark, make_corpus())).collect()
    assert_columns_preserved(rows)
    assert count_cluster_assignments(rows) == brute_force_clusters(make_corpus())


def test_clusters_match_brute_force_when_buckets_and_groups_exceed_task_limits(spark):
    search = ChosenPathSearch.for_recall(0.8, 0.999, leaf_sets=4, task_sets=20)
    result = similarity_classes(
        make_documents(spark, make_corpus()), search, block_shingles=10_000
    )
    assert count_cluster_assignments(result.collect()) == brute_force_clusters(
        make_corpus()
    )


def test_dense_and_templated_groups_skip_tiling(spark, monkeypatch, salted_joins):
    dense_rows = [(1, node, [*range(100), -node]) for node in range(1, 301)]
    templated_rows = [
        (2, node, [*range(70), *range(node * 100, node * 100 + 30)])
        for node in range(301, 601)
    ]
    members_df = make_df(
        spark,
        dense_rows + templated_rows,
        "label bigint, node bigint, shingles array<bigint>",
    )
    members_df = members_df.withColumns(
        {"copies": F.lit(2), "size": F.size("shingles")}
    )
    tiled_dfs, original_in_tiles = [], exact._in_tiles
    monkeypatch.setattr(
        exact,
        "_in_tiles",
        lambda df: tiled_dfs.append(original_in_tiles(df)) or tiled_dfs[0],
    )
    links = exact.find_exact_links(members_df, 0.8, block_shingles=10_000).collect()
    assert sorted(map(tuple, links)) == [(node, 1, 598) for node in range(1, 301)]
    assert tiled_dfs[0].isEmpty()


@pytest.mark.parametrize("copies", [1_500, 6_000])
def test_non_core_near_duplicates_are_compared_once_per_variant(
    spark, monkeypatch, copies
):
    # A 95-word text has 91 shingles. Each variant changes one word, except the last, which changes two.
    removed = [
        set(range(max(word_index - 4, 0), min(word_index + 1, 91)))
        for word_index in range(95)
    ] + [{*range(5), *range(50, 56)}]
    retained = [set(range(91)) - shingle_ids for shingle_ids in removed]
    shingle_sets = [
        [
            *retained[node % 96],
            *(-100 * node - 1 - shingle_id for shingle_id in removed[node % 96]),
        ]
        for node in range(copies)
    ]
    members_df = make_df(
        spark, enumerate(shingle_sets), "node bigint, shingles array<bigint>"
    )
    members_df = members_df.withColumns(
        {"label": F.lit(1), "copies": F.lit(1), "size": F.lit(91)}
    )
    tiled_dfs, original_in_tiles = [], exact._in_tiles
    monkeypatch.setattr(
        exact,
        "_in_tiles",
        lambda df: tiled_dfs.append(original_in_tiles(df)) or tiled_dfs[0],
    )
    link_counts = dict(
        exact.find_exact_links(members_df, 0.8).groupBy("node").sum("links").collect()
    )

    variant_counts = Counter(node % 96 for node in range(copies))
    similar_variants = [
        [
            other
            for other in range(96)
            if 9 * len(shingle_ids & retained[other]) >= 4 * 182
        ]
        for shingle_ids in retained
    ]
    expected = [
        sum(
            variant_counts[other] - (other == variant)
            for other in similar_variants[variant]
        )
        for variant in range(96)
    ]
    assert link_counts == {
        node: expected[node % 96] for node in range(copies) if expected[node % 96]
    }
    assert tiled_dfs[0].count() < 500


def test_pairs_at_threshold_meet_target_recall(spark):
    rows = [
        (2 * seed + is_longer, generate_text(seed, 44 + 10 * is_longer))
        for seed in range(1000)
        for is_longer in (0, 1)
    ]
    search = ChosenPathSearch.for_recall(0.8, 0.9)
    assert search.runs < ChosenPathSearch.for_recall(0.8, 0.999).runs
    assert similarity_classes(make_documents(spark, rows), search).filter(
        "n_links = 1"
    ).count() >= 0.9 * len(rows)
    with pytest.raises(ValueError, match="recall"):
        ChosenPathSearch.for_recall(0.8, 1)


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 200)
    rows = [
        (5, text),
        (5, text),
        (9, apply_random_edits(text, 1, 1)),
        (None, text),
        (5, "other"),
        (None, None),
        (None, None),
    ]
    docs = make_documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [(5, text), (5, "other"), (None, None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert similarity_classes(make_documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_dir):
    docs = (
        spark.read.parquet(str(data_dir / "sf0.01/documents.parquet"))
        .select("doc_id", "text")
        .collect()
    )
    assert count_cluster_assignments(
        queries.similar_documents(spark, str(data_dir / "sf0.01")).collect()
    ) == brute_force_clusters(docs)
