"""Test manifests and inclusion proofs against a pure Python reference Merkle tree."""

import pytest
from pyspark.sql import functions as F

from firmlake.llm.manifest import proofs, tree
from firmlake.llm.manifest.audit import diff_against_manifest
from firmlake.llm.manifest.proofs import Manifest
from tests.compare import assert_rows_equal
from tests.llm import merkle
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, generate_text

# The last two languages sort differently in UTF-8 and UTF-16.
LANGUAGES = ["en"] * 13 + ["de"] * 4 + [None, None, "", "-", "\uff21", "😀"]
TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(1, 100_000),
    *(generate_text(seed, 5) for seed in range(16)),
]
ROWS = [
    (7 * i % 23 - 3, "web" if i % 5 else None, *fields)
    for i, fields in enumerate(zip(LANGUAGES, range(23), TEXTS))
]
ROWS += [ROWS[1], ROWS[1], (None, None, "de", None, None)]


def altered(row):
    return (*row[:4], "forged") if row[0] and row[0] % 3 == 0 else row


def make_documents_df(spark, rows):
    return make_df(spark, rows, merkle.DOCUMENT_SCHEMA).withColumns(
        dict.fromkeys(("hash", "key", "group", "leaf"), F.lit(1))
    )


def make_manifest(spark, manifest_dir, rows, **options):
    tree.write_manifest(make_documents_df(spark, rows), str(manifest_dir), **options)
    return Manifest(spark, str(manifest_dir))


@pytest.mark.parametrize(("fanout", "is_large"), [(2, True), (3, False)])
def test_proofs_and_recomputed_roots_match_reference(
    spark, tmp_path, monkeypatch, configure, fanout, is_large
):
    if is_large:
        monkeypatch.setattr(tree, "BLOCK_NODES", 4)
        monkeypatch.setattr(proofs, "CROWN_WIDTH", 6)
        configure({"spark.sql.cteRecursionRowLimit": "10"})
    manifest = make_manifest(spark, tmp_path, ROWS, fanout=fanout)
    expected = list(merkle.compute_proofs(ROWS, altered, fanout))
    assert {row[-1] for row in expected} == {True, False}
    assert (manifest.root, manifest.size) == (expected[0][3], len(ROWS))
    docs_df = make_documents_df(
        spark, [*map(altered, ROWS), (99, "web", "en", 1, "unknown")]
    )
    assert_rows_equal(
        manifest.verify(docs_df),
        [*expected, (99, None, None, manifest.root, None, None, False)],
    )

    nodes = {row.node: row for row in manifest.nodes.collect()}
    assert [row.hash.hex() for row in nodes.values() if row.parent is None] == [
        manifest.root
    ]
    for row in nodes.values():
        if row.parent is not None:
            assert (
                merkle.digest((row.before + row.hash + row.after).hex())
                == nodes[row.parent].hash.hex()
            )


def test_rows_with_common_ancestor_share_remaining_proof_path(
    spark, tmp_path, monkeypatch
):
    sizes = [1, 3, 1, 5, 1, 1, 2, 257, 40]
    languages = [f"l{group}" for group, size in enumerate(sizes) for _ in range(size)]
    rows = [(3 * i + 3, "web", lang, i, "text") for i, lang in enumerate(languages)]
    original_traverse, step_counts = proofs._climb, []

    def traverse_and_count(starts, nodes):
        paths_df = original_traverse(starts, nodes).localCheckpoint()
        step_counts.append(
            paths_df.sparkSession.sql(
                proofs.PROOF_PATH_SQL, starts=starts, nodes=nodes
            ).count()
        )
        return paths_df

    monkeypatch.setattr(proofs, "CROWN_WIDTH", 8)
    monkeypatch.setattr(proofs, "_climb", traverse_and_count)
    result = make_manifest(spark, tmp_path, rows).verify(
        make_documents_df(spark, list(map(altered, rows)))
    )
    assert_rows_equal(result, merkle.compute_proofs(rows, altered))
    assert sum(step_counts) < 5 * len(rows)


def test_diff_detects_missing_added_and_changed_rows(spark, tmp_path):
    manifest_dir = str(tmp_path)
    tree.write_manifest(make_documents_df(spark, ROWS), manifest_dir)
    assert (
        diff_against_manifest(
            make_documents_df(spark, ROWS[::-1]), manifest_dir
        ).collect()
        == []
    )
    removed, removed_duplicate, duplicated, tampered, *rest = ROWS[:-1]
    modified_rows = [
        duplicated,
        duplicated,
        (*tampered[:4], "forged"),
        *rest,
        (99, "web", "en", 1, "new"),
    ]
    missing = [
        (key, 1, 0, "missing") for key in (removed[0], removed_duplicate[0], None)
    ]
    added = [(key, 0, 1, "added") for key in (duplicated[0], 99)]
    assert_rows_equal(
        diff_against_manifest(make_documents_df(spark, modified_rows), manifest_dir),
        [*missing, *added, (tampered[0], 1, 1, "changed")],
    )
    assert sum(
        row.n_missing
        for row in diff_against_manifest(
            make_documents_df(spark, []), manifest_dir
        ).collect()
    ) == len(ROWS)


def test_single_leaf_is_root_and_rerun_overwrites_manifest(spark, tmp_path):
    row = (3, None, None, None, None)
    manifest = make_manifest(spark, tmp_path, [row])
    assert manifest.root == merkle.leaf(row)
    assert_rows_equal(
        manifest.verify(make_documents_df(spark, [altered(row)])),
        merkle.compute_proofs([row], altered),
    )

    empty_manifest = make_manifest(spark, tmp_path, [])
    assert (empty_manifest.root, empty_manifest.size) == (None, 0)
    assert empty_manifest.verify(make_documents_df(spark, [])).collect() == []
    assert_rows_equal(
        diff_against_manifest(make_documents_df(spark, [row]), str(tmp_path)),
        [(3, 0, 1, "added")],
    )


def test_rejects_partially_overwritten_manifest(spark, tmp_path, monkeypatch):
    manifest_dir = str(tmp_path)
    docs_df = make_documents_df(spark, ROWS[:2])
    original_save = tree.save_table

    def fail_on_nodes_write(df, output, name):
        if name == tree.NODES:
            raise InterruptedError
        return original_save(df, output, name)

    tree.write_manifest(docs_df.limit(1), manifest_dir)
    monkeypatch.setattr(tree, "save_table", fail_on_nodes_write)
    with pytest.raises(InterruptedError):
        tree.write_manifest(docs_df, manifest_dir)
    with pytest.raises(FileNotFoundError, match="no finished manifest"):
        Manifest(spark, manifest_dir)
    with pytest.raises(FileNotFoundError, match="no finished manifest"):
        diff_against_manifest(docs_df, manifest_dir)


def test_hashes_distinguish_arrays_and_are_time_zone_independent(
    spark, tmp_path, configure
):
    timestamp_sql = "timestamp_micros(1700000000000000)"
    df = spark.range(4).selectExpr(
        "id",
        "'en' AS lang",
        f"{timestamp_sql} AS at",
        f"array({timestamp_sql}) AS seen",
    )
    df = df.withColumn("tags", F.expr("array('a', 'b', NULL)"))
    tree.write_manifest(df, str(tmp_path), fields=df.columns, key="id")
    configure({"spark.sql.session.timeZone": "America/Lima"})
    tampered_columns = {
        "tags": F.expr(
            "CASE id WHEN 1 THEN array('a, b', NULL) WHEN 2 THEN array('a', 'b', 'null') ELSE tags END"
        ),
        "seen": F.expr("if(id = 3, array(at + INTERVAL 1 MICROSECOND), seen)"),
    }
    assert_rows_equal(
        diff_against_manifest(df.withColumns(tampered_columns), str(tmp_path)),
        [(key, 1, 1, "changed") for key in (1, 2, 3)],
    )
