"""Tests for refreshing a saved filing table. The hand-written filings are synthetic."""

import pytest

from firmlake.plans.filing_index import save_filings
from firmlake.plans.filing_refresh import is_up_to_date, merge_filings, refresh_filings
from firmlake.plans.naming import FILINGS
from firmlake.queries.filings import filing_index_refresh
from firmlake.storage import files
from firmlake.storage.parquet import load_table
from tests.brute_force import get, get_report_url
from tests.compare import assert_rows_equal, collect_rows
from tests.documents import make_filing, filing_hits
from tests.test_outages import ENDPOINT, index, refusing
from tests.test_wide_tables import with_pdfs


def test_refreshed_table_matches_brute_force(spark, folder, register):
    existing = register.current_filings
    incoming = {
        hit["_id"]: hit
        for hit in register.downloaded("filing")
        if get(hit, "_id") is not None
    }
    actions = dict.fromkeys(existing, "kept") | {
        key: "replaced" if key in existing else "inserted" for key in incoming
    }
    urls = {key: get_report_url(hit) for key, hit in (existing | incoming).items()}
    expected = [
        (
            key,
            actions[key],
            get(hit, "_source.cvrNummer", int),
            urls[key],
            urls[key] != get_report_url(existing.get(key)),
        )
        for key, hit in (existing | incoming).items()
    ]
    result_df = filing_index_refresh(spark, folder)
    assert_rows_equal(
        result_df.select(
            "_id", "action", "cvrNummer", "AARSRAPPORT_xml", "report_changed"
        ),
        expected,
    )


def test_merge_replaces_entire_rows_and_is_idempotent(spark, tmp_path):
    output_dir = str(tmp_path)
    save_filings(
        filing_hits(
            spark, with_pdfs(make_filing("2020-12-31", "a", cvrNummer=1), "note"), {}
        ),
        output_dir,
    )
    incoming_df = filing_hits(
        spark, with_pdfs({}, "NOTE"), {"cvrNummer": 5}, make_filing("2021-12-31", "")
    ).filter("hit_no != 1")
    merged_df, changes_df = merge_filings(incoming_df, output_dir)
    assert_rows_equal(changes_df, [("f0", "replaced", True), ("f2", "inserted", True)])
    (added_column,) = [
        name for name in merged_df.columns if name.startswith("NOTE_pdf")
    ]
    assert_rows_equal(
        merged_df.select(
            "_id", "hit_no", "cvrNummer", "AARSRAPPORT_xml", "note_pdf", added_column
        ),
        [
            ("f0", 0, None, None, None, "NOTE"),
            ("f1", 1, None, None, None, None),
            ("f2", 4, None, "", None, None),
        ],
    )
    columns = merged_df.columns
    rows = collect_rows(merged_df)
    remerged_df, changes_df = merge_filings(incoming_df, output_dir)
    assert remerged_df.columns == columns
    assert_rows_equal(remerged_df, rows)
    assert_rows_equal(
        changes_df, [("f0", "replaced", False), ("f2", "replaced", False)]
    )


@pytest.mark.parametrize(("moves", "left"), [(0, "old"), (1, "new")])
def test_interrupted_merge_leaves_old_or_new_table(
    spark, tmp_path, monkeypatch, moves, left
):
    output_dir = str(tmp_path)
    allowed_moves = [files.move] * moves
    save_filings(
        filing_hits(
            spark, make_filing("2020-12-31", "old"), make_filing("2020-12-31", "kept")
        ),
        output_dir,
    )
    incoming_df = filing_hits(spark, make_filing("2020-12-31", "new"))
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(files, "move", lambda *args: allowed_moves.pop()(*args))
        merge_filings(incoming_df, output_dir)
    assert_rows_equal(
        load_table(spark, output_dir, FILINGS).select("AARSRAPPORT_xml"),
        [(left,), ("kept",)],
    )
    assert_rows_equal(
        merge_filings(incoming_df, output_dir)[0].select("AARSRAPPORT_xml"),
        [("new",), ("kept",)],
    )


def test_refresh_merges_only_complete_reads(spark, tmp_path):
    def refresh_and_summarize(transport):
        result = refresh_filings(
            spark, ENDPOINT, str(tmp_path), page_size=3, reads=2, transport=transport
        )
        return (
            result.table.count(),
            result.download.incomplete_reads().count(),
            is_up_to_date(spark, str(tmp_path)),
        )

    save_filings(filing_hits(spark, make_filing("2020-12-31", "own")), str(tmp_path))
    original_files = set(tmp_path.glob(f"{FILINGS}.parquet/*"))
    assert refresh_and_summarize(refusing) == (1, 2, False)
    assert set(tmp_path.glob(f"{FILINGS}.parquet/*")) == original_files
    assert refresh_and_summarize(index(failing={1})) == (6, 1, False)
    assert refresh_and_summarize(index(stopping={0})) == (11, 0, True)
