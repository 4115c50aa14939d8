"""Tests for detecting conflicting cell values while shuffling few facts. All reports are synthetic."""

import pytest

from firmlake.analytics import accounts
from firmlake.operators import joins, statements
from tests.compare import assert_rows_equal
from tests.documents import report, report_files, table

LINK_SCHEMA = "report_year int, url string, rank bigint"


def make_report_files_df(spark, *pairs):
    return table(
        spark,
        "report_files",
        [{"url": url, "http_status": 200, "content": text} for url, text in pairs],
    )


def joined(*reports):
    """Merge the contexts and facts of several reports into a single report."""
    header = reports[0].partition("<context")[0]
    bodies = [text.removeprefix(header).removesuffix("</xbrl>") for text in reports]
    return (
        header
        + "".join(body.replace('"c"', f'"c{i}"') for i, body in enumerate(bodies))
        + "</xbrl>"
    )


def test_non_conflicting_facts_are_pruned_before_link_join(spark, monkeypatch):
    captured_dfs = []
    own_year_contexts = statements.own_year_contexts

    def spy_own_year_contexts(links_df, df, **options):
        captured_dfs.append(df)
        return own_year_contexts(links_df, df, **options)

    monkeypatch.setattr(statements, "own_year_contexts", spy_own_year_contexts)
    shared_facts = {f"Tag{i}": str(i) for i in range(500)}
    first, amended = (
        report("1", "2022-12-31", Assets=assets, **shared_facts)
        for assets in ("5", "6")
    )
    links_df = spark.createDataFrame(
        [(2022, "first", 1), (2022, "amended", 2)], LINK_SCHEMA
    )
    conflicts_df = accounts.find_conflicting_values(
        links_df, report_files(spark, first=first, amended=amended)
    )
    assert_rows_equal(conflicts_df, [(2022, "1", "Assets", 2, 2, 2, "5", "6")])
    assert captured_dfs[0].filter("tag != 'Assets'").count() < 20


@pytest.mark.parametrize("filter_words", [joins._FILTER_WORDS, 1])
@pytest.mark.usefixtures("many_tasks")
def test_edge_case_conflicts_are_independent_of_filter_saturation(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(joins, "_FILTER_WORDS", filter_words)
    filler_reports = [
        report("9", "2022-12-31", **{f"Tag{i}": value for i in range(300)})
        for value in "ab"
    ]
    original = report("1", "2022-12-31", Assets="5", Equity="1", Cash="", Revenue="7")
    segment_reports = [
        report("2", "2022-12-31", Assets=value) for value in ("3", "03", "3")
    ]
    reports_without_id = [report("", "2022-12-31", Assets=value) for value in "12"]
    two_year_report = report("3", "2022-12-31", Assets="1").replace(
        "<instant>", "<endDate>2023-06-30</endDate><instant>"
    )
    files_df = make_report_files_df(
        spark,
        *[("original", original)] * 3,
        ("amended", report("1", "2022-12-31", Assets="6", Equity="1", Cash="2")),
        (
            "next",
            joined(
                report("1", "2023-12-31", Equity="4"),
                report("1", "2022-12-31", Equity="2", Assets="0"),
            ),
        ),
        ("unlinked", joined(report("1", "2022-12-31", Revenue="8"), *filler_reports)),
        (None, report("1", "2022-12-31", Revenue="9")),
        ("segments", joined(*segment_reports, *reports_without_id)),
        (
            "long",
            joined(
                two_year_report,
                report("3", "2022-12-31", Assets="2"),
                report("3", "2023-06-30", Assets="3"),
            ),
        ),
        ("broken", "<xbrl"),
        ("empty", None),
    )
    urls = [
        "amended",
        "original",
        None,
        "segments",
        "long",
        "broken",
        "empty",
        "missing",
    ]
    links = [
        *((2022, url, rank) for rank, url in enumerate(urls)),
        (2023, "next", 8),
        (2023, "long", 9),
    ]
    expected = [
        (2022, "1", "Assets", 2, 2, 2, "6", "5"),
        (2022, "2", "Assets", 3, 2, 1, "3", "3"),
        (2022, "3", "Assets", 2, 2, 1, "1", "2"),
        (2023, "3", "Assets", 2, 2, 1, "1", "3"),
    ]
    assert_rows_equal(
        accounts.find_conflicting_values(
            spark.createDataFrame(links, LINK_SCHEMA), files_df
        ),
        expected,
    )


@pytest.mark.parametrize(
    "pairs", [[], [("only", report("1", "2022-12-31", Assets="5"))]]
)
def test_no_conflicts_without_differing_values(spark, pairs):
    links_df = spark.createDataFrame([(2022, "only", 1)], LINK_SCHEMA)
    assert (
        accounts.find_conflicting_values(
            links_df, make_report_files_df(spark, *pairs)
        ).collect()
        == []
    )
