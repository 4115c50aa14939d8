"""Test that malformed array elements and undeclared fields cause no data loss. All documents are synthetic."""

import json

from firmlake.operators import filings
from firmlake.operators.companies import inspect_updates
from firmlake.operators.panel import build_panel_table
from firmlake.plans.company_panel import save_companies
from tests.compare import assert_rows_equal
from tests.documents import make_filing, filing_hits, table


def updates(spark, *companies):
    hits = [
        json.dumps({"_source": {"Vrvirksomhed": {"cvrNummer": 1, **fields}}})
        for fields in companies
    ]
    return table(
        spark,
        "company_updates",
        [{"update_no": update_no, "hit": hit} for update_no, hit in enumerate(hits)],
    )


def test_malformed_array_element_does_not_drop_valid_elements(spark):
    names = {"navne": [{"navn": "first"}, "junk", {"navn": "second"}]}
    nested = {
        "attributter": [{"vaerdier": [7, [], {"vaerdi": "kept"}]}],
        "binavne": '[{"navn": "only text"}]',
    }
    inspected_df = inspect_updates(updates(spark, names, nested))
    assert_rows_equal(
        inspected_df.select("update_no", "history_items", "mistyped_lists"),
        [(0, 3, 0), (1, 1, 1)],
    )
    assert_rows_equal(
        build_panel_table(inspected_df, "navne").select("navn").dropna(),
        [("first",), ("second",)],
    )
    assert_rows_equal(
        build_panel_table(inspected_df, "attributter").select("vaerdi").dropna(),
        [("kept",)],
    )


def test_extracts_annual_report_despite_malformed_documents(spark):
    source = make_filing("2020-12-31", "report.xml")
    source["dokumenter"] = ["junk", *source["dokumenter"], 5]
    assert_rows_equal(
        filings.extract_annual_reports(filing_hits(spark, source)).select("url"),
        [("report.xml",)],
    )


def test_main_table_includes_undeclared_and_mistyped_fields(spark, tmp_path):
    hits = updates(
        spark,
        {"kildeVersion": 2, "navne": [{"navn": "A"}], "tags": [1]},
        {"samtId": "text"},
    )
    tables = save_companies(hits, str(tmp_path), infer=True)
    selected_df = tables["main"].select(
        "Vrvirksomhed_kildeVersion", "Vrvirksomhed_samtId", "Vrvirksomhed_enhedstype"
    )
    assert_rows_equal(selected_df, [(2, None, None), (None, "text", None)])
    assert not {"Vrvirksomhed_navne", "Vrvirksomhed_tags"} & set(tables["main"].columns)
    assert_rows_equal(tables["navne"].select("navn"), [("A",)])
