"""Tests for the side outputs that jobs write in addition to the rows they return."""

import json

from firmlake.operators.panel import build_main_table
from firmlake.operators.statements import cells_of_wide
from firmlake.plans import filing_index
from firmlake.queries import companies, models, statements
from firmlake.sources.landing import read_table
from firmlake.storage.parquet import load_table
from tests.compare import assert_rows_equal
from tests.documents import make_filing, filing_hits, table


def redirect_output(folder, module, monkeypatch):
    monkeypatch.setattr(module, "new_folder", lambda spark, label: str(folder))


def test_invalid_filings_are_quarantined(spark, tmp_path):
    output = str(tmp_path)
    # The truncated hit is synthetic test data.
    truncated_df = table(spark, "filing_hits", [{"hit_no": 9, "hit": '{"_id": '}])
    hits = filing_hits(
        spark, make_filing("2020-12-31", "a"), make_filing("2020-02-30", "b")
    ).union(truncated_df)
    filing_index.save_filings(hits, output)
    filing_index.list_annual_reports(hits, output)
    assert_rows_equal(
        load_table(spark, output, "financial_statements_unreadable"), [(9, '{"_id": ')]
    )
    assert_rows_equal(
        load_table(spark, output, "filings_without_year"),
        [(1, None, "2020-02-30", "b")],
    )


def test_tag_coverage_saves_all_years_as_one_table(
    spark, odd_folder, odd_register, tmp_path, monkeypatch
):
    redirect_output(tmp_path, statements, monkeypatch)
    statements.tag_coverage(spark, odd_folder)
    assert_rows_equal(
        cells_of_wide(load_table(spark, str(tmp_path), "companies_all_tags")),
        odd_register.cells,
    )


def test_active_companies_are_saved_with_main_table_columns(
    spark, odd_folder, tmp_path, monkeypatch
):
    redirect_output(tmp_path, companies, monkeypatch)
    returned_rows = (
        companies.active_companies(spark, odd_folder).select("cvrNummer").collect()
    )
    saved_df = load_table(spark, str(tmp_path), "active_companies")
    assert set(
        build_main_table(read_table(spark, odd_folder, "company_hits")).columns
    ) <= set(saved_df.columns)
    assert returned_rows
    assert_rows_equal(saved_df.select("Vrvirksomhed_cvrNummer"), returned_rows)


def test_models_save_their_scores(spark, data_dir, tmp_path, monkeypatch):
    redirect_output(tmp_path, models, monkeypatch)
    for query in (
        models.industry_from_purpose,
        models.revenue_imputation,
        models.bankruptcy_prediction,
    ):
        existing_files = set(tmp_path.glob("[!.]*_score.json"))
        query(spark, str(data_dir / "sf0.001"))
        (score_file,) = set(tmp_path.glob("[!.]*_score.json")) - existing_files
        assert json.loads(score_file.read_text()).keys() == {"metric", "score"}
