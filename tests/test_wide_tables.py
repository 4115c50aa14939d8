"""Test on synthetic documents that every key gets a column unless max_columns is set, and that no layout loses data."""

import json

import pyarrow.parquet as pq
import pytest

from firmlake import cli
from firmlake.operators import counts, filings, json_profile, statements, wide
from firmlake.operators.json_profile import WHOLE_HIT, flatten_inferred
from firmlake.plans import filing_index
from firmlake.plans.company_panel import save_companies
from firmlake.plans.filing_refresh import merge_filings
from firmlake.plans.statements import (
    save_combined_years,
    save_unioned_years,
    save_year,
    save_years,
    union_years,
)
from firmlake.sources.reports import ReportArchive
from firmlake.storage import parquet
from firmlake.storage.parquet import is_whole, load_table, save_table
from tests.compare import assert_rows_equal
from tests.documents import make_filing, filing_hits, report, report_files
from tests.test_unusual_documents import updates

TAGS = [f"Tag{number}" for number in range(9)]
VALUES = {
    2020: {tag: tag[-1] for tag in TAGS},
    2021: {"Other": "1", wide.OVERFLOW_COLUMN: "2"},
}
CELLS = [
    (year, "1", *cell)
    for year, tag_values in VALUES.items()
    for cell in tag_values.items()
]


@pytest.fixture
def five_columns_at_most(spark):
    spark.conf.set(wide.WIDEST_SETTING, 5)
    yield
    spark.conf.unset(wide.WIDEST_SETTING)


def make_filings_and_files(spark, values_by_year=VALUES):
    files = report_files(
        spark,
        **{
            f"r{year}": report("1", f"{year}-12-31", **tag_values)
            for year, tag_values in values_by_year.items()
        },
    )
    return (
        filings.extract_report_columns(
            filing_hits(
                spark,
                *(make_filing(f"{year}-12-31", f"r{year}") for year in values_by_year),
            )
        ),
        files,
    )


def with_pdfs(source, *doc_types):
    pdfs = [
        {
            "dokumentType": doc_type,
            "dokumentMimeType": "application/pdf",
            "dokumentUrl": doc_type,
        }
        for doc_type in doc_types
    ]
    return source | {"dokumenter": source.get("dokumenter", []) + pdfs}


def test_layout_includes_all_keys_by_default(spark):
    maps_df = spark.range(60_000).selectExpr(
        "2020 + id % 2 AS Year", "map(concat('Tag', id), 'x') AS cells"
    )
    layout = wide.infer_layout(maps_df, "cells")
    assert (len(layout.keys), layout.has_rest) == (60_000, False)
    layouts_by_year = wide.infer_layouts_by_year(maps_df, "Year", "cells")
    assert wide.merge_layouts(
        maps_df, "cells", layouts_by_year.values()
    ) == wide.ColumnLayout(tuple(sorted(layout.keys)))


def test_every_tag_gets_a_column_and_unpivots_in_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(wide, "COLUMNS_AT_ONCE", 250)
    tag_values = {f"Tag{number:03}": str(number) for number in range(600)}
    filings_df, files = make_filings_and_files(spark, {2020: tag_values})
    wide_df = save_year(filings_df, ReportArchive(files), str(tmp_path), 2020)
    assert pq.read_table(tmp_path / "companies_all_tags_2020.parquet").column_names == [
        "identifier",
        *tag_values,
        "Year",
    ]
    assert_rows_equal(
        statements.cells_of_wide(wide_df),
        [(2020, "1", *cell) for cell in tag_values.items()],
    )


def test_parquet_read_batches_respect_cell_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(parquet, "BATCH_CELLS", 12)
    source_df = spark.range(0, 100, 1, 1).selectExpr(
        "id", "string(id) AS `a.b`", "-id AS c"
    )
    original_conf = spark.conf.getAll
    for df in save_table(source_df, str(tmp_path), "numbers"), load_table(
        spark, str(tmp_path), "numbers"
    ):
        assert (df.sparkSession, df.columns, df.collect()) == (
            spark,
            source_df.columns,
            source_df.collect(),
        )
        columnar_to_row = df._jdf.queryExecution().executedPlan().child()
        assert columnar_to_row.longMetric("numInputBatches").value() == 100 * 3 // 12
    assert spark.conf.getAll == original_conf
    assert not [
        view for view in spark.catalog.listTables("global_temp") if view.namespace
    ]


def test_downstream_plans_do_not_scan_very_wide_yearly_tables(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(wide, "COLUMNS_AT_ONCE", 5)
    monkeypatch.setattr(parquet, "BATCH_CELLS", 10_000)
    (filings_df, files), output_dir = make_filings_and_files(spark), str(tmp_path)
    tables_by_year = save_years(filings_df, ReportArchive(files), output_dir).written
    summary_df = statements.as_wide_table(tables_by_year[2020]).summary(
        ["Year"], ["Tag8", "Other"], "tags"
    )
    assert_rows_equal(summary_df, [(2020, "8", None, 9)])
    unioned_df = union_years(tables_by_year.values())
    assert not [
        path
        for path in summary_df.inputFiles() + unioned_df.inputFiles()
        if "tags_2020" in path
    ]
    assert [path for path in unioned_df.inputFiles() if "tags_2021" in path]
    assert_rows_equal(
        statements.cells_of_wide(save_unioned_years(spark, output_dir)), CELLS
    )


def test_very_wide_filing_tables_support_union_and_merge(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(wide, "COLUMNS_AT_ONCE", 1)
    monkeypatch.setattr(parquet, "BATCH_CELLS", 10_000)
    hits = filing_hits(spark, {}, with_pdfs(make_filing("2020-12-31", "u"), "A", "B"))
    output_dir = str(tmp_path)
    filing_index.backfill_filings(hits, output_dir)
    assert_rows_equal(
        filing_index.union_filing_years(spark, output_dir).select("_id", "B_pdf"),
        [("f1", "B")],
    )
    filing_index.save_filings(hits, output_dir)
    merged_df, _ = merge_filings(filing_hits(spark, with_pdfs({}, "C")), output_dir)
    assert_rows_equal(
        filings.as_wide(merged_df).summary(["_id"], ["C_pdf"], "links"),
        [("f0", "C", 1), ("f1", None, 3)],
    )


def test_counts_non_null_values_in_column_batches(spark, monkeypatch):
    monkeypatch.setattr(counts, "COUNTS_AT_ONCE", 2)
    df = spark.range(4).selectExpr(
        "id", "nullif(id, 0) AS `it's.æ`", "int(NULL) AS empty", "1 AS d", "2 AS e"
    )
    non_null_counts = {"id": 4, "it's.æ": 3, "d": 4, "e": 4}
    expected = [("main", column, 4, count) for column, count in non_null_counts.items()]
    assert_rows_equal(
        counts.count_filled_values({"main": df, "none": df.limit(0)}), expected
    )


def test_tags_beyond_max_columns_round_trip_through_overflow_column(spark, tmp_path):
    (filings_df, files), output_dir = make_filings_and_files(spark), str(tmp_path)
    tables_by_year = save_years(
        filings_df, ReportArchive(files), output_dir, max_columns=5
    ).written
    assert tables_by_year[2020].columns == [
        "identifier",
        *TAGS[:5],
        wide.OVERFLOW_COLUMN,
        "Year",
    ]
    wide_table = statements.as_wide_table(tables_by_year[2020])
    assert_rows_equal(
        tables_by_year[2020].selectExpr(
            *wide_table.cells(["Tag8", "it's\\"]), wide_table.cell_count("n")
        ),
        [("8", None, 9)],
    )
    assert_rows_equal(
        statements.cells_of_wide(union_years(tables_by_year.values(), max_columns=0)),
        CELLS,
    )

    unioned_df = save_unioned_years(spark, output_dir)
    assert [*map(wide.key_of, unioned_df.columns)] == [
        "identifier",
        "Other",
        *TAGS,
        wide.OVERFLOW_COLUMN,
        "Year",
    ]
    assert not statements.as_wide_table(unioned_df).layout.has_rest
    assert_rows_equal(statements.cells_of_wide(unioned_df), CELLS)
    save_combined_years(
        filings.deduplicate_report_links(filings.select_annual_reports(filings_df)),
        files,
        output_dir,
        max_columns=5,
    )
    assert_rows_equal(
        statements.cells_of_wide(load_table(spark, output_dir, "companies_all_tags")),
        CELLS,
    )


@pytest.mark.usefixtures("five_columns_at_most")
def test_year_over_column_limit_fails_in_isolation_and_saves_long_format(
    spark, tmp_path
):
    (filings_df, files), output_dir = make_filings_and_files(spark), str(tmp_path)
    result = save_years(filings_df, ReportArchive(files), output_dir)
    assert (list(result.written), list(result.failed), result.is_whole) == (
        [2021],
        [2020],
        False,
    )
    assert "max_columns" in str(result.failed[2020])
    assert "companies_all_tags_2020_long" in str(result.failed[2020])
    assert not is_whole(spark, output_dir, "companies_all_tags_2020")
    assert_rows_equal(
        load_table(spark, output_dir, "companies_all_tags_2020_long"),
        [cell for cell in CELLS if cell[0] == 2020],
    )
    assert list(
        save_years(filings_df, ReportArchive(files), output_dir, max_columns=5).written
    ) == [2020]


@pytest.mark.parametrize("max_columns", [None, 1])
def test_report_links_resolve_with_any_filing_layout(spark, tmp_path, max_columns):
    # An undeclared field collides with the report URL column, and a PDF is the most frequent link.
    hits = filing_hits(
        spark,
        with_pdfs(make_filing("2020-12-31", "r2020", AARSRAPPORT_xml="no"), "A"),
        with_pdfs({}, "A"),
    )
    filing_index.save_filings(
        hits, str(tmp_path), infer=max_columns is None, max_columns=max_columns
    )
    filings_df = load_table(spark, str(tmp_path), "financial_statements")
    assert (wide.OVERFLOW_COLUMN in filings_df.columns) == (max_columns is not None)
    assert_rows_equal(
        filings_df.selectExpr(
            "hit_no", filings.as_wide(filings_df).cell_count("links")
        ),
        [(0, 2), (1, 1)],
    )
    wide_df = save_year(
        filings_df, ReportArchive(make_filings_and_files(spark)[1]), str(tmp_path), 2020
    )
    assert_rows_equal(wide_df.select("identifier", "Tag8"), [("1", "8")])


def test_every_undeclared_filing_field_gets_a_unique_column(spark, tmp_path):
    undeclared_fields = {
        "CVRNummer": "case",
        "a": {"b": 1},
        "a_b": 2,
        "year": 3,
        "hit_no": 4,
        "mixed": {"inner": 5},
        "list": [6],
    }
    sources = (
        make_filing("2020-12-31", "u", cvrNummer=7, **undeclared_fields),
        make_filing("2020-06-30", "v", mixed="text"),
        {"elsewhere": 1},
    )
    filings_df = filing_index.save_filings(
        filing_hits(spark, *sources), str(tmp_path), year=2020, infer=True
    )
    first, second = filings_df.orderBy("hit_no").collect()
    assert (
        first.hit_no,
        first.cvrNummer,
        first.mixed,
        first.mixed_inner,
        second.mixed,
    ) == (0, 7, None, 5, "text")
    assert {"case", 1, 2, 3, 4, "[6]"} <= set(first)
    assert "elsewhere" not in filings_df.columns


def test_bulk_flattening_matches_per_field_projection(spark, monkeypatch):
    string_fields = {
        "forged": '\\",}"_leaf3":1,{',
        "empty": "",
        "odd": "æ😀\n\0\u2028\\",
        "long": '"\\' * 100_000,
    }
    non_string_fields = {
        "low": -(2**63),
        "small": 1e-300,
        "zero": -0.0,
        "huge": 10**400,
        "flag": False,
        "none": None,
    }
    nested_fields = {
        "a": {"b": {"c": 1}, "B": [{"_leaf1": "}"}]},
        "mixed": {"inner": 5},
    }
    hits = filing_hits(
        spark,
        string_fields | non_string_fields | nested_fields,
        {"mixed": "text", "a": {}},
        {},
    ).select("hit_no", "hit")

    def collect_flattened_tables():
        decoded_df, fields = filing_index.decode_filings(hits, infer=True)
        flat_dfs = flatten_inferred(hits), filings.with_url_columns(
            filings.with_link_map(decoded_df), wide.ColumnLayout(), fields
        )
        return [(df.dtypes, df.orderBy("hit_no").collect()) for df in flat_dfs]

    expected = collect_flattened_tables()
    monkeypatch.setattr(json_profile, "SELECTED_AT_ONCE", 0)
    assert collect_flattened_tables() == expected
    assert all(
        string_fields.items() <= rows[0].asDict().items() for _, rows in expected
    )
    (_, flat_rows), (_, filing_rows) = expected
    assert all(
        flat_row.asDict().items() <= filing_row.asDict().items()
        for flat_row, filing_row in zip(flat_rows, filing_rows, strict=True)
    )


def test_flattening_many_objects_avoids_per_object_expressions(spark):
    hits = filing_hits(
        spark, {f"object{number:03}": {"value": number} for number in range(600)}
    )
    flat_df = flatten_inferred(hits.select("hit"))
    assert "_layer" not in flat_df._jdf.queryExecution().optimizedPlan().toString()
    assert list(flat_df.first()) == ["f0", *range(600)]


def test_unions_yearly_filing_tables_with_different_layouts_and_types(spark, tmp_path):
    output_dir = str(tmp_path)
    hits_2020 = filing_hits(
        spark,
        with_pdfs(
            make_filing("2020-12-31", "u", extra=1), "A", "B", "C", "D", "E", "F", "G"
        ),
    )
    filing_index.save_filings(hits_2020, output_dir, 2020, infer=True, max_columns=6)
    filing_index.save_filings(
        filing_hits(spark, {}, make_filing("2021-12-31", "v", extra="text")),
        output_dir,
        2021,
        infer=True,
    )
    unioned_df = filing_index.union_filing_years(spark, output_dir)
    assert wide.OVERFLOW_COLUMN not in unioned_df.columns
    assert_rows_equal(
        unioned_df.select("extra", "AARSRAPPORT_xml", "G_pdf"),
        [("1", "u", "G"), ("text", "v", None)],
    )


@pytest.mark.usefixtures("five_columns_at_most")
def test_cli_rejects_too_many_link_columns_and_preserves_existing_table(
    spark, tmp_path
):
    output_dir = str(tmp_path)
    filing_index.save_filings(
        filing_hits(spark, make_filing("2020-12-31", "old")), output_dir
    )
    save_table(filing_hits(spark, with_pdfs({}, *"ABCDEF"), {}), output_dir, "hits")
    argv = ["filings", f"{output_dir}/hits.parquet", "--output", output_dir]
    assert cli.main(argv, spark) == 1
    assert_rows_equal(
        load_table(spark, output_dir, "financial_statements").select("AARSRAPPORT_xml"),
        [("old",)],
    )
    links_df = load_table(spark, output_dir, "financial_statements_long").select(
        "hit_no", "document_key", "document_url"
    )
    assert_rows_equal(
        links_df,
        [(1, None, None), *((0, f"{doc_type}_pdf", doc_type) for doc_type in "ABCDEF")],
    )
    assert cli.main([*argv, "--max-columns", "2"], spark) == 0


def test_fields_beyond_max_columns_are_preserved_in_raw_json(spark):
    hits = updates(spark, {f"field{number}": number for number in range(9)}, {})
    assert WHOLE_HIT not in flatten_inferred(hits).columns
    flat_df = flatten_inferred(hits, max_columns=5)
    assert "Vrvirksomhed_cvrNummer" in flat_df.columns
    assert "Vrvirksomhed_field8" not in flat_df.columns
    assert '"field8": 8' in flat_df.filter("update_no = 0").first()[WHOLE_HIT]


@pytest.mark.usefixtures("five_columns_at_most")
@pytest.mark.parametrize(("mode", "name"), [("panel", "main"), ("wide", "wide")])
def test_exceeding_column_limit_raises_and_saves_fields_in_long_format(
    spark, tmp_path, mode, name
):
    fields = {
        f"field{number}": [number] if number % 2 else str(number) for number in range(9)
    }
    with pytest.raises(wide.TooManyColumnsError, match=f"virksomhed_{name}_long"):
        save_companies(updates(spark, fields), str(tmp_path), mode=mode, infer=True)
    rows = load_table(spark, str(tmp_path), f"virksomhed_{name}_long").collect()
    assert {row.path[-1]: json.loads(row.value) for row in rows} == {
        "cvrNummer": 1,
        **fields,
    }
