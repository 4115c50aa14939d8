"""Check that inferred fields keep their column, type and values when tables are combined. Documents are synthetic."""

import json
import random

import pytest

from firmlake.operators import filings, inferred, wide
from firmlake.operators.json_profile import flatten_inferred
from firmlake.operators.panel import MAIN_TABLE, MAIN_CVR_COLUMN
from firmlake.plans.company_panel import save_companies
from firmlake.plans.filing_index import save_filings, union_filing_years
from firmlake.plans.filing_refresh import merge_filings
from firmlake.plans.yearly_panels import read_yearly_panels
from firmlake.storage import scratch
from firmlake.storage.parquet import load_table
from tests.compare import assert_rows_equal
from tests.documents import make_filing, filing_hits, table
from tests.test_unusual_documents import updates
from tests.test_wide_tables import with_pdfs


def get_inferred_fields_by_path(flat_df):
    """Map each inferred field's JSON path to its data type and its non-null values by filing ID."""
    rows = flat_df.collect()
    return {
        tuple(json.loads(field.metadata["json_path"])): (
            field.dataType.simpleString(),
            {
                row["_id"]: row[field.name]
                for row in rows
                if row[field.name] is not None
            },
        )
        for field in inferred.columns_of(flat_df)
    }


def run_refresh(spark, output_dir, existing, incoming):
    """Save `existing` as f1 and upsert `incoming` as f0. Return the pre-merge dtypes and the merged table."""
    original_dtypes = save_filings(
        filing_hits(spark, {}, existing), str(output_dir), infer=True
    ).dtypes
    merge_filings(filing_hits(spark, incoming), str(output_dir), infer=True)
    return dict(original_dtypes), load_table(
        spark, str(output_dir), "financial_statements"
    )


def test_refresh_keeps_fields_with_colliding_names_separate(spark, tmp_path):
    existing = {"a": {"b": "nested"}, "a_b": "flat", "Note": "upper"}
    incoming = {"a_b": "flat too", "note": "lower"}
    original_dtypes, merged_df = run_refresh(spark, tmp_path, existing, incoming)
    assert original_dtypes.items() <= dict(merged_df.dtypes).items()
    assert_rows_equal(
        merged_df.select("_id", "a_b", "Note"),
        [("f0", None, None), ("f1", "nested", "upper")],
    )
    assert get_inferred_fields_by_path(merged_df) == {
        ("_source", "a", "b"): ("string", {"f1": "nested"}),
        ("_source", "a_b"): ("string", {"f0": "flat too", "f1": "flat"}),
        ("_source", "Note"): ("string", {"f1": "upper"}),
        ("_source", "note"): ("string", {"f0": "lower"}),
    }


def test_refresh_widens_types_minimally_without_precision_loss(spark, tmp_path):
    existing = {
        "flag": True,
        "unset": None,
        "small": 3,
        "long": 2**60 + 1,
        "whole": 2**60 + 1,
    }
    incoming = {"flag": None, "unset": 4, "small": 1.5, "long": 1.5, "whole": 2}
    assert {
        path[1]: field_info
        for path, field_info in get_inferred_fields_by_path(
            run_refresh(spark, tmp_path, existing, incoming)[1]
        ).items()
    } == {
        "flag": ("boolean", {"f1": True}),
        "unset": ("bigint", {"f0": 4}),
        "small": ("double", {"f0": 1.5, "f1": 3.0}),
        "long": ("string", {"f0": "1.5", "f1": str(2**60 + 1)}),
        "whole": ("bigint", {"f0": 2, "f1": 2**60 + 1}),
    }


@pytest.mark.usefixtures("salted_joins")
def test_inferred_fields_do_not_overwrite_link_or_internal_columns(spark, tmp_path):
    names = (
        "AARSRAPPORT_xml",
        "A_pdf",
        "B_pdf",
        "_earlier",
        "_latest",
        "_salt",
        "_hot",
        "report",
        inferred.FIELD_MAP_COLUMN,
    )
    colliding_fields = {name: name for name in names}
    _, merged_df = run_refresh(
        spark,
        tmp_path,
        with_pdfs(make_filing("2020-12-31", "u", _salt="old"), "A"),
        colliding_fields,
    )
    links_df = merged_df.selectExpr(
        "_id",
        "AARSRAPPORT_xml",
        "A_pdf",
        "B_pdf",
        filings.as_wide(merged_df).cell_count("links"),
    )
    assert_rows_equal(
        links_df, [("f0", None, None, "B_pdf", 0), ("f1", "u", "A", None, 2)]
    )
    assert {
        path[1]: values["f0"]
        for path, (_, values) in get_inferred_fields_by_path(merged_df).items()
    } == colliding_fields


@pytest.mark.parametrize("columns_at_once", [wide.COLUMNS_AT_ONCE, 1])
def test_union_of_years_matches_table_inferred_from_all_hits(
    spark, tmp_path, monkeypatch, columns_at_once
):
    monkeypatch.setattr(wide, "COLUMNS_AT_ONCE", columns_at_once)
    rng = random.Random(columns_at_once)
    output_dir = str(tmp_path)
    years = (2019, 2020, 2021)
    names = [
        "b",
        "B",
        "a_b",
        "A_b",
        "a.b",
        "",
        "`",
        '"\\',
        "æ😀",
        "year",
        "copies",
        "x_pdf",
    ]
    values = [None, None, 7, 2**60 + 1, True, "text", [1, "x"]]

    def sample_fields():
        return {name: rng.choice(values) for name in rng.sample(names, 3)}

    hits_df = filing_hits(
        spark,
        *(
            make_filing(f"{year}-12-31", "u", a=sample_fields()) | sample_fields()
            for year in years * 2
        ),
    )
    for year in years:
        save_filings(hits_df, output_dir, year, infer=True)
    union_df = union_filing_years(spark, output_dir)
    assert get_inferred_fields_by_path(union_df) == get_inferred_fields_by_path(
        save_filings(hits_df, output_dir, infer=True)
    )
    assert_rows_equal(union_df.select("copies", "AARSRAPPORT_xml"), [(1, "u")] * 6)


def test_intermediate_tables_stay_narrow_with_many_inferred_fields(
    spark, tmp_path, monkeypatch
):
    column_counts = []
    write_parquet = scratch.write_parquet
    output_dir = str(tmp_path)

    def spy_write_parquet(df, *args):
        column_counts.append(len(df.columns))
        return write_parquet(df, *args)

    monkeypatch.setattr(scratch, "write_parquet", spy_write_parquet)
    fields = {f"field{i:03}_pdf": i for i in range(300)}
    duplicate_hits = [
        {"_id": "again", "_source": source} for source in ({"field000_pdf": -1}, fields)
    ]
    raw_df = table(
        spark,
        "filing_hits",
        [{"hit_no": i, "hit": json.dumps(hit)} for i, hit in enumerate(duplicate_hits)],
    )
    save_filings(raw_df, output_dir, infer=True, once=True)
    merged_df, _ = merge_filings(filing_hits(spark, fields), output_dir, infer=True)
    assert_rows_equal(merged_df.select(*fields), [fields.values()] * 2)
    assert max(column_counts) < 30


def test_refresh_over_column_limit_keeps_table_and_saves_long_format(spark, tmp_path):
    output_dir = str(tmp_path)
    save_filings(
        filing_hits(spark, {}, dict.fromkeys("abc", 1)), output_dir, infer=True
    )
    spark.conf.set(wide.WIDEST_SETTING, 5)
    try:
        with pytest.raises(wide.TooManyColumnsError, match="financial_statements_long"):
            merge_filings(
                filing_hits(spark, dict.fromkeys("def", 2)), output_dir, infer=True
            )
    finally:
        spark.conf.unset(wide.WIDEST_SETTING)
    assert [
        path[1]
        for path in get_inferred_fields_by_path(
            load_table(spark, output_dir, "financial_statements")
        )
    ] == [*"abc"]
    field_values_df = load_table(
        spark, output_dir, "financial_statements_long"
    ).selectExpr(f"explode({inferred.FIELD_MAP_COLUMN})")
    assert_rows_equal(
        field_values_df,
        [
            (inferred.path_to_map_key(("_source", name)), value)
            for name, value in zip("abcdef", "111222")
        ],
    )


def test_yearly_main_tables_align_by_field_path_and_preserve_declared_names(
    spark, tmp_path
):
    for year, fields in {
        2020: {"a": {"b": "nested"}, "CVRNummer": 9},
        2021: {"a_b": "flat"},
    }.items():
        hits_df = updates(
            spark, fields | {"sidstOpdateret": f"{year}-06-01T00:00:00.000+02:00"}
        )
        save_companies(hits_df, str(tmp_path), year, infer=True)
    main_df = read_yearly_panels(spark, str(tmp_path))[MAIN_TABLE]
    nested_column, flat_column = (
        name for name in main_df.columns if name.startswith("Vrvirksomhed_a_b")
    )
    expected = [(2020, 1, "nested", None), (2021, 1, None, "flat")]
    assert_rows_equal(
        main_df.select("update_year", MAIN_CVR_COLUMN, nested_column, flat_column),
        expected,
    )


def test_json_like_strings_are_preserved_when_mixed_with_objects(spark, tmp_path):
    values = [
        {"b": {"c": 1}},
        {"b": "{inner}"},
        '{"b":{"c":1}}',
        {},
        "",
        [{"b": 2}],
        None,
    ]
    hits_df = filing_hits(spark, *({"a": value} for value in values))
    expected = [
        (0, None, None, 1),
        (1, None, "{inner}", None),
        (2, values[2], None, None),
        (3, None, None, None),
    ]
    expected += [
        (4, "", None, None),
        (5, '[{"b":2}]', None, None),
        (6, None, None, None),
    ]
    for flat_df in flatten_inferred(hits_df), save_filings(
        hits_df, str(tmp_path), infer=True
    ):
        assert_rows_equal(flat_df.select("hit_no", "a", "a_b", "a_b_c"), expected)


def test_empty_year_uses_declared_wide_schema(spark, tmp_path):
    saved_tables = save_companies(
        updates(spark, {}), str(tmp_path), 2020, mode="wide", infer=True
    )
    assert_rows_equal(saved_tables["wide"].select(MAIN_CVR_COLUMN), [])
