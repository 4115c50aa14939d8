"""Test the schemas and contents of the flattened tables on small examples with hand-computed results."""

import json
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from firmlake import vocabulary
from firmlake.operators import filings, statements, wide, xbrl
from firmlake.operators.flatten import flatten_structs
from firmlake.operators.hits import decode_readable_hits
from firmlake.operators.json_profile import flatten_inferred
from firmlake.operators.panel import (
    PANEL_TABLES,
    build_main_table,
    build_panel_table,
    build_wide_table,
)
from firmlake.operators.translate import (
    translate_column_name,
    translate_to_english,
    translate_columns,
)
from firmlake.queries import filings as filing_queries
from firmlake.queries import panel as panel_queries
from firmlake.queries import steps
from firmlake.schemas import FILING_HIT
from tests.compare import assert_rows_equal, collect_rows
from tests.documents import (
    company_hits,
    make_filing,
    filing_hits,
    report,
    report_files,
    make_spell,
)


def test_main_and_wide_columns(spark):
    hits = company_hits(spark, {"cvrNummer": 1, "binavne": []})
    main_df = build_main_table(hits)
    wide_df = build_wide_table(hits)
    assert main_df.columns[:5] == [
        "_score",
        "_id",
        "_type",
        "_index",
        "Vrvirksomhed_cvrNummer",
    ]
    assert wide_df.columns[:4] == ["_index", "_type", "_id", "_score"]
    assert (len(main_df.columns), len(wide_df.columns)) == (4 + 111, 4 + 111 + 21)
    assert_rows_equal(
        wide_df.select("Vrvirksomhed_binavne", "Vrvirksomhed_navne"), [("[]", None)]
    )


def test_flatten_raises_on_column_name_collision(spark):
    with pytest.raises(ValueError, match="a_b"):
        flatten_structs(spark.sql("SELECT named_struct('b', 1) AS a, 2 AS A_b"))


def test_participant_rows(spark):
    role = {
        "type": "ROLE",
        "vaerditype": "string",
        "vaerdier": [make_spell("2005-01-01", vaerdi="chair"), {"vaerdi": "member"}],
    }
    names = [{"navn": "first"}, {"navn": "second"}]
    organisations = [
        make_spell(
            "2001-01-01",
            hovedtype="A",
            organisationsNavn=names,
            medlemsData=[{"attributter": [role]}],
        ),
        {"hovedtype": "B", "medlemsData": [{"attributter": []}]},
    ]
    relations = [
        {"deltager": {"enhedsNummer": 7}, "organisationer": organisations},
        {
            "organisationer": [
                make_spell(
                    "2018-01-01", hovedtype="C", organisationsNavn=[], medlemsData=[]
                )
            ]
        },
        {"deltager": {"enhedsNummer": 9}, "organisationer": []},
    ]
    participants_df = build_panel_table(
        company_hits(spark, {"deltagerRelation": relations}),
        "deltagerRelation",
        extended=True,
    )
    columns = [
        "deltagerEnhedsNummer",
        "organisationHovedtype",
        "organisationNavn",
        "attributVaerdi",
        "gyldigFra",
    ]
    assert_rows_equal(
        participants_df.select(*columns, "vaerditype", "vaerdiGyldigFra"),
        [
            (7, "A", "first", "chair", None, "string", "2005-01-01"),
            (None, "C", None, None, "2018-01-01", None, None),
        ],
    )


def test_extended_tables_only_add_columns(spark):
    hits = company_hits(spark)
    for name in PANEL_TABLES:
        standard_columns = build_panel_table(hits, name).columns
        assert (
            build_panel_table(hits, name, extended=True).columns[
                : len(standard_columns)
            ]
            == standard_columns
        )
    assert (
        build_panel_table(hits, "telefonNummer", extended=True).columns[-1]
        == "hemmelig"
    )
    with pytest.raises(ValueError, match="Unknown panel table"):
        build_panel_table(hits, "navn")


@pytest.mark.parametrize(
    ("path", "english"),
    {
        "sammensatStatus": "company_status",
        "antalPenheder": "number_of_p_units",
        "nyesteNavn": "latest_name_json",
        "nyesteNavn_navn": "latest_name",
        "nyesteVirksomhedsform_virksomhedsformkode": "latest_legal_form_code",
        "nyesteVirksomhedsform_kortBeskrivelse": "latest_legal_form_short",
        "nyesteBeliggenhedsadresse_adresseId": "latest_address_id",
        "nyesteBeliggenhedsadresse_kommune": "latest_address_municipality_json",
        "nyesteBeliggenhedsadresse_kommune_kommuneKode": "latest_address_municipality_code",
        "nyesteBeliggenhedsadresse_kommune_periode_gyldigTil": "latest_address_municipality_valid_to",
        "nyesteHovedbranche_branchekode": "latest_main_industry_code",
        "nyesteBibranche2_branchetekst": "latest_secondary_industry2_text",
        "nyesteStatus_statuskode": "latest_status_code",
        "nyesteStatus_kreditoplysningkode": "latest_status_credit_info_code",
        "nyesteAarsbeskaeftigelse_aar": "latest_annual_employment_year",
        "nyesteKvartalsbeskaeftigelse_antalAnsatte": "latest_quarterly_employee_count",
        "nyesteErstMaanedsbeskaeftigelse_intervalKodeAntalAarsvaerk": "latest_first_monthly_interval_code_fte",
        "nyesteMaanedsbeskaeftigelse_sidstOpdateret": "latest_monthly_employment_last_updated",
    }.items(),
)
def test_translates_metadata_column_names(path, english):
    assert translate_column_name(f"Vrvirksomhed_virksomhedMetadata_{path}") == english


def test_every_main_column_has_unique_english_name(spark, odd_folder):
    danish_df = panel_queries.company_main(spark, odd_folder)
    english_df = panel_queries.translate_columns(spark, odd_folder)
    assert not set(danish_df.columns) & set(english_df.columns)
    assert (
        english_df.filter(
            "company_status = 'active' AND latest_main_industry_code = 'unspecified'"
        ).count()
        > 0
    )
    assert translate_column_name("Vrvirksomhed_nyt_felt") == "Vrvirksomhed_nyt_felt"
    with pytest.raises(ValueError, match="cvr_number"):
        translate_columns(danish_df.withColumn("cvrNummer", F.lit(1)))


def test_only_categorical_columns_are_recoded(spark, odd_folder):
    cases = [
        (
            panel_queries.panel_status,
            panel_queries.translate_status,
            vocabulary.STATUSES,
        ),
        (
            panel_queries.panel_attributes,
            panel_queries.translate_attribute_type,
            vocabulary.ATTRIBUTE_TYPES,
        ),
    ]
    for danish_query, english_query, translations in cases:
        expected = [
            (*row[:2], translations.get(row[2], row[2]), *row[3:])
            for row in collect_rows(danish_query(spark, odd_folder))
        ]
        assert_rows_equal(english_query(spark, odd_folder), expected)
    names_df = build_panel_table(
        company_hits(spark, {"navne": [{"navn": "NORMAL"}]}), "navne"
    )
    assert_rows_equal(translate_to_english(names_df).select("name"), [("NORMAL",)])


def test_url_columns(spark):
    documents = [
        {
            "dokumentType": "AARSRAPPORT",
            "dokumentMimeType": "application/xml",
            "dokumentUrl": "old.xml",
        },
        {
            "dokumentType": "AARSRAPPORT",
            "dokumentMimeType": "application/xml",
            "dokumentUrl": None,
        },
        {"dokumentType": "AARSRAPPORT", "dokumentMimeType": "application/pdf"},
        {"dokumentMimeType": "image/tiff", "dokumentUrl": "a.tiff"},
        {
            "dokumentType": None,
            "dokumentMimeType": "application/xhtml+xml",
            "dokumentUrl": "skipped.html",
        },
        {
            "dokumentType": "AARSRAPPORT",
            "dokumentMimeType": "text/plain",
            "dokumentUrl": "skipped.txt",
        },
    ]
    hits = decode_readable_hits(
        filing_hits(spark, {"dokumenter": documents}, {}), FILING_HIT
    )
    filings_df = filings.with_url_columns(filings.with_link_map(hits))
    assert filings_df.columns[-4:] == [
        filings.PERIOD_END,
        "AARSRAPPORT_pdf",
        "AARSRAPPORT_xml",
        "UNKNOWN_tiff",
    ]
    assert_rows_equal(
        filings_df.select(filings_df.columns[-3:]),
        [("", None, "a.tiff"), (None, None, None)],
    )


def test_every_filing_table_variant_has_all_links(spark, odd_folder):
    links = collect_rows(
        filing_queries.filing_document_links(spark, odd_folder)
        .select("hit_no", "document_key", "url")
        .dropna()
    )
    queries = (
        steps.filings_flat,
        steps.filing_document_columns,
        steps.write_table_parquet,
        steps.scan_filings_parquet,
    )
    for query in queries:
        df = query(spark, odd_folder)
        hit_numbers = {hit_no for (hit_no,) in collect_rows(df.select("hit_no"))}
        links_df = (
            filings.as_wide(df)
            .gathered("urls")
            .select("hit_no", F.explode("urls"))
            .distinct()
        )
        assert len(hit_numbers) > 300
        assert_rows_equal(links_df, [link for link in links if link[0] in hit_numbers])


def test_selects_reports_from_external_filing_tables(spark):
    df = spark.sql(
        "SELECT '2020-12-31' AS regnskabsperiode_slutDato, 'a.xml' AS AARSRAPPORT_xml"
    )
    assert_rows_equal(
        filings.deduplicate_report_links(filings.select_annual_reports(df)),
        [(2020, "a.xml", "a.xml")],
    )
    assert filings.select_annual_reports(df.drop("AARSRAPPORT_xml")).isEmpty()


@given(
    st.sets(
        st.sampled_from(
            ["a", "A", "Year", "year", "a" + wide.suffix("a"), "A" + wide.suffix("a")]
        )
        | st.text()
    )
)
def test_column_names_are_unique_and_round_trip_to_keys(keys):
    names = wide.column_names(keys, taken=["Year"], standard=["A"])
    assert len({"year", *(name.lower() for name in names.values())}) == len(keys) + 1
    assert all(wide.key_of(name) == key for key, name in names.items())


def test_wide_statement(spark):
    colliding_tags = {"assets": "2", "ASSETS": "3", "Year": "4", "a.b": ' "5"\\\n'}
    files = report_files(
        spark,
        first=report(
            "1", "2020-06-30", Assets="1", Blank="", Cash="", **colliding_tags
        ),
        second=report("1", "2020-12-31", Assets="too late", Cash="6"),
        comparatives=report("1", "2020-12-31", Equity="last year's"),
    )
    hits = filing_hits(
        spark,
        make_filing("2020-06-30", "first"),
        make_filing("2020-12-31", "second"),
        make_filing("2021-12-31", "comparatives"),
    )
    cells_df = statements.build_statement_cells(
        filings.deduplicate_report_links(filings.extract_annual_reports(hits)),
        xbrl.read_reports(files),
    )
    wide_df = statements.pivot_tags(statements.build_statement_maps(cells_df))
    renamed = {tag: tag + wide.suffix(tag) for tag in ("ASSETS", "Year", "assets")}
    tags = ["ASSETS", "Assets", "Cash", "Year", "a.b", "assets"]
    assert wide_df.columns == [
        "identifier",
        *(renamed.get(tag, tag) for tag in tags),
        "Year",
    ]
    assert_rows_equal(wide_df, [("1", "3", "1", "6", "4", ' "5"\\\n', "2", 2020)])


def test_encodings_and_entities(spark):
    def make_report_xml(encoding, name="Ø"):
        return f'<?xml version="1.0" encoding="{encoding}"?>' + report(
            "1", "2020-12-31", EntityName=name
        )

    # The mislabelled and XML external entity (XXE) files are synthetic test data.
    files = report_files(
        spark,
        bom=make_report_xml("UTF-8").encode("utf-8-sig"),
        windows=make_report_xml("windows-1252").encode("cp1252"),
        japanese=make_report_xml("Shift_JIS", "社").encode("shift_jis"),
        mislabelled=make_report_xml("UTF-8").encode("latin-1"),
        unknown=make_report_xml("no-such-encoding"),
        outside='<!DOCTYPE x [<!ENTITY e SYSTEM "file:///etc/hosts">]>'
        + report("1", "2020-12-31", EntityName="&e;"),
    )
    assert_rows_equal(
        xbrl.extract_long_facts(files).select("url", "value"),
        [("bom", "Ø"), ("windows", "Ø"), ("japanese", "社")],
    )
    rejected_df = (
        xbrl.get_rejected_reports(files)
        .join(files, ["url", "content"])
        .select("url", "reason")
    )
    assert_rows_equal(
        rejected_df,
        [(url, "malformed") for url in ("mislabelled", "unknown", "outside")],
    )


def test_inferred_columns(spark):
    documents = [
        {
            "_id": "1",
            "sort": [0],
            "_source": {
                "n": 1,
                "x": 1,
                "k": {"c": 5},
                "a": {"b": 1},
                "a_b": 2,
                "l": [1, None],
            },
        },
        {"_id": "2", "_source": {"n": 2.5, "x": "1", "k": "junk", "N": True}},
    ]
    flat_df = flatten_inferred(
        spark.createDataFrame(
            [(json.dumps(document),) for document in documents], "hit string"
        )
    )
    expected_dtypes = [
        "string",
        "boolean",
        "bigint",
        "bigint",
        "string",
        "bigint",
        "string",
        "double",
        "string",
    ]
    assert [dtype for _, dtype in flat_df.dtypes] == expected_dtypes
    base_names = [re.sub(r"_\w{6}$", "", name) for name in flat_df.columns]
    assert base_names == ["_id", "N", "a_b", "a_b", "k", "k_c", "l", "n", "x"]
    assert_rows_equal(
        flat_df,
        [
            ("1", None, 1, 2, None, 5, "[1,null]", 1.0, "1"),
            ("2", True, None, None, "junk", None, None, 2.5, "1"),
        ],
    )
