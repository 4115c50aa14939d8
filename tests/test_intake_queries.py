"""Check downloads, raw JSON and panel counts against the brute-force reference implementation."""

import json
from collections import Counter

from firmlake.queries import histories, intake, panel, steps, streams
from tests import brute_force as brute
from tests.brute_force import (
    get_company_number,
    get_company_document,
    get,
    items,
    count_panel_rows_and_keys,
    count_panel_rows,
    version,
)
from tests.compare import assert_rows_equal, collect_rows


def hits_read(register, endpoint):
    return [
        ((scroll_no, page_no, position), hit, scroll.outcome == "complete")
        for scroll_no, scroll in register.reads(endpoint).items()
        for page_no, page in enumerate(scroll.pages)
        for position, hit in enumerate(page)
    ]


def key_by_company_number(hits):
    return [(get_company_number(hit), hit) for hit in hits]


def flatten_object(value, prefix=""):
    """Flatten a nested object into its non-null leaf values, keyed by underscore-joined path."""
    flattened = {}
    for key, child in (value or {}).items():
        flattened |= (
            flatten_object(child, f"{prefix}{key}_")
            if isinstance(child, dict)
            else {prefix + key: child}
        )
    return {name: leaf for name, leaf in flattened.items() if leaf is not None}


def flatten_hit(hit):
    return flatten_object(
        {key: hit.get(key) for key in ("_index", "_type", "_id", "_score")}
    ) | flatten_object(hit.get("_source"))


def as_multiset(records):
    return Counter(json.dumps(record, sort_keys=True) for record in records)


def test_download_audit(spark, folder, register):
    expected = []
    for endpoint in ("company", "filing"):
        for scroll_no, (outcome, pages, total) in register.reads(endpoint).items():
            ids = [get(hit, "_id") for page in pages for hit in page]
            expected.append(
                (
                    endpoint,
                    scroll_no,
                    outcome,
                    len(pages),
                    len(ids),
                    len(set(ids) - {None}),
                    total,
                )
            )
    assert_rows_equal(intake.download_audit(spark, folder), expected)


def test_company_download(spark, folder, register):
    expected = [
        (
            *position,
            hit["_id"],
            get_company_number(hit),
            get_company_document(hit).get("sidstOpdateret"),
            is_complete,
        )
        for position, hit, is_complete in hits_read(register, "company")
    ]
    assert_rows_equal(intake.company_download_job(spark, folder), expected)
    scanned_df = steps.scan_company_index(spark, folder)
    assert_rows_equal(
        scanned_df.select(
            "scroll_no", "page_no", "hit_pos", "_id", "Vrvirksomhed_cvrNummer"
        ),
        [row[:5] for row in expected if row[-1]],
    )


def test_filing_download(spark, folder, register):
    expected = [
        (
            *position,
            hit.get("_id"),
            get(hit, "_source.cvrNummer", int),
            get(hit, "_source.regnskab.regnskabsperiode.slutDato"),
            len(items(hit, "_source.dokumenter")),
            is_complete,
        )
        for position, hit, is_complete in hits_read(register, "filing")
    ]
    assert_rows_equal(intake.filing_download_job(spark, folder), expected)
    scanned_df = steps.scan_filing_index(spark, folder).select(
        "scroll_no", "page_no", "hit_pos", "_id", "cvrNummer"
    )
    assert_rows_equal(scanned_df, [row[:5] for row in expected if row[-1]])


def test_company_export(spark, folder, register, monkeypatch):
    hits = register.downloaded("company")
    year = max(version(hit).year for hit in hits)
    monkeypatch.setattr(intake, "COMPANY_EXPORT_YEAR", year)
    year_hits = [hit for hit in hits if version(hit).year == year]
    fields = [field for hit in year_hits for field in flatten_hit(hit).items()]
    array_columns = {name for name, value in fields if isinstance(value, list)}

    rows = intake.company_export_job(spark, folder).collect()
    non_null_counts = {
        row.column_name: row.filled_count for row in rows if row.table_name == "main"
    }
    assert non_null_counts == Counter(
        name for name, _ in fields if name not in array_columns
    )
    expected_row_counts = {
        name: count
        for name, count, _ in count_panel_rows_and_keys(
            key_by_company_number(year_hits)
        )
        if count
    }
    assert {row.table_name: row.row_count for row in rows} == expected_row_counts


def test_filing_export(spark, folder, register):
    def get_period_years(hit):
        return [
            brute.year(get(hit, f"_source.regnskab.regnskabsperiode.{field}"))
            for field in ("startDato", "slutDato")
        ]

    expected = [
        (*position, hit.get("_id"), get(hit, "_source.cvrNummer", int))
        for position, hit, is_complete in hits_read(register, "filing")
        if is_complete and 2020 in get_period_years(hit)
    ]
    exported_df = intake.filing_export_job(spark, folder)
    assert_rows_equal(
        exported_df.select("scroll_no", "page_no", "hit_pos", "_id", "cvrNummer"),
        expected,
    )


def test_register_refresh(spark, folder, register):
    filings = register.downloaded("filing")
    filers = {get(hit, "_source.cvrNummer", int) for hit in filings} - {None}
    counts_by_year = Counter(
        year for year, _ in {cell[:2] for cell in register.candidates(filings)}
    )
    expected = [
        *count_panel_rows_and_keys(
            key_by_company_number(register.downloaded("company"))
        ),
        ("financial_statements", len(filings), len(filers)),
        *(
            (f"companies_all_tags_{year}", count, count)
            for year, count in counts_by_year.items()
        ),
    ]
    assert_rows_equal(intake.register_refresh_job(spark, folder), expected)


def test_schema_drift(spark, folder, register):
    sources = {"company_updates": register.updates, "filing_hits": register.filings}
    expected = [
        (name, *row)
        for name, hits in sources.items()
        for row in brute.count_value_types(hits.values())
    ]
    assert_rows_equal(intake.hit_schema_drift(spark, folder), expected)


def test_panel_counts(spark, folder, register):
    assert_rows_equal(
        panel.company_panel_job(spark, folder),
        count_panel_rows_and_keys(key_by_company_number(register.hits)),
    )


def test_panel_counts_from_raw_json(spark, odd_folder, odd_register):
    assert_rows_equal(
        steps.write_panel_parquet(spark, odd_folder),
        count_panel_rows_and_keys(key_by_company_number(odd_register.updates.values())),
    )


def test_yearly_panel_counts(spark, folder, register):
    years = {version(hit).year for hit in register.hits} - {1}
    expected = [
        (year, *row)
        for year in years
        for row in count_panel_rows_and_keys(
            key_by_company_number(
                hit for hit in register.hits if version(hit).year == year
            )
        )
    ]
    assert_rows_equal(panel.company_panel_by_year(spark, folder), expected)
    assert panel.companies_updated_in_year(spark, folder).count() == sum(
        version(hit).year == 2024 for hit in register.hits
    )


def test_streaming_panel_counts(spark, folder, register):
    assert_rows_equal(
        streams.stream_panel_append(spark, folder),
        count_panel_rows_and_keys(register.updates.items()),
    )


def test_incremental_refresh(spark, folder, register):
    stored_hits = register.current_hits
    latest_updates = dict(
        key_by_company_number(sorted(register.updates.values(), key=version))
    )
    latest_updates.pop(None, None)
    upserts = {
        key: hit
        for key, hit in latest_updates.items()
        if key not in stored_hits or version(hit) >= version(stored_hits[key])
    }

    def count_rows_by_table(hits):
        return sum((Counter(count_panel_rows(hit)) for hit in hits), Counter())

    before = count_rows_by_table(stored_hits.values())
    inserted = count_rows_by_table(upserts.values())
    deleted = count_rows_by_table(
        stored_hits[key] for key in upserts if key in stored_hits
    )
    expected = [
        (
            name,
            before[name],
            deleted[name],
            inserted[name],
            before[name] - deleted[name] + inserted[name],
        )
        for name in count_panel_rows({})
    ]
    assert_rows_equal(intake.panel_incremental_refresh(spark, folder), expected)


def test_main_and_wide_tables_contain_all_leaf_fields(spark, folder, register):
    flattened_hits = [flatten_hit(hit) for hit in register.hits]
    scalar_fields = [
        {name: value for name, value in hit.items() if not isinstance(value, list)}
        for hit in flattened_hits
    ]
    assert as_multiset(
        flatten_object(row.asDict())
        for row in panel.company_main(spark, folder).collect()
    ) == as_multiset(scalar_fields)

    array_columns = {
        name
        for hit in flattened_hits
        for name, value in hit.items()
        if isinstance(value, list)
    }
    for query in (panel.company_wide, panel.company_wide_job):
        rows = [flatten_object(row.asDict()) for row in query(spark, folder).collect()]
        parsed_rows = [
            {
                name: json.loads(value) if name in array_columns else value
                for name, value in row.items()
            }
            for row in rows
        ]
        assert as_multiset(parsed_rows) == as_multiset(flattened_hits)


def test_wide_table_with_inferred_schema_is_lossless(spark, folder, register):
    rows = {
        row.update_no: flatten_object(row.asDict())
        for row in panel.company_wide_inferred(spark, folder).collect()
    }
    assert rows.keys() == register.updates.keys()
    for update_no, hit in register.updates.items():
        expected = flatten_hit(hit) | {"update_no": update_no}
        assert rows[update_no].keys() == expected.keys()
        for name, value in rows[update_no].items():
            assert value == expected[name] or json.loads(value) == expected[name]


def test_decoded_and_flattened_hits(spark, folder, register):
    decoded_df = steps.scan_hits_json(spark, folder).select(
        "update_no", "Vrvirksomhed_cvrNummer"
    )
    assert_rows_equal(
        decoded_df,
        [
            (update_no, get_company_number(hit))
            for update_no, hit in register.updates.items()
        ],
    )
    unwrapped_df = steps.unwrap_hits(spark, folder).select(
        "hit_no", "_id", "sagsNummer"
    )
    assert_rows_equal(
        unwrapped_df,
        [
            (hit_no, hit.get("_id"), get(hit, "_source.sagsNummer"))
            for hit_no, hit in register.filings.items()
        ],
    )

    expected_metadata = [
        flatten_object(get(get_company_document(hit), "virksomhedMetadata"))
        | {"hit_no": hit["hit_no"]}
        for hit in register.hits
    ]
    assert as_multiset(
        flatten_object(row.asDict())
        for row in steps.flatten_structs(spark, folder).collect()
    ) == as_multiset(expected_metadata)
    names = {
        hit_no: text and json.loads(text)
        for hit_no, text in steps.array_to_json(spark, folder).collect()
    }
    assert names == {
        hit["hit_no"]: get_company_document(hit).get("navne") for hit in register.hits
    }


def test_raw_json_round_trip(spark, folder, register):
    rows = steps.write_raw_json(spark, folder).collect()
    assert as_multiset(json.loads(row.hit) for row in rows) == as_multiset(
        register.filings.values()
    )


def test_individual_history_tables_match_unioned_tables(spark, odd_folder):
    queries_by_union = {
        panel.panel_names: {"binavne": histories.panel_secondary_names},
        panel.panel_contacts: {
            "telefonNummer": histories.panel_phones,
            "telefaxNummer": histories.panel_faxes,
            "elektroniskPost": histories.panel_emails,
            "hjemmeside": histories.panel_websites,
        },
        panel.panel_addresses: {
            "beliggenhedsadresse": histories.panel_business_addresses,
            "postadresse": histories.panel_postal_addresses,
        },
        panel.panel_industries: {
            "hovedbranche": histories.panel_main_industry,
            "bibranche1": histories.panel_secondary_industry1,
            "bibranche2": histories.panel_secondary_industry2,
            "bibranche3": histories.panel_secondary_industry3,
        },
        panel.panel_employment: {
            "aarsbeskaeftigelse": histories.panel_annual_employment,
            "kvartalsbeskaeftigelse": histories.panel_quarterly_employment,
            "maanedsbeskaeftigelse": histories.panel_monthly_employment,
        },
    }
    for union_query, history_queries in queries_by_union.items():
        rows = collect_rows(union_query(spark, odd_folder))
        for history, history_query in history_queries.items():
            assert_rows_equal(
                history_query(spark, odd_folder),
                [row[1:] for row in rows if row[0] == history],
            )
