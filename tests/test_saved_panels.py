"""Tests for yearly panel merges, English publishing and the version archive. Inline company data is synthetic."""

import json
from collections import defaultdict
from datetime import UTC, datetime
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from firmlake import cli
from firmlake.operators.companies import ensure_decoded
from firmlake.operators.panel import (
    HISTORY_LISTS,
    PANEL_TABLES,
    get_cvr_column,
    build_panel_table,
)
from firmlake.plans.company_panel import backfill_panels, save_companies
from firmlake.plans.english_panel import publish_in_english
from firmlake.plans.version_archive import VersionArchive
from firmlake.plans.yearly_panels import merge_yearly_panels, read_yearly_panels
from firmlake.queries import panel
from firmlake.sources.landing import read_table
from firmlake.storage.parquet import load_table, save_table
from firmlake.storage.scratch import stage
from firmlake.vocabulary import CODED_COLUMNS
from tests.brute_force import get_company_number, version
from tests.compare import assert_rows_equal, collect_rows
from tests.documents import company_hits, make_spell, table


def make_company(cvr_number, year, *names, **fields):
    base_fields = {
        "cvrNummer": cvr_number,
        "sidstOpdateret": year and f"{year}-06-01T00:00:00Z",
    }
    return base_fields | {
        "navne": [make_spell("2000-01-01", navn=name) for name in names],
        **fields,
    }


def test_merge_keeps_latest_year_per_company(spark, tmp_path):
    folder = str(tmp_path)
    assert read_yearly_panels(spark, folder)["navne"].isEmpty()
    older = [
        make_company(1, 2020, "old", binavne=[make_spell(None, navn="gone")]),
        make_company(2, 2020, "only"),
        make_company(None, 2020, "none"),
    ]
    newer = [
        make_company(1, 2021, "new"),
        make_company(1, 2021, "new", "New"),
        make_company(None, 2021, "none"),
    ]
    hits = company_hits(spark, *older, *newer)
    backfill_panels(hits, folder, years=[2020])
    save_companies(hits, folder, year=2021)
    save_table(
        build_panel_table(company_hits(spark, make_company(2, 2022)), "main"),
        folder,
        "virksomhed_2022_main",
    )

    tables, summary = merge_yearly_panels(spark, folder, folder)
    assert tables["navne"].dtypes == build_panel_table(hits, "navne").dtypes
    assert_rows_equal(
        tables["navne"].select("cvrNummer", "navn"),
        [(1, "new"), (1, "New"), (2, "only"), (None, "none")],
    )
    expected_counts = {
        "main": (6, 1, 0, 5, 2),
        "navne": (7, 1, 2, 4, 2),
        "binavne": (1, 1, 0, 0, 0),
    }
    assert_rows_equal(
        summary, [(name, *expected_counts.get(name, (0,) * 5)) for name in PANEL_TABLES]
    )


def test_merge_summary_matches_brute_force(spark, folder, register):
    year_by_hit = {
        hit["hit_no"]: version(hit).year
        for hit in register.hits
        if version(hit) > datetime.min
    }
    latest_years = {
        get_company_number(hit): version(hit).year
        for hit in sorted(register.hits, key=version)
    }
    hits = read_table(spark, folder, "company_hits")
    expected = []
    for name in PANEL_TABLES:
        rows = build_panel_table(hits, name, carry=["hit_no"]).toArrow().to_pylist()
        dated_rows = [
            (year_by_hit[row.pop("hit_no")], row[get_cvr_column(name)], row)
            for row in rows
            if row["hit_no"] in year_by_hit
        ]
        latest_rows = [
            (key, *row.values())
            for year, key, row in dated_rows
            if key is None or year == latest_years[key]
        ]
        distinct_count = len(set(latest_rows))
        keys = {row[0] for row in latest_rows} - {None}
        expected.append(
            (
                name,
                len(dated_rows),
                len(dated_rows) - len(latest_rows),
                len(latest_rows) - distinct_count,
                distinct_count,
                len(keys),
            )
        )
    assert_rows_equal(panel.company_years_merge(spark, folder), expected)


def test_codebook_describes_english_tables(spark, folder, tmp_path):
    code_like_name_hits = company_hits(
        spark,
        make_company(
            1, 2020, "NORMAL", virksomhedsstatus=[make_spell(None, status="NORMAL")]
        ),
    )
    save_companies(
        read_table(spark, folder, "company_hits").union(code_like_name_hits),
        str(tmp_path),
    )
    published = publish_in_english(spark, str(tmp_path), str(tmp_path))
    expected = []
    for name in PANEL_TABLES:
        danish, english = (
            pq.read_table(tmp_path / f"virksomhed{suffix}_{name}.parquet")
            for suffix in ("", "_english")
        )
        assert english.schema.types == danish.schema.types
        for danish_name, english_name in zip(
            danish.column_names, english.column_names, strict=True
        ):
            translations, danish_values = (
                CODED_COLUMNS.get(danish_name, {}),
                danish[danish_name].drop_null().to_pylist(),
            )
            english_values = english[english_name].drop_null().to_pylist()
            assert sorted(english_values) == sorted(
                translations.get(value, value) for value in danish_values
            )
            recoded_count = sum(
                translations.get(value, value) != value for value in danish_values
            )
            expected.append(
                (
                    name,
                    danish_name,
                    english_name,
                    len(danish),
                    len(english_values),
                    len(set(english_values)),
                    recoded_count,
                )
            )
    assert_rows_equal(published.codebook, expected)
    assert not published.tables["navne"].filter("name = 'NORMAL'").isEmpty()
    assert published.tables["virksomhedsstatus"].filter("status = 'NORMAL'").isEmpty()


def test_archive_tracks_inserted_deleted_and_reinserted_rows(spark, tmp_path):
    def make_timestamp(year):
        return datetime(year, 6, 1)

    employment = [{"aar": 2019, "antalAarsvaerk": 1 / 3}]
    hits = company_hits(
        spark,
        make_company(1, 2020, "A", "A", "B", aarsbeskaeftigelse=employment),
        make_company(1, 2021, "beaten"),
    )
    versions = [
        make_company(1, 2022, "A", "B"),
        make_company(1, 2021, "lost"),
        make_company(1, 2021, "B"),
        make_company(1, None, "undated"),
    ]
    payloads = [
        *(json.dumps({"_source": {"Vrvirksomhed": fields}}) for fields in versions),
        "{cut off",
    ]
    updates = table(
        spark,
        "company_updates",
        [{"update_no": update_no, "hit": hit} for update_no, hit in enumerate(payloads)]
        * 2,
    )
    archive = VersionArchive(spark, str(tmp_path))
    archive.build(hits, updates)
    assert_rows_equal(
        archive.tables()["navne"].select("navn", "known_from", "known_to"),
        [
            ("A", make_timestamp(2020), make_timestamp(2021)),
            ("A", make_timestamp(2022), None),
            ("B", make_timestamp(2020), None),
        ],
    )
    snapshot_df = archive.known_at(make_timestamp(2020).replace(tzinfo=UTC))[
        "aarsbeskaeftigelse"
    ]
    assert snapshot_df.dtypes == build_panel_table(hits, "aarsbeskaeftigelse").dtypes
    assert_rows_equal(
        snapshot_df, collect_rows(build_panel_table(hits, "aarsbeskaeftigelse"))
    )
    assert (
        cli.main(
            ["known-at", str(tmp_path), "2021-06-01T00:00Z", "--output", str(tmp_path)],
            spark,
        )
        == 0
    )
    assert_rows_equal(
        load_table(spark, str(tmp_path), "virksomhed_known_navne").select("navn"),
        [("B",)],
    )
    with pytest.raises(ValueError, match="time zone"):
        archive.known_at(make_timestamp(2020))


def test_revisions_match_brute_force(spark, folder, register):
    hits_by_source = {(False, hit["hit_no"]): hit for hit in register.hits}
    hits_by_source |= {
        (True, update_no): hit for update_no, hit in register.updates.items()
    }
    versions_by_company = defaultdict(dict)
    for source, hit in sorted(hits_by_source.items()):
        if get_company_number(hit) is not None and version(hit) > datetime.min:
            versions_by_company[get_company_number(hit)][version(hit)] = source

    hits = read_table(spark, folder, "company_hits").selectExpr(
        "false AS is_update", "hit_no AS no", "_source"
    )
    updates = ensure_decoded(read_table(spark, folder, "company_updates")).selectExpr(
        "true", "update_no", "_source"
    )
    documents = stage(hits.union(updates))
    expected = []
    for name in HISTORY_LISTS:
        rows_by_source = defaultdict(set)
        for *values, is_update, record_no in build_panel_table(
            documents, name, carry=["is_update", "no"]
        ).collect():
            rows_by_source[is_update, record_no].add(tuple(values))
        for cvr_number, source_by_time in versions_by_company.items():
            for (_, previous_source), (known_at, current_source) in pairwise(
                [(None, None), *sorted(source_by_time.items())]
            ):
                before = rows_by_source[previous_source]
                after = rows_by_source[current_source]
                if before != after:
                    expected.append(
                        (
                            cvr_number,
                            known_at,
                            name,
                            len(after - before),
                            len(before - after),
                            len(after),
                        )
                    )
    assert_rows_equal(panel.panel_version_archive(spark, folder), expected)
