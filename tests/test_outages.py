"""Test that work interrupted by a server outage is never marked complete and is recovered by a rerun."""

import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from firmlake.plans import export, filing_index, refresh, statements
from firmlake.plans.filing_index import save_filings
from firmlake.plans.naming import COMPANIES, FILINGS
from firmlake.queries.statements import statements_year_range
from firmlake.sources.http import Response
from firmlake.sources.reports import ReportArchive
from firmlake.storage.parquet import list_saved_years
from tests import transports
from tests.compare import assert_rows_equal
from tests.documents import make_filing, filing_hits, report, report_files

cloudpickle.register_pickle_by_value(sys.modules["tests"])

ENDPOINT = "https://register.example/index/_search"


def company_and_filing(read, number, version):
    key = 10 * read + number
    source = make_filing("2020-12-31", f"r{key}", cvrNummer=key, sagsNummer=version)
    return {"_id": str(key), "_source": source | {"Vrvirksomhed": {"cvrNummer": key}}}


def index(version="first", **options):
    return transports.FakeSearchIndex(version, make_hit=company_and_filing, **options)


def refusing(request):
    return Response(503)


def test_rerun_backfills_year_where_all_requests_failed(spark, tmp_path):
    output_dir = str(tmp_path)
    year_by_url = {"a": 2020, "b": 2021, "c": 2021}
    filings_df = save_filings(
        filing_hits(
            spark,
            *(make_filing(f"{year}-12-31", url) for url, year in year_by_url.items()),
        ),
        output_dir,
    )
    files_df = report_files(
        spark,
        **{
            url: report(url, f"{year}-12-31", Assets="1")
            for url, year in year_by_url.items()
        },
    )
    failing_archive = ReportArchive(
        files_df.withColumn("http_status", F.expr("if(url = 'c', 200, 503)"))
    )

    first_run = statements.save_years(
        filings_df, failing_archive, output_dir, 2020, 2021
    )
    assert (first_run.unanswered, list(first_run.written), first_run.is_whole) == (
        [2020],
        [2021],
        False,
    )
    second_run = statements.save_years(
        filings_df, ReportArchive(files_df), output_dir, 2020, 2021
    )
    assert (
        second_run.skipped,
        second_run.written[2020].count(),
        second_run.is_whole,
    ) == ([2021], 1, True)
    third_run = statements.save_years(
        filings_df, ReportArchive(files_df), output_dir, 2020, 2021, retry=True
    )
    assert (third_run.skipped, third_run.written[2021].count()) == ([2020], 2)
    assert statements.save_year(filings_df, failing_archive, output_dir, 2020).isEmpty()
    assert statements.read_years(spark, output_dir)[2020].count() == 1


def test_year_range_query_returns_only_successful_years(
    spark, odd_folder, odd_register, monkeypatch
):
    original_save = statements.save_table

    def fail_for_2022(table, output, name):
        if name.endswith("2022"):
            raise OSError("The disk is full.")
        return original_save(table, output, name)

    monkeypatch.setattr(statements, "save_table", fail_for_2022)
    expected = [
        cell
        for cell in odd_register.cells
        if 2017 <= cell[0] <= 2024 and cell[0] != 2022
    ]
    assert_rows_equal(statements_year_range(spark, odd_folder), expected)


def test_restarted_refresh_resumes_incomplete_downloads(spark, tmp_path):
    output_dir = str(tmp_path)
    files_df = report_files(
        spark,
        **{f"r{key}": report(str(key), "2020-12-31", Assets="1") for key in range(15)},
    )

    def refresh_and_count_rows(server):
        archive = ReportArchive(files_df)
        options = {"transport": server, "page_size": 3, "reads": 2}
        tables = refresh.refresh_register(
            spark, ENDPOINT, ENDPOINT, archive, output_dir, **options
        )
        return {
            tables[name].count()
            for name in ("main", FILINGS, "companies_all_tags_2020")
        }

    assert refresh_and_count_rows(index(failing={1})) == {5}
    assert not refresh.is_refreshed(spark, output_dir)
    assert refresh_and_count_rows(index(stopping={0})) == {10}
    assert refresh.is_refreshed(spark, output_dir)


def test_export_resumes_incomplete_download_before_starting_a_new_one(spark, tmp_path):
    def export_and_count_by_version(server):
        result = export.export_filings(
            spark,
            ENDPOINT,
            str(tmp_path),
            year=2020,
            page_size=3,
            reads=2,
            transport=server,
        )
        return dict(
            result.tables[FILINGS]
            .groupBy("sagsNummer")
            .agg(F.count("Vrvirksomhed_cvrNummer"))
            .collect()
        )

    assert export_and_count_by_version(index(failing={1})) == {"first": 5}
    assert list_saved_years(spark, str(tmp_path), FILINGS) == []
    assert not export.is_exported(spark, str(tmp_path), FILINGS, 2020)
    assert export_and_count_by_version(index("second")) == {"first": 5, "second": 5}
    assert export.is_exported(spark, str(tmp_path), FILINGS, 2020)
    assert export_and_count_by_version(index("third")) == {"third": 10}
    assert list_saved_years(spark, str(tmp_path), FILINGS) == [2020]


@pytest.mark.parametrize(
    ("job", "base", "options"),
    [
        (export.export_filings, FILINGS, {}),
        (export.export_filings, FILINGS, {"file_format": "json"}),
        (export.export_companies, COMPANIES, {}),
    ],
)
def test_incomplete_export_does_not_overwrite_complete_export(
    spark, tmp_path, job, base, options
):
    def run_export(server):
        result = job(
            spark,
            ENDPOINT,
            str(tmp_path),
            page_size=3,
            reads=2,
            transport=server,
            **options,
        )
        rows = next(iter(result.tables.values())).collect()
        assert result.is_saved == export.is_exported(spark, str(tmp_path), base)
        return (
            len(rows),
            sum("first" in str(row) for row in rows),
            result.download.incomplete_reads().count(),
        )

    assert run_export(index()) == (10, 10, 0)
    saved_files = set(tmp_path.glob(f"{base}*/*"))
    assert run_export(refusing) == (10, 10, 2)
    assert run_export(index("second", failing={1})) == (10, 10, 1)
    assert set(tmp_path.glob(f"{base}*/*")) == saved_files
    assert run_export(index("second")) == (10, 0, 0)


def test_failed_export_saves_nothing_and_preserves_another_jobs_table(spark, tmp_path):
    def export_and_count_rows(server):
        result = export.export_filings(
            spark, ENDPOINT, str(tmp_path), page_size=3, reads=2, transport=server
        )
        assert not result.is_saved
        return result.tables[FILINGS].count()

    assert export_and_count_rows(refusing) == 0
    assert not list(tmp_path.glob(f"{FILINGS}*"))
    save_filings(filing_hits(spark, make_filing("2020-12-31", "own")), str(tmp_path))
    assert export_and_count_rows(index(failing={1})) == 1


def test_partial_export_that_fails_mid_write_is_not_marked_complete(
    spark, tmp_path, monkeypatch
):
    def raise_disk_full(*args):
        raise OSError("The disk is full.")

    monkeypatch.setattr(filing_index, "_set_aside_unreadable", raise_disk_full)
    output_dir = str(tmp_path)
    server = index(failing={1})
    with pytest.raises(OSError, match="disk"):
        export.export_filings(
            spark,
            ENDPOINT,
            output_dir,
            year=2020,
            page_size=3,
            reads=2,
            transport=server,
        )
    assert (
        spark.read.parquet(filing_index.get_filings_path(output_dir, 2020)).count() == 5
    )
    assert list_saved_years(spark, output_dir, FILINGS) == []
