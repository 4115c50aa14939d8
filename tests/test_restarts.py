"""Interrupted, repeated and incremental runs produce the same tables as a single clean run."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from firmlake.functions import company
from firmlake.operators.companies import current_hits
from firmlake.operators.panel import PANEL_TABLES, build_panel_table
from firmlake.operators.statements import cells_of_wide
from firmlake.plans import company_panel, filing_index, refresh, statements
from firmlake.plans.amendments import AmendedStatements
from firmlake.plans.current import CurrentCompanies, CurrentPanel
from firmlake.plans.ingest import IngestedUpdates
from firmlake.queries import sql
from firmlake.sources.landing import read_table, stream_table
from firmlake.sources.reports import ReportArchive
from firmlake.storage import commits, scratch
from firmlake.storage.commits import Indexed, Keyed, TableSet
from firmlake.streaming.companies import AppendedPanel, LatestRecords, StatusChanges
from firmlake.streaming.filings import (
    StreamingStatements,
    WeeklyFilingCounts,
    union_filings_and_reports,
)
from tests.brute_force import count_panel_rows
from tests.compare import assert_rows_equal, collect_rows
from tests.documents import (
    company_hits,
    make_filing,
    filing_hits,
    make_df,
    report,
    report_files,
)


class Stop(Exception):
    """Simulates a job being killed."""


@pytest.fixture
def stop_after(monkeypatch):
    """Interrupt the job once, right after it writes to a path containing the given substring."""
    original_write = DataFrameWriter.parquet
    triggers = []

    def write_and_stop(writer, path, *args, **kwargs):
        original_write(writer, path, *args, **kwargs)
        for substring in triggers:
            if substring in path:
                triggers.remove(substring)
                raise Stop(path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_stop)
    return triggers.append


@pytest.fixture(autouse=True)
def frequent_compaction(monkeypatch):
    monkeypatch.setattr(commits, "MAX_PARTS", 2)


def list_data_files(folder, pattern="*"):
    return {
        path for match in Path(folder).glob(pattern) for path in match.rglob("part-*")
    }


def assert_matches_sql(result, duck, query_name):
    expected = duck.sql(sql.statements()[query_name])
    assert_rows_equal(result.select(expected.columns), expected.fetchall())


def test_commits_upsert_and_delete_atomically(spark, tmp_path):
    def open_tables():
        return TableSet(
            spark,
            str(tmp_path),
            {"keys": Keyed(("key",)), "rows": Keyed(("key",), named_by="keys")},
        )

    def write_change(tables, change):
        change_df = make_df(spark, change.items(), "key", "values")
        tables.write(
            "rows",
            change_df.select("key", F.explode("values")),
            tables.write("keys", change_df.select("key")),
        )

    state = {}
    for change in (
        {1: [1, 2], 2: [3], 4: [9]},
        {1: [], 3: [4]},
        {3: [5, 5]},
        {2: [6]},
        {2: [], 1: [7], 3: [5, 5]},
    ):
        tables = open_tables()
        with pytest.raises(Stop), tables.commit():
            write_change(tables, {4: [0]})
            raise Stop
        if state:
            assert_rows_equal(
                open_tables().read("rows"),
                [(key, value) for key in state for value in state[key]],
            )
        with tables.commit():
            write_change(tables, change)
        state |= change
    assert_rows_equal(open_tables().read("rows"), [(1, 7), (3, 5), (3, 5), (4, 9)])


def test_small_batch_reads_and_compacts_only_its_bucket(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(commits, "MAX_PARTS", 4)
    tables = TableSet(
        spark, str(tmp_path), {"state": Keyed(("id",)), "log": Indexed(("id",))}
    )
    small_batch = spark.range(7, 8, numPartitions=1)
    for commit_no in range(10):
        batch = (small_batch if commit_no else spark.range(20_000)).withColumn(
            "version", F.lit(commit_no)
        )
        with tables.commit():
            tables.write("state", batch)
            tables.write("log", batch)

    assert (
        len(
            {
                file.parent.name
                for file in list_data_files(tmp_path, "*/commit_no=[1-9]")
            }
        )
        == 1
    )
    for table in ("state", "log"):
        input_files = tables.read(table, near=small_batch).inputFiles()
        assert len(input_files) <= 4
        assert any("commit_no=0" in file for file in input_files)
    assert_rows_equal(
        tables.read("state").groupBy("version").count(), [(0, 19_999), (9, 1)]
    )
    assert_rows_equal(
        tables.read("log", near=small_batch),
        [(7, commit_no) for commit_no in range(10)],
    )


def test_staging_uses_checkpoint_dir_and_cleans_up_temporary_data(spark):
    persistent_df = scratch.stage(spark.range(1))
    with scratch.temporary_stages(spark):
        temp_file = Path(
            scratch.stage(spark.range(1)).inputFiles()[0].removeprefix("file://")
        )
        assert temp_file.is_relative_to(
            scratch.get_checkpoint_dir(spark).removeprefix("file:")
        )
    assert not temp_file.exists()
    assert persistent_df.count() == 1


def test_company_job_names_and_overwrites_output_tables(spark, tmp_path):
    hits = company_hits(
        spark,
        {"cvrNummer": 1, "sidstOpdateret": "2021-01-01T00:30:00+01:00"},
        {"cvrNummer": 2},
    )
    (tmp_path / "notes.txt").write_text("not the job's")
    for _ in range(2):
        company_panel.save_companies(hits, str(tmp_path), year=2020)
    assert {path.name for path in tmp_path.iterdir()} == {
        "notes.txt",
        *(f"virksomhed_2020_{t}.parquet" for t in PANEL_TABLES),
    }
    assert spark.read.parquet(f"{tmp_path}/virksomhed_2020_main.parquet").count() == 1
    assert (
        spark.read.parquet(f"{tmp_path}/virksomhed_2020_navne.parquet").columns
        == build_panel_table(hits, "navne").columns
    )

    raw_df = company_panel.save_companies(hits, str(tmp_path), file_format="json")[
        "raw"
    ]
    wide_df = company_panel.save_companies(
        raw_df, str(tmp_path), mode="wide", infer=True
    )["wide"]
    assert_rows_equal(
        wide_df.select("_id", "Vrvirksomhed_cvrNummer"), [("0", 1), ("1", 2)]
    )
    for invalid_options in ({"mode": "long"}, {"file_format": "csv"}, {"infer": True}):
        with pytest.raises(ValueError):
            company_panel.save_companies(hits, str(tmp_path), **invalid_options)


def test_job_does_not_overwrite_unmanaged_files(spark, tmp_path):
    (tmp_path / "virksomhed_wide.parquet").write_text("somebody's own file")
    with pytest.raises(FileExistsError):
        company_panel.save_companies(company_hits(spark), str(tmp_path), mode="wide")
    assert (tmp_path / "virksomhed_wide.parquet").is_file()


def test_panel_backfill_resumes(spark, tmp_path, stop_after):
    def make_hits(*names):
        companies = [
            {
                "sidstOpdateret": f"{year}-05-05T10:00:00Z",
                "navne": [{"navn": n} for n in names],
            }
            for year in (2020, 2021)
        ]
        return company_hits(spark, *companies)

    company_panel.backfill_panels(make_hits("kept"), str(tmp_path), years=[2020])
    completed_files = list_data_files(tmp_path, "*/update_year=2020")
    stop_after("_navne")
    with pytest.raises(Stop):
        company_panel.backfill_panels(make_hits("half-written"), str(tmp_path))

    files_before_restart = list_data_files(tmp_path, "*_main.parquet")
    tables = company_panel.backfill_panels(make_hits(), str(tmp_path))
    assert list_data_files(tmp_path, "*_main.parquet") == files_before_restart
    assert list_data_files(tmp_path, "*/update_year=2020") == completed_files
    assert_rows_equal(tables["navne"].select("update_year", "navn"), [(2020, "kept")])
    assert_rows_equal(tables["main"].select("update_year"), [(2020,), (2021,)])
    assert (
        "navn"
        in spark.read.parquet(
            f"{tmp_path}/virksomhed_yearly_navne.parquet/update_year=2021"
        ).columns
    )


def test_filing_backfill_resumes(spark, tmp_path):
    hits = filing_hits(
        spark,
        make_filing("2021-06-30", "a", starts="2019-07-01"),
        make_filing("2022-12-31", "b"),
    )
    output = str(tmp_path)
    assert filing_index.read_filing_years(spark, output).isEmpty()
    assert filing_index.backfill_filings(hits, output, years=[2019, 2020]) == [
        2019,
        2020,
    ]
    completed_files = list_data_files(tmp_path, "*_2019.parquet")
    (tmp_path / "financial_statements_2021.parquet").mkdir()
    (tmp_path / "financial_statements_2021.parquet" / "part-0").write_text(
        "half-written"
    )
    assert filing_index.backfill_filings(hits, output) == [2021, 2022]
    assert filing_index.backfill_filings(hits, output, years=[2022], resume=False) == [
        2022
    ]
    assert list_data_files(tmp_path, "*_2019.parquet") == completed_files
    assert_rows_equal(
        filing_index.read_filing_years(spark, output).select("year", "hit_no"),
        [(2019, 0), (2021, 0), (2022, 1)],
    )


def test_failed_statement_year_is_isolated_and_retried_on_rerun(spark, tmp_path):
    years, output = (2020, 2021), str(tmp_path)
    filings = [make_filing(f"{year}-12-31", f"r{year}") for year in years] + [
        make_filing("2020-12-31", url) for url in ("gone", "bad")
    ]
    filings_df = filing_index.save_filings(filing_hits(spark, *filings), output)
    contents = {
        f"r{year}": report("1", f"{year}-12-31", Assets=str(year)) for year in years
    }
    archive = ReportArchive(report_files(spark, bad="<xbrl", **contents))

    class ArchiveFailingFor2021:
        def answers(self, urls, exact):
            if not urls.filter("url = 'r2021'").isEmpty():
                raise Stop
            return archive.answers(urls, exact)

    first_run = statements.save_years(
        filings_df, ArchiveFailingFor2021(), output, 2019, 2021
    )
    assert (sorted(first_run.written), list(first_run.failed)) == ([2019, 2020], [2021])
    assert first_run.written[2019].columns == ["identifier", "Year"]

    second_run = statements.save_years(filings_df, archive, output, 2019, 2021)
    assert (second_run.skipped, list(second_run.written), second_run.failed) == (
        [2019, 2020],
        [2021],
        {},
    )
    all_years_df = statements.union_years(statements.read_years(spark, output).values())
    assert_rows_equal(
        cells_of_wide(all_years_df),
        [(year, "1", "Assets", str(year)) for year in years],
    )
    skipped_df = spark.read.parquet(f"{output}/companies_all_tags_skipped.parquet")
    assert_rows_equal(
        skipped_df, [("gone", "missing", 2020), ("bad", "malformed", 2020)]
    )
    with pytest.raises(ValueError, match="after the last"):
        statements.save_years(filings_df, archive, output, 2021, 2020)


def test_refresh_resumes_without_downloading_again(
    spark, odd_folder, odd_register, tmp_path, stop_after
):
    archive = ReportArchive(read_table(spark, odd_folder, "report_files"))
    recordings = [
        f"{odd_folder}/{name}_pages.parquet" for name in ("company", "filing")
    ]
    stop_after("financial_statements.parquet")
    with pytest.raises(Stop):
        refresh.refresh_register(spark, *recordings, archive, str(tmp_path))

    completed_files = list_data_files(tmp_path, "virksomhed_*")
    tables = refresh.refresh_register(
        spark, "/no/longer/there", "/no/longer/there", archive, str(tmp_path)
    )
    assert list_data_files(tmp_path, "virksomhed_*") == completed_files
    all_years_df = statements.union_years(
        table for name, table in tables.items() if name.startswith("companies_all_tags")
    )
    candidates = odd_register.candidates(odd_register.downloaded("filing"))
    assert_rows_equal(
        cells_of_wide(all_years_df),
        [(*cell, values[0][1]) for cell, values in candidates.items()],
    )


def read_overlapping_runs(spark, folder, table):
    return [
        spark.read.parquet(f"{folder}/{table}.parquet/part-{part_glob}.parquet")
        for part_glob in ("2", "[012]")
    ]


def test_updates_are_ingested_exactly_once(
    spark, odd_folder, odd_duck, tmp_path, stop_after
):
    partial_updates, all_updates = read_overlapping_runs(
        spark, odd_folder, "company_updates"
    )
    IngestedUpdates(spark, str(tmp_path)).ingest(partial_updates)
    stop_after("/hits/")
    with pytest.raises(Stop):
        IngestedUpdates(spark, str(tmp_path)).ingest(all_updates)

    ingested = IngestedUpdates(spark, str(tmp_path))
    ingested.ingest(all_updates)
    assert_matches_sql(ingested.receipts(), odd_duck, "company_json_ingest")
    assert (
        ingested.hits().dtypes == read_table(spark, odd_folder, "company_hits").dtypes
    )


def test_merges_are_atomic_and_idempotent(
    spark, odd_folder, odd_duck, tmp_path, stop_after
):
    hits = read_table(spark, odd_folder, "company_hits")
    partial_updates, all_updates = read_overlapping_runs(
        spark, odd_folder, "company_updates"
    )
    for updates in (partial_updates, all_updates, partial_updates):
        current = CurrentCompanies(spark, str(tmp_path))
        current.load(hits)
        current.merge(updates)
    latest_columns = {
        name: company.latest_view_field(name)
        for name in ("name", "status", "municipality_code")
    }
    assert_matches_sql(
        current.companies().withColumns(latest_columns),
        odd_duck,
        "company_current_upsert",
    )
    ingest_log = odd_duck.sql(sql.statements()["company_json_ingest"])
    rejected = ingest_log.filter("verdict != 'ok'").select("update_no, verdict")
    assert_rows_equal(
        current.set_aside().select("update_no", "verdict"), rejected.fetchall()
    )

    panel = CurrentPanel(spark, str(tmp_path))
    panel.load(hits)
    stop_after("/navne/")
    with pytest.raises(Stop):
        panel.merge(all_updates)
    panel = CurrentPanel(spark, str(tmp_path))
    assert_rows_equal(
        panel.table("navne"),
        collect_rows(build_panel_table(current_hits(hits), "navne")),
    )
    panel.merge(partial_updates)
    panel.merge(all_updates)
    for name in ("main", "navne", "deltagerRelation"):
        assert_rows_equal(
            panel.table(name),
            collect_rows(build_panel_table(current.companies(), name)),
        )
    panel.merge(all_updates)
    assert_rows_equal(
        panel.table("main"),
        collect_rows(build_panel_table(current.companies(), "main")),
    )
    assert (
        panel.last_change()
        .filter("rows_deleted + rows_inserted > 0 OR rows_before != rows_after")
        .isEmpty()
    )


def test_incremental_amendments_read_each_report_once(
    spark, odd_folder, odd_register, tmp_path
):
    files = read_table(spark, odd_folder, "report_files")
    valid_urls_read = []

    class SpyArchive(ReportArchive):
        def answers(self, urls):
            responses = super().answers(urls)
            valid_urls_read.extend(
                url
                for (url,) in collect_rows(responses.select("url").distinct())
                if url in odd_register.reports
            )
            return responses

    runs = [("2", files.filter("hash(url) > 0")), ("[01]", files), ("0", files)]
    for part_glob, archived_files in runs:
        amended = AmendedStatements(spark, str(tmp_path))
        amended.merge(
            spark.read.parquet(
                f"{odd_folder}/filing_hits.parquet/part-{part_glob}.parquet"
            ),
            SpyArchive(archived_files),
        )
    result = amended.statements().select(
        "identifier", "Year", "url", "report_count", "values_by_tag"
    )
    assert_rows_equal(result, odd_register.amended_statements())
    assert len(valid_urls_read) == len(set(valid_urls_read))


@pytest.fixture
def interrupted_stream(spark, odd_folder, tmp_path, stop_after):
    """Run a streaming job on one file per table, interrupt its second micro-batch, then resume to completion."""

    def run(job_class, tables, stop_at):
        def add_input_files(*parts):
            for table in tables:
                (tmp_path / f"{table}.parquet").mkdir(exist_ok=True)
                for part in parts:
                    shutil.copy(
                        f"{odd_folder}/{table}.parquet/part-{part}.parquet",
                        tmp_path / f"{table}.parquet",
                    )

        def process_available():
            streams = [
                stream_table(spark, str(tmp_path), table, files_per_batch=1)
                for table in tables
            ]
            return job_class(spark, str(tmp_path)).catch_up(
                union_filings_and_reports(*streams) if streams[1:] else streams[0]
            )

        add_input_files(2)
        process_available()
        add_input_files(0, 1)
        stop_after(f"/{stop_at}/")
        with pytest.raises(StreamingQueryException, match="Stop"):
            process_available()
        completed_job = process_available()
        assert completed_job.tables.commits == 3
        return completed_job

    return run


def test_latest_records_stream(interrupted_stream, odd_duck):
    job = interrupted_stream(LatestRecords, ["company_updates"], stop_at="companies")
    job.deliver(None, batch_no=2)
    assert_matches_sql(job.companies(), odd_duck, "stream_company_current")
    assert_rows_equal(
        job.hits().select("update_no"),
        collect_rows(job.companies().select("update_no")),
    )
    with pytest.raises(RuntimeError, match="batch 0"):
        job.deliver(None, batch_no=0)


def test_status_changes_stream(interrupted_stream, odd_duck):
    job = interrupted_stream(StatusChanges, ["company_updates"], stop_at="versions")
    assert_matches_sql(job.changes(), odd_duck, "stream_status_changes")


def test_weekly_counts_stream(interrupted_stream, odd_duck):
    job = interrupted_stream(WeeklyFilingCounts, ["filing_hits"], stop_at="filings")
    assert_matches_sql(job.weeks(), odd_duck, "stream_filing_counts")


def test_panel_stream(interrupted_stream, odd_register):
    job = interrupted_stream(AppendedPanel, ["company_updates"], stop_at="navne")
    for name in ("main", "navne"):
        expected = [
            (update_no,)
            for update_no, hit in odd_register.updates.items()
            for _ in range(count_panel_rows(hit)[name])
        ]
        assert_rows_equal(job.table(name).select("update_no"), expected)
    raw_updates = {
        (row["update_no"], row["hit"]) for row in odd_register.table("company_updates")
    }
    assert_rows_equal(
        job.quarantine().select("update_no", "hit"),
        [row for row in raw_updates if row[0] not in odd_register.updates],
    )


def test_statements_stream(interrupted_stream, odd_register):
    job = interrupted_stream(
        StreamingStatements, ["filing_hits", "report_files"], stop_at="cells"
    )
    assert_rows_equal(
        job.cells().select("Year", "identifier", "tag", "value"), odd_register.cells
    )
    expected_counts = [
        (*key, len(values)) for key, values in odd_register.statements.items()
    ]
    assert_rows_equal(
        job.statements().select("identifier", "Year", "tag_count"), expected_counts
    )
