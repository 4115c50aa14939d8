"""End-to-end CLI tests, from recorded HTTP responses to financial statements."""

import json

import pytest

from firmlake import cli
from firmlake.operators.statements import cells_of_wide
from tests.compare import assert_rows_equal
from tests.documents import make_filing


@pytest.mark.parametrize(
    "line",
    [
        "statements table --years 2021 2020 --output out",
        "statements table --years 2020 2021 2022 --output out",
        "companies hits --mode long --output out",
        "filings hits --format csv --output out",
        "filings hits",
    ],
)
def test_rejects_invalid_arguments(line):
    with pytest.raises(SystemExit):
        cli.parse_args(line.split())


def test_chained_commands_run_end_to_end(spark, odd_folder, odd_register, tmp_path):
    def run_cli(command):
        return cli.main([*command.split(), "--output", str(tmp_path)], spark)

    filings_path = f"{tmp_path}/financial_statements.parquet"
    assert run_cli(f"download filings {odd_folder}/filing_pages.parquet") == 1
    assert run_cli(f"filings {tmp_path}/financial_statements_download") == 0
    assert (
        run_cli(
            f"fetch-reports {filings_path} --years 2022 --archive {odd_folder}/report_files.parquet"
        )
        == 0
    )
    assert run_cli(f"statements {filings_path} --years 2022 --archive {tmp_path}") == 0

    candidates = odd_register.candidates(odd_register.downloaded("filing"))
    expected = [
        (*cell, values[0][1]) for cell, values in candidates.items() if cell[0] == 2022
    ]
    assert expected
    assert_rows_equal(
        cells_of_wide(
            spark.read.parquet(f"{tmp_path}/companies_all_tags_2022.parquet")
        ),
        expected,
    )

    assert run_cli(f"query panel_status {odd_folder}") == 0
    assert run_cli(f"translate {tmp_path}/panel_status.parquet") == 0
    assert (
        not spark.read.parquet(f"{tmp_path}/panel_status_english.parquet")
        .filter("status = 'active'")
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("line", "table"),
    {
        "companies {dump} --dump --mode wide --infer": "virksomhed_wide.parquet",
        "companies-by-year {dump} --dump --years 2020": "virksomhed_yearly_main.parquet/update_year=2020",
        "filings-by-year {dump} --dump; stack-filings": "financial_statements_stacked.parquet",
        "ingest {landing}/company_updates.parquet": "ingested_updates/hits",
        "update {dump} {landing}/company_updates.parquet --dump": "current_companies/companies/commit_no=1",
        "amend {landing}/filing_hits.parquet --archive {landing}/report_files.parquet": "amended_statements/statements",
        "stream weekly_filing_counts {landing}": "weekly_filing_counts/weeks",
    }.items(),
)
def test_command_writes_output_table(spark, data_dir, tmp_path, line, table):
    source = make_filing(
        "2020-12-31",
        "a.xml",
        Vrvirksomhed={"cvrNummer": 1, "sidstOpdateret": "2020-05-05T10:00:00Z"},
    )
    (tmp_path / "dump.json").write_text(
        json.dumps([{"_id": "1", "_source": source}], indent=4)
    )
    for command in line.format(
        dump=tmp_path / "dump.json", landing=data_dir / "sf0.001"
    ).split(";"):
        assert cli.main([*command.split(), "--output", str(tmp_path)], spark) == 0
    assert spark.read.parquet(str(tmp_path / table)).count() > 0


def test_commands_process_saved_tables(spark, odd_folder, odd_register, tmp_path):
    def run_and_count(command, table_name, expected_exit_code=0):
        assert (
            cli.main([*command.split(), "--output", str(tmp_path)], spark)
            == expected_exit_code
        )
        return spark.read.parquet(f"{tmp_path}/{table_name}.parquet").count()

    hits_path = f"{odd_folder}/company_hits.parquet"
    assert run_and_count(f"companies {hits_path} --year 2024", "virksomhed_2024_navne")
    merged_count = run_and_count(f"merge-years {tmp_path}", "virksomhed_merged_navne")
    assert (
        run_and_count(
            f"publish {tmp_path} --base virksomhed_merged",
            "virksomhed_merged_english_navne",
        )
        == merged_count
        > 0
    )
    assert run_and_count(
        f"archive {hits_path} {odd_folder}/company_updates.parquet",
        "virksomhed_archive_navne",
    )

    saved_ids = set(odd_register.current_filings)
    refreshed_ids = saved_ids | {
        hit.get("_id") for hit in odd_register.downloaded("filing")
    } - {None}
    assert run_and_count(
        f"filings {odd_folder}/filing_hits.parquet --once", "financial_statements"
    ) == len(saved_ids)
    assert run_and_count(
        f"refresh-filings {odd_folder}/filing_pages.parquet", "financial_statements", 1
    ) == len(refreshed_ids)
    assert run_and_count("stack-statements", "companies_all_tags_stacked") == 0
