"""Test the physical plan properties that determine how the jobs scale."""

import re
from collections import Counter

import pytest

from firmlake.operators.panel import HISTORY_LISTS, PANEL_TABLES, build_panel_table
from firmlake.operators.supplies import LinkedReportValues, join_report_maps
from firmlake.operators.xbrl import parse_reports
from firmlake.plans.current import CurrentCompanies, CurrentPanel
from firmlake.queries import companies, filings, intake, statements
from firmlake.sources.landing import read_table
from firmlake.storage import commits


@pytest.fixture
def plan_of(configure, capsys):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "100000",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )

    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def get_scanned_history_lists(plan):
    read_schemas = " ".join(re.findall(r"ReadSchema: (.*)", plan)).replace(
        "medlemsData:array<struct<attributter", ""
    )
    return {name for name in HISTORY_LISTS if re.search(rf"\b{name}:", read_schemas)}


def test_panel_table_scans_only_its_history_list_without_shuffling(
    spark, odd_folder, plan_of
):
    hits_df = read_table(spark, odd_folder, "company_hits")
    for name in PANEL_TABLES:
        plan = plan_of(build_panel_table(hits_df, name))
        assert get_scanned_history_lists(plan) == {name} - {"main"}
        assert not re.search("Exchange|Python|Arrow", plan)


@pytest.mark.parametrize(
    ("query", "lists"),
    [
        (companies.capital_changes, {"attributter"}),
        (companies.officer_tenures, {"deltagerRelation"}),
        (
            companies.employment_reconciliation,
            {"kvartalsbeskaeftigelse", "maanedsbeskaeftigelse"},
        ),
        (
            companies.company_state_timeline,
            {
                "virksomhedsstatus",
                "virksomhedsform",
                "hovedbranche",
                "beliggenhedsadresse",
            },
        ),
    ],
)
def test_per_company_queries_shuffle_once_after_partial_aggregation(
    spark, odd_folder, plan_of, query, lists
):
    plan = plan_of(query(spark, odd_folder))
    assert get_scanned_history_lists(plan) == lists
    assert plan.count("Exchange") == 1
    assert "partial_max_by" in plan
    assert "vejnavn" not in plan


def test_saved_documents_are_read_with_column_pruning(spark, odd_folder, plan_of):
    assert not get_scanned_history_lists(
        plan_of(intake.company_current_upsert(spark, odd_folder))
    )


@pytest.mark.parametrize(
    "query",
    [
        filings.filing_document_links,
        statements.balance_checks,
        statements.statement_conflicts,
    ],
)
def test_json_is_decoded_once(spark, odd_folder, plan_of, query):
    assert plan_of(query(spark, odd_folder)).count("StructField(_source,") == 1


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize(
    "query", [statements.xbrl_numeric_facts, statements.restated_comparatives]
)
def test_reports_are_parsed_once_in_the_scan_stage(spark, odd_folder, plan_of, query):
    _, upstream_plan = plan_of(query(spark, odd_folder)).split("MapInArrow")
    assert "Exchange" not in upstream_plan.partition("FileScan")[0]


@pytest.mark.usefixtures("many_tasks")
def test_statements_shuffle_parsed_values_once_and_never_raw_files(
    spark, odd_folder, plan_of
):
    files_df = read_table(spark, odd_folder, "report_files")
    links_df = files_df.selectExpr("url", "2022 AS report_year", "url AS rank")
    downstream_plan, upstream_plan = plan_of(
        join_report_maps(links_df, files_df)
    ).split("MapInArrow")
    assert (
        downstream_plan.count("Exchange hashpartitioning") == 2
    )  # One shuffle per join side: links and maps.
    assert "Exchange hashpartitioning" not in upstream_plan + plan_of(
        LinkedReportValues(links_df, files_df).statements()
    )


def test_facts_are_never_shuffled(spark, odd_folder, plan_of):
    assert (
        "Exchange"
        not in plan_of(statements.xbrl_numeric_facts(spark, odd_folder)).partition(
            "MapInArrow"
        )[0]
    )


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize(
    ("job", "shuffles"), [(CurrentCompanies, 1), (CurrentPanel, 0)]
)
def test_bucketed_writes_avoid_a_second_shuffle(
    spark, odd_folder, tmp_path, monkeypatch, job, shuffles
):
    plans, original_write = {}, commits.write_parquet

    def record_plan_and_write(df, path, *options):
        plans[path] = df._jdf.queryExecution().executedPlan().toString()
        return original_write(df, path, *options)

    monkeypatch.setattr(commits, "write_parquet", record_plan_and_write)
    target = job(spark, str(tmp_path), buckets=4)
    target.load(read_table(spark, odd_folder, "company_hits"))
    # The panel shuffles once before its 23 writes, so the write plans contain no Exchange.
    assert {plan.count("Exchange") for plan in plans.values()} == {shuffles}
    target.merge(read_table(spark, odd_folder, "company_updates"))
    assert not [
        path
        for path, plan in plans.items()
        if "REBALANCE" in plan and "set_aside" not in path
    ]
    assert (
        max(
            len(list(bucket.glob("*.parquet")))
            for bucket in tmp_path.glob("*/*/*/bucket=*")
        )
        <= 2
    )


def test_reports_are_deduplicated_per_partition_regardless_of_batch_size(
    spark, configure
):
    configure({"spark.sql.execution.arrow.maxBytesPerBatch": "100"})
    urls_df = spark.range(0, 300, 1, 2).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS url"
    )
    parsed_df = parse_reports(
        urls_df.selectExpr("url", "200 AS http_status", "binary('<xbrl/>') AS content")
    )
    assert Counter(row.url for row in parsed_df.collect()) == {"hot": 2} | {
        str(i): 1 for i in range(300) if i % 3
    }
