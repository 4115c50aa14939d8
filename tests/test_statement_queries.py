"""Compare XBRL facts, statements and their analyses with the brute-force reference implementation."""

import math
from bisect import bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime

import pytest

from firmlake.operators.statements import COMMON_TAGS, cells_of_wide
from firmlake.queries import statements as queries
from firmlake.queries import steps, streams
from tests import brute_force as brute
from tests.brute_force import (
    parse_date,
    get,
    get_value_as_of,
    instant,
    items,
    parse_number,
    get_valid_start_dates,
)
from tests.compare import assert_rows_equal


def all_facts(register):
    return [
        (url, position, fact)
        for url, report in register.reports.items()
        for position, fact in enumerate(report.facts)
    ]


def safe_divide(dividend, divisor):
    return (
        dividend / divisor
        if dividend is not None and divisor is not None and divisor > 0
        else None
    )


def test_contexts(spark, folder, register):
    expected = [
        (url, name, *c[:4])
        for url, report in register.reports.items()
        for name, c in report.contexts.items()
    ]
    assert_rows_equal(queries.xbrl_contexts(spark, folder), expected)


def test_long_facts(spark, folder, register):
    expected = [
        (url, position, *fact[:5], *fact.context[:4])
        for url, position, fact in all_facts(register)
    ]
    assert_rows_equal(queries.xbrl_long_facts(spark, folder), expected)
    assert_rows_equal(steps.xbrl_facts(spark, folder), [row[:7] for row in expected])


def test_numeric_facts(spark, folder, register):
    expected = []
    for url, position, fact in all_facts(register):
        if fact.unit_id and fact.context is not brute.EMPTY_CONTEXT:
            measure = register.reports[url].units.get(fact.unit_id)
            context = fact.context
            period_end = parse_date(context.end_date) or parse_date(context.instant)
            unit = measure and measure.split(":")[-1]
            expected.append(
                (
                    url,
                    position,
                    fact.tag,
                    parse_number(fact.value),
                    period_end,
                    unit,
                    context.dimensions,
                )
            )
    assert_rows_equal(queries.xbrl_numeric_facts(spark, folder), expected)


def test_qualified_names(spark, folder, register):
    tag_counts = Counter(
        (f"{{{fact.namespace}}}{fact.tag}", fact.tag)
        for _, _, fact in all_facts(register)
    )
    assert_rows_equal(
        steps.clean_tag(spark, folder),
        [(*names, count) for names, count in tag_counts.items()],
    )


def test_every_file_is_rejected_or_valid(spark, folder, register):
    expected = [
        (
            url,
            register.parsed[url],
            file["filer_key"],
            file["http_status"],
            len(file["content"] or b""),
        )
        for url, file in register.files.items()
        if url not in register.reports
    ]
    assert_rows_equal(queries.xbrl_rejects(spark, folder), expected)
    assert_rows_equal(
        steps.drop_bad_documents(spark, folder), [(url,) for url in register.reports]
    )


def test_single_year(spark, folder, register):
    expected = [
        (identifier, *map(values.get, COMMON_TAGS), len(values), year)
        for (identifier, year), values in register.statements.items()
        if year == 2023
    ]
    assert_rows_equal(queries.statements_job(spark, folder), expected)


def test_year_range(spark, folder, register):
    assert_rows_equal(
        queries.statements_year_range(spark, folder),
        [c for c in register.cells if 2017 <= c[0] <= 2024],
    )


def test_wide_table_intermediate_steps(spark, odd_folder, odd_register):
    candidates = [
        (*cell, *pair)
        for cell, pairs in odd_register.candidates().items()
        for pair in pairs
    ]
    assert_rows_equal(
        steps.facts_in_year(spark, odd_folder).select(
            "Year", "identifier", "tag", "url", "value"
        ),
        candidates,
    )
    assert_rows_equal(steps.first_fact_per_tag(spark, odd_folder), odd_register.cells)
    assert_rows_equal(
        cells_of_wide(steps.statements_wide(spark, odd_folder)), odd_register.cells
    )
    assert_rows_equal(
        cells_of_wide(steps.union_fact_batches(spark, odd_folder)), odd_register.cells
    )


def test_streaming_statements(spark, folder, register):
    tags = ("Revenue", "ProfitLoss", "Assets", "Equity")
    expected = [
        (*key, *map(values.get, tags), len(values))
        for key, values in register.statements.items()
    ]
    assert_rows_equal(streams.stream_statements(spark, folder), expected)


def test_amendment_upsert(spark, folder, register):
    tags = ("ProfitLoss", "Equity", "Assets")
    expected = [
        (*metadata, len(values), *map(values.get, tags))
        for *metadata, values in register.amended_statements()
    ]
    assert_rows_equal(queries.statements_amendment_upsert(spark, folder), expected)


def test_tag_coverage(spark, folder, register):
    statements_per_year = Counter(year for _, year in register.statements)
    non_null_counts = Counter((year, tag) for year, _, tag, _ in register.cells)
    numeric_counts = Counter(
        (year, tag)
        for year, _, tag, value in register.cells
        if parse_number(value) is not None
    )
    expected = [
        (
            year,
            tag,
            non_null_counts[year, tag],
            numeric_counts[year, tag],
            non_null_counts[year, tag] / statements_per_year[year],
        )
        for year in statements_per_year
        for tag in {tag for _, tag in non_null_counts}
    ]
    assert_rows_equal(queries.tag_coverage(spark, folder), expected)


def test_conflicts(spark, folder, register):
    expected = []
    for cell, pairs in register.candidates().items():
        urls, values = zip(*pairs)
        if len(set(values)) > 1:
            expected.append(
                (
                    *cell,
                    len(values),
                    len(set(values)),
                    len(set(urls)),
                    values[0],
                    values[-1],
                )
            )
    assert_rows_equal(queries.statement_conflicts(spark, folder), expected)


def test_balance_checks(spark, folder, register):
    sum_rules = {
        "balance": ("Assets", "Equity", "Liabilities"),
        "asset_sum": ("Assets", "CurrentAssets", "NoncurrentAssets"),
    }
    expected = []
    for key, figures in register.figures.items():
        for rule, tags in sum_rules.items():
            total, first, second = (figures[tag] for tag in tags)
            if (
                None not in (total, first, second)
                and abs(total - first - second) > 1000
            ):
                expected.append((*key, rule, total - first - second))
        if (figures["Assets"] or 0) < 0:
            expected.append((*key, "negative_assets", figures["Assets"]))
        if any(
            tag in register.statements[key] and figures[tag] is None
            for tags in sum_rules.values()
            for tag in tags
        ):
            expected.append((*key, "not_a_number", None))
    assert_rows_equal(queries.balance_checks(spark, folder), expected)


def test_restatements(spark, folder, register):
    expected = []
    for (year, identifier, tag), pairs in register.candidates(years_back=1).items():
        reported = register.figures.get((identifier, year), {}).get(tag)
        restated = parse_number(pairs[0][1])
        is_restated = None not in (reported, restated) and reported != restated
        if is_restated and tag in ("Revenue", "ProfitLoss", "Assets", "Equity"):
            expected.append(
                (identifier, year, tag, reported, restated, restated - reported)
            )
    assert_rows_equal(queries.restated_comparatives(spark, folder), expected)


def test_approx_quantiles_are_within_rank_error(spark, folder, register):
    figures = defaultdict(list)
    for year, _, tag, value in register.cells:
        if parse_number(value) is not None:
            figures[year, tag].append(parse_number(value))
    rows = queries.approx_figure_quantiles(spark, folder).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(values)) for key, values in figures.items()
    )
    for year, tag, count, *estimates in rows:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count) + 1
            assert (
                estimate in sorted(figures[year, tag])[max(min_rank - 1, 0) : max_rank]
            )


@pytest.mark.usefixtures("many_tasks", "salted_joins")
def test_financial_ratios(spark, folder, register):
    roa_by_year = defaultdict(list)
    for (_, year), figures in register.figures.items():
        roa_by_year[year].append(safe_divide(figures["ProfitLoss"], figures["Assets"]))
    roa_by_year = {
        year: sorted(value for value in values if value is not None)
        for year, values in roa_by_year.items()
    }

    expected = []
    for (identifier, year), figures in register.figures.items():
        assets = figures["Assets"]
        prior_assets = register.figures.get((identifier, year - 1), {}).get("Assets")
        roa = safe_divide(figures["ProfitLoss"], assets)
        expected.append(
            (
                *(identifier, year, safe_divide(figures["Equity"], assets), roa),
                safe_divide(figures["ProfitLoss"], figures["Revenue"]),
                safe_divide(figures["CurrentAssets"], figures["CurrentLiabilities"]),
                (
                    None
                    if None in (assets, prior_assets)
                    else safe_divide(assets - prior_assets, prior_assets)
                ),
                (
                    None
                    if roa is None
                    else bisect_right(roa_by_year[year], roa) / len(roa_by_year[year])
                ),
            )
        )
    assert_rows_equal(queries.financial_ratios(spark, folder), expected)


def test_research_dataset(spark, folder, register):
    history_fields = {
        "virksomhedsstatus": "status",
        "virksomhedsform": "kortBeskrivelse",
        "hovedbranche": "branchekode",
        "beliggenhedsadresse": "kommune.kommuneKode",
    }
    expected = []
    for (identifier, year), figures in register.figures.items():
        company = register.by_identifier.get(identifier, {})
        entries = [
            entry
            for entry in items(company, "aarsbeskaeftigelse")
            if get(entry, "aar") == year
        ]
        entries.sort(key=lambda entry: instant(entry["sidstOpdateret"]) or datetime.min)
        founding_date = min(
            get_valid_start_dates(items(company, "livsforloeb")), default=None
        )
        bankruptcies = [
            item
            for item in items(company, "virksomhedsstatus")
            if get(item, "status") == "UNDER KONKURS"
        ]
        expected.append(
            (
                *(identifier, year),
                *(
                    figures[tag]
                    for tag in (
                        "Revenue",
                        "GrossProfitLoss",
                        "ProfitLoss",
                        "Assets",
                        "Equity",
                    )
                ),
                company.get("cvrNummer"),
                *(
                    get_value_as_of(company, history, path, date(year, 12, 31))
                    for history, path in history_fields.items()
                ),
                entries[-1]["antalAnsatte"] if entries else None,
                founding_date and year - founding_date.year,
                min(get_valid_start_dates(bankruptcies), default=None),
            )
        )
    assert_rows_equal(queries.research_dataset(spark, folder), expected)


def test_industry_concentration(spark, folder, register):
    markets = defaultdict(list)
    for (identifier, year), figures in register.figures.items():
        if (
            identifier in register.by_identifier
            and (figures["GrossProfitLoss"] or 0) > 0
        ):
            division = brute.division(
                register.by_identifier[identifier], date(year, 12, 31)
            )
            markets[year, division].append(
                (-figures["GrossProfitLoss"], int(identifier))
            )
    expected = []
    for market, companies in markets.items():
        total = -sum(negated_profit for negated_profit, _ in companies)
        shares = [-negated_profit / total for negated_profit, _ in sorted(companies)]
        expected.append(
            (
                *market,
                len(companies),
                total,
                sum(s * s for s in shares),
                sum(shares[:4]),
                min(companies)[1],
            )
        )
    assert_rows_equal(queries.industry_concentration(spark, folder), expected)
