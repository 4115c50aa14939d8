"""Company totals, production functions and the audit of references. The hand-written reports are made up."""

import math
from collections import Counter, defaultdict
from datetime import date
from itertools import product

import numpy as np
import pytest

from firmlake.analytics.productivity import estimate_productivity
from firmlake.analytics.references import find_broken_references
from firmlake.operators import filings, statements
from firmlake.plans.statements import read_total_cells, save_years
from firmlake.queries import statements as queries
from firmlake.sources.reports import ReportArchive
from firmlake.storage.parquet import load_table
from tests.brute_force import (
    division,
    get,
    items,
    get_report_url,
    get_headcount_by_year,
)
from tests.compare import assert_rows_equal
from tests.documents import (
    company_hits,
    make_filing,
    filing_hits,
    make_df,
    report,
    report_files,
    make_spell,
)

MEMBERS = {
    "own": "",
    "group": '<d:explicitMember dimension="x">G</d:explicitMember>',
    "part": "<d:typedMember/>",
}


def make_dimensional_report(*facts):
    contexts = "".join(
        f'<context id="{name}"><entity><identifier>1</identifier></entity>'
        f"<period><instant>2020-12-31</instant></period><scenario>{member}</scenario></context>"
        for name, member in MEMBERS.items()
    )
    values = "".join(
        f'<d:{tag} contextRef="{context}">{value}</d:{tag}>'
        for tag, context, value in facts
    )
    return f'<xbrl xmlns="http://www.xbrl.org/2003/instance" xmlns:d="urn:example:d">{contexts}{values}</xbrl>'


def test_company_totals_by_hand(spark, tmp_path):
    first = [
        ("Assets", "group", 90),
        ("Assets", "own", 9),
        ("Cash", "part", 1),
        ("Cash", "part", 2),
    ]
    first += [
        ("Equity", "group", 5),
        ("Equity", "own", 5),
        ("Revenue", "group", 70),
        ("Revenue", "own", ""),
    ]
    later = [("Revenue", "own", 7), ("Assets", "own", 8)]
    files = report_files(
        spark, a=make_dimensional_report(*first), b=make_dimensional_report(*later)
    )
    flat = filings.extract_report_columns(
        filing_hits(spark, *(make_filing("2020-12-31", url) for url in "abc"))
    )
    output = str(tmp_path)
    assert read_total_cells(spark, output).isEmpty()

    save_years(flat, ReportArchive(files), output, totals=True).raise_failures()
    assert_rows_equal(
        load_table(spark, output, "company_totals_2020"),
        [("1", "9", None, "5", "7", 2020)],
    )
    assert_rows_equal(
        load_table(spark, output, "company_totals_skipped"), [("c", "missing", 2020)]
    )
    assert_rows_equal(
        read_total_cells(spark, output).drop("Year", "identifier"),
        [
            ("Assets", "9", True, "90"),
            ("Cash", None, True, "1"),
            ("Equity", "5", False, "5"),
            ("Revenue", "7", True, "70"),
        ],
    )
    links = filings.deduplicate_report_links(filings.select_annual_reports(flat))
    assert_rows_equal(
        statements.figures(links, files, ["Cash", "Revenue"], totals=True),
        [("1", 2020, None, 7.0)],
    )


def test_company_totals(spark, folder, register):
    totals = register.totals
    expected = [
        (*row[:3], totals.get(row[:3]), totals.get(row[:3]) != row[3])
        for row in register.cells
    ]
    assert any(row[-1] for row in expected)
    assert_rows_equal(queries.statements_company_totals(spark, folder), expected)


def test_a_known_production_function_is_recovered(spark):
    def firm(key, code, heads):
        counts = [{"aar": year, "antalAnsatte": heads} for year in (2020, 2021)]
        return {
            "cvrNummer": key,
            "hovedbranche": [make_spell("2000-01-01", branchekode=code)],
            "aarsbeskaeftigelse": counts,
        }

    firms, rows, expected = [], [], []
    for key, (assets, heads) in enumerate(product((1.0, 16.0), (1, 9))):
        skill = 2.0 if key in (0, 3) else 0.5
        firms += [firm(key, "1010", heads), firm(10 + key, "2020", heads)]
        for year, prices in ((2020, 1), (2021, 3)):
            rows += [
                (str(key), year, prices * skill * assets**0.25 * heads**0.5, assets)
            ]
            rows += [(str(10 + key), year, assets, float(heads))]
            expected += [
                (key, year, "10", 8, 0.25, 0.5, skill),
                (10 + key, year, "20", 8, None, None, None),
            ]
    rows += [
        ("0", 2019, 1.0, 1.0),
        ("20", 2020, 1.0, 1.0),
        ("21", 2020, -1.0, 1.0),
        ("00", 2020, 1.0, 1.0),
    ]
    hits = company_hits(spark, *firms, *firms, firm(20, "1010", 0), firm(21, "1010", 1))
    assert_rows_equal(
        estimate_productivity(
            make_df(spark, rows, "identifier", "Year", "GrossProfitLoss", "Assets"),
            hits,
        ),
        expected,
    )


def test_productivity(spark, folder, register):
    peers = defaultdict(lambda: defaultdict(dict))
    for (identifier, year), figures in register.figures.items():
        if company := register.by_identifier.get(identifier):
            inputs = (
                figures["GrossProfitLoss"],
                figures["Assets"],
                get_headcount_by_year(company).get(year),
            )
            if all((value or 0) > 0 for value in inputs):
                peers[division(company, date(year, 12, 31))][year][
                    int(identifier), year
                ] = np.log(inputs)

    expected = {}
    for name, years in peers.items():
        centred = {
            key: own[key] - np.mean([*own.values()], axis=0)
            for own in years.values()
            for key in own
        }
        outputs, inputs = np.split(np.array([*centred.values()]), [1], axis=1)
        fitted = np.linalg.lstsq(inputs, outputs[:, 0])[0]
        can_tell = (inputs**2).mean(axis=0).min() >= 1e-9 and np.corrcoef(inputs.T)[
            0, 1
        ] ** 2 <= 0.9999
        for key, (output, *used) in centred.items():
            estimates = (*fitted, math.exp(output - fitted @ used))
            expected[*key, name, len(centred)] = (
                pytest.approx(estimates) if can_tell else (None,) * 3
            )
    rows = queries.company_productivity(spark, folder).collect()
    assert len(rows) == len(expected)
    assert {row[:4]: row[4:] for row in rows} == expected


def test_broken_references_by_hand(spark):
    relations = [{"deltager": {"forretningsnoegle": key}} for key in (1, 7, 7, None)]
    hits = company_hits(
        spark, *({"cvrNummer": key, "deltagerRelation": relations} for key in (1, 1, 2))
    )
    filed = [
        ("junk", "a", 2),
        ("2020-12-31", "a", 1),
        ("2020-12-31", "b", 1),
        ("2020-12-31", "gone", 9),
    ]
    raw = filing_hits(
        spark, *(make_filing(ends, url, cvrNummer=key) for ends, url, key in filed)
    )
    unused = '<context id="x"><entity><identifier>2</identifier></entity><period/></context></xbrl>'
    first, padded = (
        report(identifier, "2020-12-31", Cash="1") for identifier in ("1", "01")
    )
    files = report_files(spark, a=first.replace("</xbrl>", unused), b=padded)
    assert_rows_equal(
        find_broken_references(hits, raw, files.union(files)),
        [
            ("unknown_filer", "9", 1),
            ("unknown_participant", "7", 2),
            ("unknown_identifier", "01", 1),
            ("filer_mismatch", "a", 1),
            ("filer_mismatch", "b", 1),
        ],
    )


def test_broken_references(spark, folder, register):
    found = Counter(
        ("unknown_identifier", identifier) for identifier, _ in register.statements
    )
    for company in register.companies.values():
        named = {
            get(relation, "deltager.forretningsnoegle")
            for relation in items(company, "deltagerRelation")
        }
        found.update(("unknown_participant", str(key)) for key in named - {None})
    for hit in register.current_filings.values():
        if (filer := get(hit, "_source.cvrNummer", int)) is not None:
            found["unknown_filer", str(filer)] += 1
            parsed = register.reports.get(get_report_url(hit))
            if parsed and all(
                fact.context.identifier != str(filer) for fact in parsed.facts
            ):
                found["filer_mismatch", get_report_url(hit)] += 1
    expected = [
        (*key, count)
        for key, count in found.items()
        if key[1] not in register.by_identifier
    ]
    assert_rows_equal(queries.dataset_link_audit(spark, folder), expected)
