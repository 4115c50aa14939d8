"""Test the research tables against hand-calculated results for a synthetic register of three companies.

Company 1 grows, relocates and goes bankrupt. Its manager then founds company 2 under the same name, and also sits on
the board of company 3, which was registered at the same address.
"""

from datetime import date, datetime

import pytest

from firmlake.queries.catalog import all_queries
from tests.compare import assert_rows_equal
from tests.documents import company_hits, make_filing, filing_hits, make_spell

MANAGER, CHAIR = 70, 80


def address(valid_from, valid_to, address_id, municipality):
    return make_spell(
        valid_from,
        valid_to,
        adresseId=address_id,
        vejnavn=address_id,
        postnummer=1000,
        kommune={"kommuneKode": municipality},
    )


def make_officer(participant_id, *roles):
    attribute = {
        "type": "FUNKTION",
        "vaerdier": [make_spell(*dates, vaerdi=title) for title, *dates in roles],
    }
    organisation = {
        "hovedtype": "LEDELSESORGAN",
        "medlemsData": [{"attributter": [attribute]}],
    }
    return {
        "deltager": {"enhedsNummer": participant_id},
        "organisationer": [organisation],
    }


def make_employment_entry(employee_count, year, **period):
    return {
        "aar": year,
        "antalAnsatte": employee_count,
        "antalAarsvaerk": employee_count / 2,
        **period,
    }


def view(name, status=None):
    return {"nyesteNavn": {"navn": name}, "sammensatStatus": status}


CAPITAL = [
    ("2019-01-01", "100"),
    ("2020-01-01", "100.0"),
    ("2021-01-01", "500"),
    ("2021-01-01", "40"),
]
FIRST_COMPANY_OLD_VERSION = {
    "cvrNummer": 1,
    "sidstOpdateret": "2020-01-01T00:00:00Z",
    "virksomhedMetadata": view("Nord", "NORMAL"),
}
FIRST_COMPANY = {
    "cvrNummer": 1,
    "sidstOpdateret": "2024-01-01T01:00:00+01:00",
    "virksomhedMetadata": view("Nord", "UNDER KONKURS"),
    "livsforloeb": [make_spell("2019-01-01", "2023-06-30")],
    "navne": [
        make_spell("2019-01-01", "2020-06-30", navn="Syd"),
        make_spell("2020-07-04", navn="Nord"),
        make_spell(None, navn="?"),
    ],
    "virksomhedsstatus": [
        make_spell("2019-01-01", status="NORMAL"),
        make_spell("2023-01-01", status="UNDER KONKURS"),
    ],
    "virksomhedsform": [make_spell("2019-01-01", kortBeskrivelse="ApS")],
    "hovedbranche": [make_spell("2019-01-01", branchekode="410000")],
    "beliggenhedsadresse": [
        address("2019-01-01", "2021-12-31", "hub", 101),
        address("2022-01-01", None, "farm", 147),
    ],
    "aarsbeskaeftigelse": [
        make_employment_entry(10, 2019),
        make_employment_entry(99, 2020),
        make_employment_entry(8, 2020),
        make_employment_entry(80, 2022),
    ],
    "attributter": [
        {
            "type": "KAPITAL",
            "vaerdier": [
                make_spell(valid_from, vaerdi=amount) for valid_from, amount in CAPITAL
            ],
        }
    ],
    "deltagerRelation": [
        make_officer(
            MANAGER,
            ("DIREKTØR", "2019-01-01", "2020-12-31"),
            ("FORMAND", "2021-01-01", "2023-01-01"),
        )
    ],
}
SECOND_COMPANY = {
    "cvrNummer": 2,
    "virksomhedMetadata": view("N-O-R-D", "NORMAL"),
    "livsforloeb": [make_spell("2024-01-01")],
    "hovedbranche": [make_spell("2024-01-01", branchekode="410000")],
    "beliggenhedsadresse": [address("2021-12-31", None, "hub", 101)],
    "aarsbeskaeftigelse": [make_employment_entry(4, 2024)],
    "kvartalsbeskaeftigelse": [
        make_employment_entry(3, 2024, kvartal=1),
        make_employment_entry(9, 2024, kvartal=2),
    ],
    "maanedsbeskaeftigelse": [
        make_employment_entry(month, 2024, maaned=month)
        for month in (1, 2, 3, 4, 5, 6, 7, 13)
    ],
    "telefonNummer": [
        make_spell("2024-01-01", kontaktoplysning="made-up number", hemmelig=True)
    ],
    "elektroniskPost": [make_spell("2024-01-01", kontaktoplysning="post@example.com")],
    "deltagerRelation": [make_officer(MANAGER, ("DIREKTØR", "2024-01-01"))],
}
THIRD_COMPANY = {
    "cvrNummer": 3,
    "beliggenhedsadresse": [address("2021-06-01", "2022-06-01", "hub", 101)],
    "deltagerRelation": [
        make_officer(MANAGER, ("MEDLEM", "2024-12-31")),
        make_officer(CHAIR, ("FORMAND", "2020-01-01")),
    ],
}
FILINGS = [
    make_filing(
        "2020-12-31",
        "a.xml",
        cvrNummer=1,
        offentliggoerelsesTidspunkt="2021-01-11T00:30:00+01:00",
    ),
    make_filing(
        "2020-12-31",
        "b.xml",
        cvrNummer=3,
        offentliggoerelsesTidspunkt="2021-01-31T12:00:00Z",
    ),
]

IN_TOWN = ("NORMAL", "ApS", "410000", 101)
ON_FARM = ("NORMAL", "ApS", "410000", 147)
EXPECTED = {
    "active_companies": [(2, "N-O-R-D", *[None] * 7, "post@example.com")],
    "company_snapshot_as_of": [
        (1, "Syd", "NORMAL", "ApS", "410000", "hub", 1000, 101, 1)
    ],
    "company_year_panel": [
        (1, 2019, *IN_TOWN, 0, 10, 5.0, 10),
        (1, 2020, *IN_TOWN, 1, 8, 4.0, 8),
        (1, 2021, *IN_TOWN, 2, None, None, 8),
        (1, 2022, *ON_FARM, 3, 80, 40.0, 80),
        (2, 2024, None, None, "410000", 101, 0, 4, 2.0, 4),
    ],
    "company_state_timeline": [
        (1, date(2019, 1, 1), date(2021, 12, 31), *IN_TOWN),
        (1, date(2022, 1, 1), date(2022, 12, 31), *ON_FARM),
        (1, date(2023, 1, 1), None, "UNDER KONKURS", *ON_FARM[1:]),
        (2, date(2021, 12, 31), date(2023, 12, 31), None, None, None, 101),
        (2, date(2024, 1, 1), None, None, None, "410000", 101),
        (3, date(2021, 6, 1), date(2022, 6, 1), None, None, None, 101),
    ],
    "status_transitions": [("NORMAL", "UNDER KONKURS", 1, 1, 1.0, 1461.0)],
    "relocation_flows": [(2022, 101, 147, 1, 1, 80)],
    "capital_changes": [
        (1, date(2019, 1, 1), 100.0, None, "initial"),
        (1, date(2021, 1, 1), 40.0, 100.0, "reduction"),
    ],
    "company_version_changes": [
        (1, datetime(2024, 1, 1), "status", "NORMAL", "UNDER KONKURS")
    ],
    "history_quality": [
        (1, "navne", 1, "gap", date(2020, 7, 4), 3),
        (1, "navne", 2, "no_start", None, None),
        (1, "virksomhedsstatus", 1, "overlap", date(2023, 1, 1), None),
    ],
    "latest_view_check": [
        (1, "legal_form", None, "ApS"),
        (1, "industry", None, "410000"),
        (1, "address", None, "farm"),
        (2, "name", "N-O-R-D", None),
        (2, "status", "NORMAL", None),
        (2, "industry", None, "410000"),
        (2, "address", None, "hub"),
        (3, "address", None, "hub"),
    ],
    "business_demography": [
        (2019, "41", 1, 0, 0, 1),
        *((year, "41", 0, 0, 0, 1) for year in (2020, 2021, 2022)),
        (2023, "41", 0, 1, 1, 0),
        (2024, "41", 1, 0, 0, 1),
    ],
    "cohort_survival": [
        *((2019, age, 1, 0, 0, 1.0) for age in range(4)),
        (2019, 4, 1, 1, 0, 0.0),
        (2024, 0, 1, 0, 0, 1.0),
        (2024, 1, 1, 0, 1, 1.0),
    ],
    "employment_totals": [
        (year, division, area, 1, employee_count, employee_count / 2)
        for year, municipality, employee_count in (
            (2019, "101", 10),
            (2020, "101", 8),
            (2022, "147", 80),
            (2024, "101", 4),
        )
        for division in ("41", "all")
        for area in (municipality, "all")
    ],
    "employment_reconciliation": [
        (2, 2024, 1, 3, 3, 2.0, "agrees"),
        (2, 2024, 2, 9, 3, 5.0, "differs"),
        (2, 2024, 3, None, 1, 7.0, "incomplete"),
    ],
    "job_flows": [
        (2019, "entry", 1, 10, 0, 10),
        (2020, "continuing", 1, 0, 2, -2),
        (2023, "exit", 1, 0, 80, -80),
        (2024, "entry", 1, 4, 0, 4),
    ],
    "high_growth_companies": [(1, 2022, 10, 80, 1.0, 1)],
    "filing_delays": [(2020, False, 2, 2, 20.5, 10, 31)],
    "missing_annual_reports": [
        (1, 2019, "ApS", None),
        (1, 2021, "ApS", 2020),
        (1, 2022, "ApS", 2020),
    ],
    "similar_company_names": [(1, 2, 1.0)],
    "address_hubs": [("hub", 3, date(2021, 12, 31), 3)],
    "officer_tenures": [
        (1, MANAGER, date(2019, 1, 1), date(2023, 1, 1), 2),
        (2, MANAGER, date(2024, 1, 1), None, 1),
        (3, MANAGER, date(2024, 12, 31), None, 1),
        (3, CHAIR, date(2020, 1, 1), None, 1),
    ],
    "board_interlocks": [(2, 3, 1, 0.5)],
    "frequent_participants": [(MANAGER, 3), (CHAIR, 1)],
    "bankruptcy_successors": [(1, 2, 365, 1, True)],
}


@pytest.fixture(scope="module")
def three_companies(spark, tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("three")
    company_hits(
        spark,
        FIRST_COMPANY,
        SECOND_COMPANY,
        THIRD_COMPANY,
        FIRST_COMPANY_OLD_VERSION,
        THIRD_COMPANY,
    ).write.parquet(f"{landing_dir}/company_hits.parquet")
    filing_hits(spark, *FILINGS).write.parquet(f"{landing_dir}/filing_hits.parquet")
    return str(landing_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, three_companies, name):
    assert_rows_equal(all_queries()[name](spark, three_companies), EXPECTED[name])
