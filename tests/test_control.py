"""Test control changes and group accounts against hand-computed and brute-force results. Companies are synthetic."""

from collections import defaultdict
from datetime import date, timedelta

from firmlake.analytics import control
from firmlake.analytics.finance import RESEARCH_FIGURES
from firmlake.queries import companies, statements
from tests import graphs
from tests.brute_force import (
    parse_date,
    get,
    parse_number,
    get_roles_as_of,
    get_headcount_by_year,
)
from tests.compare import assert_rows_equal
from tests.documents import company_hits, make_df, make_spell


def make_owner(owner_id, share, valid_from, valid_to=None):
    attribute = {
        "type": "EJERANDEL_PROCENT",
        "vaerdier": [make_spell(valid_from, valid_to, vaerdi=str(share))],
    }
    owner = {"enhedsNummer": owner_id, "forretningsnoegle": owner_id}
    return {
        "deltager": owner,
        "organisationer": [{"medlemsData": [{"attributter": [attribute]}]}],
    }


def make_company(cvr, *owners, staff=None):
    employment = [
        {"aar": year, "antalAnsatte": headcount}
        for year, headcount in (staff or {}).items()
    ]
    return {
        "cvrNummer": cvr,
        "deltagerRelation": list(owners),
        "aarsbeskaeftigelse": employment,
    }


def get_majority_stakes(cvr, company, as_of):
    stakes = [
        (owner, parse_number(value))
        for owner, _, attribute_type, value in get_roles_as_of(company, as_of)
        if attribute_type == "EJERANDEL_PROCENT"
    ]
    return [
        (owner, share)
        for owner, share in stakes
        if 0.5 < (share or 0) <= 1 and owner["forretningsnoegle"] != cvr
    ]


def days_in(value):
    """Recursively collect the start date and the day after the end date of every validity period."""
    if isinstance(value, list):
        return set().union(*map(days_in, value))
    if not isinstance(value, dict):
        return set()
    valid_from = parse_date(get(value, "gyldigFra"))
    valid_to = parse_date(get(value, "gyldigTil"))
    return (
        {
            valid_from,
            valid_to + timedelta(1) if valid_to and valid_to < date.max else None,
        }
        - {None}
    ) | days_in([*value.values()])


def test_control_changes_match_hand_computed_results(spark):
    acquired_company = make_company(
        1,
        make_owner(10, 0.6, "2010-01-01", "2011-12-31"),
        make_owner(10, 0.6, "2012-06-01", "2014-12-31"),
        *[
            make_owner(20, 0.7, "2015-01-11", "9999-12-31"),
            make_owner(20, 0.6, "2015-01-11"),
        ]
        * 2,
        make_owner(15, 0.7, "2016-03-01", "2016-03-31"),
        make_owner(1, 1, "2017-01-01"),
        *[make_owner(5, 0.5, "2018-01-01")] * 2,
        staff={2014: 8, 2016: 3},
    )
    assert_rows_equal(
        control.control_changes(
            company_hits(
                spark,
                acquired_company,
                make_company(2),
                make_company(3, make_owner(1, 1, "2020-01-01")),
            )
        ),
        [
            (1, date(2015, 1, 11), 10, 20, 0.7, 10, 8, 3),
            (1, date(2016, 3, 1), 20, 15, 0.7, 0, None, None),
            (1, date(2016, 4, 1), 15, 20, 0.7, 0, None, None),
        ],
    )


def test_control_changes_match_brute_force(spark, folder, register):
    expected = []
    for cvr, company in register.companies.items():
        previous_owner = gap_start = None
        for as_of in sorted(days_in(company["deltagerRelation"])):
            candidates = [
                (-share, owner["enhedsNummer"])
                for owner, share in get_majority_stakes(cvr, company, as_of)
            ]
            if not candidates:
                gap_start = gap_start or as_of
                continue
            negated_share, new_owner = min(candidates)
            if previous_owner not in (None, new_owner):
                headcounts = [
                    get_headcount_by_year(company).get(as_of.year + offset)
                    for offset in (-1, 1)
                ]
                expected.append(
                    (
                        cvr,
                        as_of,
                        previous_owner,
                        new_owner,
                        -negated_share,
                        (as_of - (gap_start or as_of)).days,
                        *headcounts,
                    )
                )
            previous_owner, gap_start = new_owner, None
    assert_rows_equal(companies.control_changes(spark, folder), expected)


def test_group_accounts_use_year_end_ownership(spark, salted_joins):
    headcounts = {2019: 1, 2020: 1, 2021: 1, 10_000: 5}
    ownership_chain = [
        make_company(cvr, make_owner(cvr + 1, 1, "2000-01-01"))
        for cvr in range(100, 120)
    ]
    acquired_company = make_company(
        1,
        make_owner(100, 0.6, "2019-12-31", "2020-12-30"),
        make_owner(2, 0.6, "2020-12-31"),
        staff=headcounts,
    )
    buyer = make_company(
        2,
        make_owner(999, 1, "2000-01-01"),
        make_owner(1, 0.6, "2021-01-01"),
        staff=headcounts,
    )
    rows = [("1", 2020, 5.0), ("2", 2020, 7.0), ("02", 2020, 9.0), ("1", 2018, None)]
    totals_df = make_df(
        spark,
        [(*row, *[1.0] * 4) for row in rows],
        "identifier",
        "Year",
        *RESEARCH_FIGURES,
    )
    groups_df = control.aggregate_group_accounts(
        totals_df,
        company_hits(
            spark, acquired_company, buyer, *ownership_chain, make_company(120)
        ),
    )
    assert_rows_equal(
        groups_df.select(groups_df.columns[:6]),
        [
            (2018, 1, 1, 1, None, None),
            (2019, 120, 1, 0, 1, None),
            (2019, 2, 1, 0, 1, None),
            (2020, 2, 2, 2, 2, 12.0),
        ],
    )


def test_group_accounts_match_brute_force(spark, folder, register):
    def get_parents(as_of):
        candidates = [
            (share, -owner["forretningsnoegle"], cvr)
            for cvr, company in register.companies.items()
            for owner, share in get_majority_stakes(cvr, company, as_of)
            if owner["forretningsnoegle"] in register.companies
        ]
        return {
            cvr: -negated_owner_cvr for _, negated_owner_cvr, cvr in sorted(candidates)
        }

    def sum_non_null(values):
        non_null = [value for value in values if value is not None]
        return sum(non_null) if non_null else None

    headcounts = {
        cvr: get_headcount_by_year(company)
        for cvr, company in register.companies.items()
    }
    years = {year for by_year in headcounts.values() for year in by_year} | {
        year for _, year in register.statements
    }
    rows_by_group = defaultdict(list)
    for year in years & set(range(1, 10_000)):
        parents = get_parents(date(year, 12, 31))
        for cvr in register.companies:
            has_statement = (str(cvr), year) in register.statements
            if has_statement or headcounts[cvr].get(year) is not None:
                figures = [
                    parse_number(register.totals.get((year, str(cvr), tag)))
                    for tag in RESEARCH_FIGURES
                ]
                rows_by_group[year, graphs.find_root(parents, cvr)[0]].append(
                    (1, int(has_statement), headcounts[cvr].get(year), *figures)
                )
    expected = [
        (*group, *map(sum_non_null, zip(*rows)))
        for group, rows in rows_by_group.items()
        if group[1] is not None
    ]
    assert_rows_equal(statements.group_accounts(spark, folder), expected)
