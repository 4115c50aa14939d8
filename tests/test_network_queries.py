"""Check ownership and officer network queries against the brute-force reference implementation."""

from collections import defaultdict
from datetime import date

from firmlake.queries import companies as queries
from tests import graphs
from tests.brute_force import division, parse_number, get_roles_as_of
from tests.compare import assert_rows_equal

AS_OF_DATE = date(2024, 12, 31)


def get_stakes(register):
    """Return (holder, company number, share) tuples sorted by ascending share."""
    stakes = [
        (holder, key, parse_number(value))
        for key, company in register.companies.items()
        for holder, _, attribute_type, value in get_roles_as_of(company, AS_OF_DATE)
        if attribute_type == "EJERANDEL_PROCENT" and 0 < (parse_number(value) or 0) <= 1
    ]
    return sorted(stakes, key=lambda stake: stake[2])


def get_company_stakes(register):
    shares_by_edge = {
        (holder["forretningsnoegle"], key): share
        for holder, key, share in get_stakes(register)
    }
    return {
        (src, dst): share
        for (src, dst), share in shares_by_edge.items()
        if src in register.companies and src != dst
    }


def test_ownership_groups(spark, folder, register):
    edges = [*get_company_stakes(register), *((key, key) for key in register.companies)]
    assert_rows_equal(queries.ownership_groups(spark, folder), graphs.groups(edges))


def test_ownership_rings(spark, folder, register):
    assert_rows_equal(
        queries.ownership_rings(spark, folder),
        graphs.rings(get_company_stakes(register)),
    )


def test_ultimate_parents(spark, folder, register):
    stakes_ascending = sorted(
        get_company_stakes(register).items(), key=lambda stake: (stake[1], -stake[0][0])
    )
    parents = {dst: src for (src, dst), share in stakes_ascending if share > 0.5}
    expected = [
        (key, parents.get(key), *graphs.find_root(parents, key))
        for key in register.companies
    ]
    assert_rows_equal(queries.ultimate_parents(spark, folder), expected)


def test_beneficial_owners(spark, folder, register):
    person_stakes, company_stakes = {}, {}
    for holder, key, share in get_stakes(register):
        if holder["enhedstype"] == "PERSON":
            person_stakes[holder["enhedsNummer"], key] = share
        elif holder["forretningsnoegle"] != key:
            company_stakes[holder["forretningsnoegle"], key] = share
    expected = [
        (key, person, *rest)
        for person, key, *rest in graphs.sum_walk_weights(
            person_stakes, company_stakes, 20
        )
    ]
    assert_rows_equal(
        queries.beneficial_owners(spark, folder),
        [row for row in expected if round(row[2], 9) > 0.25],
    )


def test_centrality(spark, folder, register):
    officer_edges = {
        (("company", key), ("officer", holder["enhedsNummer"]))
        for key, company in register.companies.items()
        for holder, org_type, attribute_type, _ in get_roles_as_of(company, AS_OF_DATE)
        if (org_type, attribute_type) == ("LEDELSESORGAN", "FUNKTION")
    }
    expected = [
        (*node, degree, score)
        for node, degree, score in graphs.page_rank(officer_edges)
    ]
    assert_rows_equal(queries.officer_network_centrality(spark, folder), expected)


def test_approx_distinct_participants_is_within_five_percent(spark, folder, register):
    participants_by_group = defaultdict(set)
    for company in register.companies.values():
        for as_of_date in (date(year, 12, 31) for year in range(2015, 2025)):
            for holder, *_ in get_roles_as_of(company, as_of_date):
                participants_by_group[
                    as_of_date.year, division(company, as_of_date)
                ].add(holder["enhedsNummer"])
                participants_by_group[as_of_date.year, "all"].add(
                    holder["enhedsNummer"]
                )
    rows = queries.approx_distinct_participants(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(participants_by_group)
    for year, name, estimate in rows:
        assert abs(estimate - len(participants_by_group[year, name])) <= max(
            2, 0.05 * len(participants_by_group[year, name])
        )
