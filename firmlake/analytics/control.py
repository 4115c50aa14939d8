"""Majority ownership over time: changes of control and aggregated group accounts.

Stakes are not summed, and self-ownership is ignored. When majority stakes overlap in time, the largest controls, with
ties broken by the lowest owner id.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.analytics.finance import RESEARCH_FIGURES
from firmlake.functions import company
from firmlake.functions.nested import let, pair_with_previous
from firmlake.functions.spells import spells_active_on
from firmlake.functions.values import number
from firmlake.graph.forest import find_roots_by_period
from firmlake.operators.companies import get_current_companies
from firmlake.operators.joins import LookupTable
from firmlake.storage.scratch import stage


def _majority_stakes() -> Column:
    """Return stakes above 50%, excluding self-ownership, with ``participant``, ``business_key`` and ``share``.

    Open-ended stakes end on ``date.max``.
    """

    def to_stake(role: Column) -> Column:
        fields = (
            role[name].alias(name) for name in ("participant", "business_key", "starts")
        )
        ends = F.coalesce(role["ends"], F.lit(date.max))
        return F.struct(
            *fields, ends.alias("ends"), number(role["value"]).alias("share")
        )

    def is_controlling(stake: Column) -> Column:
        is_self_owned = stake["business_key"].eqNullSafe(company.field("cvrNummer"))
        return (stake["share"] > 0.5) & (stake["share"] <= 1) & ~is_self_owned

    return F.filter(F.transform(company.owner_roles(), to_stake), is_controlling)


def _control_claim(
    starts: Column, ends: Column, share: Column, owner: Column
) -> Column:
    """Build a struct for a stake over an integer interval. Among overlapping stakes, the lowest ``claim`` controls."""
    claim = F.struct((-share).alias("weakness"), owner.alias("owner"))
    return F.struct(starts.alias("starts"), ends.alias("ends"), claim.alias("claim"))


def _split_control_periods(claims: Column, *extra_boundaries: int) -> Column:
    """Split the timeline at claim boundaries and ``extra_boundaries``, with any controlling ``claim`` per period."""

    def split_periods(bound_claims: Column) -> Column:
        def to_period(pair: Column) -> Column:
            claim = F.array_min(spells_active_on(bound_claims, pair["before"])["claim"])
            return F.struct(
                pair["before"].alias("starts"),
                (pair["after"] - 1).alias("ends"),
                claim.alias("claim"),
            )

        boundaries = F.concat(
            F.lit(list(extra_boundaries)),
            bound_claims["starts"],
            F.transform(bound_claims["ends"], lambda ends: ends + 1),
        )
        pairs = pair_with_previous(F.sort_array(F.array_distinct(boundaries)))
        return F.transform(
            F.filter(pairs, lambda pair: pair["before"].isNotNull()), to_period
        )

    return let(claims, split_periods)


def control_changes(hits: DataFrame) -> DataFrame:
    """Return each date on which control of a company passes to a different owner.

    Neither the first owner nor the same owner returning after a gap counts as a change. ``gap_days`` is the number of
    days without a controlling owner, and staff counts are for the years before and after the change. Changes are
    computed with array functions within each company's row.
    """

    def to_epoch_day_claim(stake: Column) -> Column:
        return _control_claim(
            F.unix_date(stake["starts"]),
            F.unix_date(stake["ends"]),
            stake["share"],
            stake["participant"],
        )

    def get_staff(year_offset: int) -> Column:
        return company.employment_for_year(
            "employment", F.year("changed_on") + year_offset
        )["staff"]

    companies = get_current_companies(
        hits, stakes=_majority_stakes(), employment=company.employment()
    )
    control_periods = F.filter(
        _split_control_periods(F.transform("stakes", to_epoch_day_claim)),
        lambda period: period["claim"].isNotNull(),
    )
    return (
        companies.select(
            "cvrNummer", "employment", F.inline(pair_with_previous(control_periods))
        )
        .filter("before.claim.owner != after.claim.owner")
        .withColumn("changed_on", F.date_from_unix_date("after.starts"))
        .select(
            "cvrNummer",
            "changed_on",
            F.col("before.claim.owner").alias("old_owner"),
            F.col("after.claim.owner").alias("new_owner"),
            F.expr("-after.claim.weakness AS share"),
            F.expr("after.starts - before.ends - 1 AS gap_days"),
            get_staff(-1).alias("staff_before"),
            get_staff(1).alias("staff_after"),
        )
    )


def _parent_year_ranges(companies: DataFrame) -> DataFrame:
    """Return the registered ``parent`` as of 31 December, by year range, for each company that ever has one."""
    stakes = companies.select(F.col("cvrNummer").alias("node"), F.inline("stakes"))
    corporate_stakes = LookupTable(
        companies.selectExpr("cvrNummer AS business_key"), ["business_key"]
    ).onto(stakes, "left_semi")
    first_year = F.year("starts")
    last_year = F.year(F.date_add("ends", 1)) - 1
    claims = F.collect_list(
        _control_claim(first_year, last_year, F.col("share"), F.col("business_key"))
    )
    company_claims = (
        corporate_stakes.filter(first_year <= last_year)
        .groupBy("node")
        .agg(claims.alias("claims"))
    )
    periods = company_claims.select(
        "node",
        F.inline(
            _split_control_periods(F.col("claims"), date.min.year, date.max.year + 1)
        ),
    )
    return periods.selectExpr("node", "starts", "ends", "claim.owner AS parent")


def _company_years(companies: DataFrame, totals: DataFrame) -> DataFrame:
    """Return one row per company and ``year`` with a staff count or a statement."""
    staff = companies.select("cvrNummer", F.inline("employment")).select(
        "cvrNummer", "period.year", "staff"
    )
    valid_staff = staff.filter(
        F.col("staff").isNotNull() & F.col("year").between(date.min.year, date.max.year)
    )
    matched_totals = totals.join(
        companies.selectExpr("cvrNummer", "string(cvrNummer) AS identifier"),
        "identifier",
    )
    return valid_staff.join(
        matched_totals.withColumnRenamed("Year", "year"), ["cvrNummer", "year"], "full"
    )


def aggregate_group_accounts(totals: DataFrame, hits: DataFrame) -> DataFrame:
    """Sum staff and the figures in ``totals`` by year and ultimate parent.

    A company is included in full, regardless of ownership share, in each year with a staff count or a statement. There
    are no intercompany eliminations. Ownership chains may pass through companies with no data for the year, and chains
    that lead into a cycle produce no group.
    """
    companies = stage(
        get_current_companies(
            hits, stakes=_majority_stakes(), employment=company.employment()
        )
    )
    roots = find_roots_by_period(_parent_year_ranges(companies))
    return (
        _company_years(companies, totals)
        .join(
            roots, F.expr("node = cvrNummer AND year BETWEEN starts AND ends"), "left"
        )
        .withColumn("ultimate_parent", F.expr("if(node IS NULL, cvrNummer, top)"))
        .filter("ultimate_parent IS NOT NULL")
        .groupBy("year", "ultimate_parent")
        .agg(
            F.count("*").alias("companies"),
            F.count("identifier").alias("statements"),
            F.sum("staff").alias("staff"),
            *(F.sum(tag).alias(name) for tag, name in RESEARCH_FIGURES.items()),
        )
    )
