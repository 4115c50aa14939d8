"""Research tables and data quality checks derived from the company documents."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from firmlake.analytics import (
    changes,
    control,
    demography,
    employment,
    linkage,
    participants,
    quality,
    states,
)
from firmlake.analytics.ownership import Ownership
from firmlake.queries.defaults import SNAPSHOT_DAY, STUDY_END, STUDY_YEARS
from firmlake.sources.landing import read_table
from firmlake.storage.parquet import save_table
from firmlake.storage.scratch import new_folder


def _read_company_hits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "company_hits")


def active_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Save all active companies with every main-table field, and return their latest details."""
    active_df = save_table(
        states.active_companies(_read_company_hits(spark, folder)),
        new_folder(spark, "active"),
        "active_companies",
    )
    return active_df.select(
        *("cvrNummer", "name", "legal_form", "industry_code", "municipality_code"),
        *("employees", "founded", "advertising_protected", "phone", "email"),
    )


def company_snapshot_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return a snapshot of the register as of 30 June 2020."""
    return states.build_snapshot(_read_company_hits(spark, folder), SNAPSHOT_DAY)


def company_year_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Save and return one row per company and year from 2015 to 2024."""
    panel_df = states.build_year_panel(_read_company_hits(spark, folder), STUDY_YEARS)
    return save_table(
        panel_df,
        new_folder(spark, "company-years"),
        "company_years",
        partition_by="year",
    )


def company_state_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Combine status, legal form, industry and municipality into one timeline per company."""
    return states.build_timeline(_read_company_hits(spark, folder))


def company_version_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the changes between consecutive downloaded versions of each company."""
    return changes.version_changes(_read_company_hits(spark, folder))


def capital_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return share capital increases and reductions."""
    return changes.capital_changes(_read_company_hits(spark, folder))


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return company status transitions and their durations."""
    return changes.status_transitions(_read_company_hits(spark, folder))


def relocation_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the yearly flows of companies and jobs between municipalities."""
    return changes.relocation_flows(_read_company_hits(spark, folder))


def history_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing dates, reversed periods, overlaps and gaps in the histories that should have one value at a time."""
    return quality.find_spell_anomalies(_read_company_hits(spark, folder))


def latest_view_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find mismatches between the server's latest view and the company's history."""
    return quality.find_stale_latest_views(_read_company_hits(spark, folder))


def employment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile quarterly head counts against the monthly ones."""
    return quality.reconcile_employment(_read_company_hits(spark, folder))


def business_demography(spark: SparkSession, folder: str) -> DataFrame:
    """Return company births, closures, bankruptcies and stock by industry division, from 2015 to 2024."""
    return demography.births_and_closures(
        _read_company_hits(spark, folder), STUDY_YEARS
    )


def cohort_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Return survival curves by birth-year cohort, observed until the end of 2024."""
    return demography.cohort_survival(_read_company_hits(spark, folder), STUDY_END)


def address_hubs(spark: SparkSession, folder: str) -> DataFrame:
    """Find addresses that have been shared by three or more companies at the same time."""
    return demography.address_hubs(_read_company_hits(spark, folder), at_least=3)


def employment_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate yearly employment by industry division and municipality, with subtotals."""
    return employment.totals(_read_company_hits(spark, folder))


def job_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Return job creation and destruction from 2016 to 2024."""
    return employment.job_flows(_read_company_hits(spark, folder), STUDY_YEARS[1:])


def high_growth_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Find companies whose head count grew by more than 20% a year over three years."""
    return employment.find_high_growth_companies(_read_company_hits(spark, folder))


def officer_tenures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the continuous tenures of managers and board members."""
    return participants.officer_tenures(_read_company_hits(spark, folder))


def board_interlocks(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of companies that shared an officer at the end of 2024."""
    return participants.board_interlocks(_read_company_hits(spark, folder), STUDY_END)


def officer_network_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute PageRank on the network of management positions at the end of 2024."""
    return participants.network_centrality(_read_company_hits(spark, folder), STUDY_END)


def bankruptcy_successors(spark: SparkSession, folder: str) -> DataFrame:
    """Find companies that a bankrupt company's officers started within a year."""
    return participants.bankruptcy_successors(_read_company_hits(spark, folder))


def approx_distinct_participants(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct participants per industry division, from 2015 to 2024."""
    return participants.estimate_distinct_participants(
        _read_company_hits(spark, folder), STUDY_YEARS
    )


def frequent_participants(spark: SparkSession, folder: str) -> DataFrame:
    """Find participants, such as large auditors and funds, that are listed by at least 0.4% of all companies."""
    return participants.frequent_participants(
        _read_company_hits(spark, folder), Decimal("0.004")
    )


def similar_company_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of companies with near-duplicate names."""
    return linkage.find_similar_names(_read_company_hits(spark, folder))


def ownership_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return the groups of companies connected through ownership at the end of 2024."""
    return Ownership(_read_company_hits(spark, folder), STUDY_END).groups()


def ownership_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Find companies in ownership cycles at the end of 2024."""
    return Ownership(_read_company_hits(spark, folder), STUDY_END).rings()


def ultimate_parents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each company's ultimate parent by majority ownership at the end of 2024."""
    return Ownership(_read_company_hits(spark, folder), STUDY_END).ultimate_parents()


def beneficial_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Find individuals who owned over 25% of a company at the end of 2024, directly or through other companies."""
    return Ownership(_read_company_hits(spark, folder), STUDY_END).beneficial_owners()


def control_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each date on which a company's majority owner changed, with its head count before and after."""
    return control.control_changes(_read_company_hits(spark, folder))
