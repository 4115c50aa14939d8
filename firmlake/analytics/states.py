"""Views of the company register: current state, point-in-time snapshots, year-end panels and timelines."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.functions import company
from firmlake.functions.company import STATE_FIELDS
from firmlake.functions.nested import (
    first_of_runs,
    item_count,
    last_item,
    pair_with_previous,
)
from firmlake.functions.spells import (
    any_active_on,
    earliest_start,
    spell_as_of,
    valid_spells,
    value_as_of,
)
from firmlake.functions.values import day, year_end
from firmlake.operators.companies import get_current_companies, get_company_versions
from firmlake.operators.panel import build_main_table
from firmlake.operators.relational import latest_per_key


def state_as_of(as_of: Column) -> list[Column]:
    """Return status, legal form, industry and municipality as of a date, from ``histories(*STATE_FIELDS)`` columns."""
    return [value_as_of(name, as_of).alias(name) for name in STATE_FIELDS]


def _public_contact(array_path: str) -> Column:
    contacts = valid_spells(
        company.field(array_path), value="kontaktoplysning", secret="hemmelig"
    )
    open_ended = F.filter(contacts, lambda contact: contact["ends"].isNull())
    masked_values = F.transform(
        open_ended,
        lambda contact: F.when(contact["secret"], None).otherwise(contact["value"]),
    )
    return last_item(masked_values)


def active_companies(hits: DataFrame) -> DataFrame:
    """Return companies marked active in their latest view, with detail columns followed by all main table columns.

    ``phone`` and ``email`` come from the latest open-ended entries and are null if the company marked them as secret.
    """
    view_fields = (
        "name",
        "legal_form",
        "industry_code",
        "municipality_code",
        "employees",
    )
    details = {
        **{name: company.latest_view_field(name) for name in view_fields},
        "founded": day(company.latest_view_field("founded")),
        "advertising_protected": company.field("reklamebeskyttet"),
        "phone": _public_contact("telefonNummer"),
        "email": _public_contact("elektroniskPost"),
    }
    versions = get_company_versions(hits).withColumns(
        {**details, "status": company.latest_view_field("status")}
    )
    helper_columns = ["updated_at", "hit_no", "status"]
    main_table = build_main_table(
        versions, carry=["cvrNummer", *details, *helper_columns]
    )
    latest = latest_per_key(main_table, ["cvrNummer"], ["updated_at", "hit_no"])
    main_columns = [
        name
        for name in main_table.columns
        if name not in ("cvrNummer", *details, *helper_columns)
    ]
    return latest.filter(F.col("status") == company.ACTIVE).selectExpr(
        "cvrNummer", *details, *main_columns
    )


def build_snapshot(hits: DataFrame, as_of: date) -> DataFrame:
    """Build a snapshot of the companies that existed on a date, using spells active then and never the latest view."""
    as_of_col = F.lit(as_of)
    addresses = valid_spells(
        company.field("beliggenhedsadresse"),
        street="vejnavn",
        postal_code="postnummer",
        municipality_code="kommune.kommuneKode",
    )
    values = {
        name: value_as_of(company.history(name), as_of_col)
        for name in ("name", "status", "legal_form", "industry_code")
    }
    companies = get_current_companies(
        hits,
        alive=any_active_on(company.lifetime_spells(), as_of_col),
        **values,
        address=spell_as_of(addresses, as_of_col),
        officer_count=item_count(
            company.participants_as_of(company.officer_roles(), as_of_col)
        ),
    )
    return companies.filter("alive").select(
        "cvrNummer",
        *values,
        "address.street",
        "address.postal_code",
        "address.municipality_code",
        "officer_count",
    )


def build_year_panel(hits: DataFrame, years: Sequence[int]) -> DataFrame:
    """Return one row per year for each company that existed at year end. ``staff_filled`` forward-fills ``staff``."""
    year = F.col("year")
    companies = get_current_companies(
        hits,
        life=company.lifetime_spells(),
        employment=company.employment(),
        **company.histories(*STATE_FIELDS),
    )
    last_known = last_item(
        "employment",
        lambda entry: (entry["period"]["year"] <= year) & entry["staff"].isNotNull(),
    )
    return (
        companies.withColumn(
            "year",
            F.explode(
                F.filter(
                    F.lit(list(years)), lambda y: any_active_on("life", year_end(y))
                )
            ),
        )
        .withColumns(
            {
                "year_end": year_end(year),
                "entry": company.employment_for_year("employment", year),
            }
        )
        .select(
            "cvrNummer",
            "year",
            *state_as_of(F.col("year_end")),
            (year - F.year(earliest_start("life"))).alias("age"),
            "entry.staff",
            "entry.full_time_equivalents",
            last_known["staff"].alias("staff_filled"),
        )
    )


def build_timeline(hits: DataFrame) -> DataFrame:
    """Merge each company's four histories into non-overlapping intervals, one per period of unchanged state."""
    # The state can change only on a spell's start date or the day after its end date.
    start_dates = [F.col(f"{name}.starts") for name in STATE_FIELDS]
    exclusive_ends = [
        F.transform(f"{name}.ends", lambda end_date: F.date_add(end_date, 1))
        for name in STATE_FIELDS
    ]
    boundary_dates = F.array_compact(
        F.flatten(F.array_compact(F.array(*start_dates, *exclusive_ends)))
    )
    states = F.transform(
        F.sort_array(F.array_distinct(boundary_dates)),
        lambda as_of: F.struct(
            as_of.alias("since"), F.struct(*state_as_of(as_of)).alias("state")
        ),
    )
    changes_desc = F.reverse(first_of_runs(states, "state"))
    return (
        get_current_companies(hits, **company.histories(*STATE_FIELDS))
        .select(
            "cvrNummer", F.inline(pair_with_previous(changes_desc)).alias("next", "run")
        )
        .selectExpr(
            "cvrNummer",
            "run.since AS valid_from",
            "date_sub(next.since, 1) AS valid_to",
            "run.state.*",
        )
        .filter(F.col("valid_from") <= F.lit(date.max.isoformat()).cast("date"))
        .dropna(how="all", subset=list(STATE_FIELDS))
    )
