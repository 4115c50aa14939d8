"""Business demography: company births, closures and survival, and addresses shared by many companies."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlake.functions import company
from firmlake.functions.spells import (
    any_active_on,
    latest_end,
    earliest_start,
    drop_null_values,
)
from firmlake.functions.values import year_end
from firmlake.operators.companies import get_current_companies
from firmlake.operators.intervals import merge_spells


def births_and_closures(hits: DataFrame, years: Sequence[int]) -> DataFrame:
    """Count yearly births, closures, bankruptcies and year-end active companies, by division as of the event date."""
    lifetime = F.col("life")

    def make_event(kind: str, event_date: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), event_date.alias("day"))

    active_year_ends = F.filter(
        F.transform(F.lit(list(years)), lambda year: year_end(year)),
        lambda day: any_active_on(lifetime, day),
    )
    events = F.concat(
        F.array(
            make_event("births", earliest_start(lifetime)),
            make_event("closures", latest_end(lifetime)),
            make_event("bankruptcies", F.col("bankrupt_on")),
        ),
        F.transform(active_year_ends, lambda day: make_event("alive_at_end", day)),
    )
    companies = get_current_companies(
        hits,
        life=company.lifetime_spells(),
        industries=company.history("industry_code"),
        bankrupt_on=company.first_bankruptcy_date(),
    )
    kinds = ("births", "closures", "bankruptcies", "alive_at_end")
    return (
        companies.select("industries", F.inline(events))
        .filter(F.year("day").isin(*years))
        .select(
            F.year("day").alias("year"),
            company.division_as_of("industries", F.col("day")).alias("division"),
            "kind",
        )
        .groupBy("year", "division")
        .agg(*(F.count_if(F.col("kind") == kind).alias(kind) for kind in kinds))
    )


def cohort_survival(hits: DataFrame, observed_until: date) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of each birth-year cohort, by age in whole 365-day years."""
    cutoff = F.lit(observed_until)
    has_closed = (F.col("closed") <= cutoff).eqNullSafe(True)
    age = F.floor(F.datediff(F.least("closed", cutoff), "born") / 365).cast("int")
    exits = (
        get_current_companies(
            hits,
            born=earliest_start(company.lifetime_spells()),
            closed=latest_end(company.lifetime_spells()),
        )
        .filter(F.col("born") <= cutoff)
        .groupBy(F.year("born").alias("cohort"), age.alias("final_age"))
        .agg(
            F.count_if(has_closed).alias("closures"),
            F.count_if(~has_closed).alias("censored"),
        )
    )
    # Window partitions stay small: a cohort now has one row per age, regardless of its number of companies.
    age_window = Window.partitionBy("cohort").orderBy("final_age")
    at_risk_window = age_window.rowsBetween(0, Window.unboundedFollowing)
    exits_at_age = [
        f"if(age = final_age, {name}, 0) AS {name}" for name in ("closures", "censored")
    ]
    return (
        exits.withColumn(
            "at_risk", F.sum(F.col("closures") + F.col("censored")).over(at_risk_window)
        )
        .withColumn("from_age", F.lag("final_age", default=-1).over(age_window) + 1)
        .withColumn("age", F.explode(F.sequence("from_age", "final_age")))
        .selectExpr("cohort", "age", "at_risk", *exits_at_age)
        .withColumn(
            "survival",
            F.product(1 - F.col("closures") / F.col("at_risk")).over(
                Window.partitionBy("cohort").orderBy("age")
            ),
        )
    )


def address_hubs(hits: DataFrame, at_least: int) -> DataFrame:
    """Find addresses shared by ``at_least`` or more companies on the same day, with their peak occupancy.

    Arrivals and departures are pre-aggregated per address and day before the running total, so each window partition
    has at most one row per calendar day, regardless of how many companies use the address.
    """
    spells = get_current_companies(
        hits, addresses=drop_null_values(company.history("address_id"))
    ).select("cvrNummer", F.inline("addresses"))
    is_first_spell = (
        F.row_number().over(Window.partitionBy("cvrNummer", "value").orderBy("starts"))
        == 1
    )
    arrival_and_departure = (
        "stack(2, starts, 1, first_stay, ends + 1, -1, false) AS (day, change, is_new)"
    )
    daily_changes = (
        merge_spells(spells, ["cvrNummer", "value"])
        .withColumn("first_stay", is_first_spell)
        .selectExpr("value AS adresseId", arrival_and_departure)
        .filter("day IS NOT NULL")
        .groupBy("adresseId", "day")
        .agg(F.sum("change").alias("change"), F.count_if("is_new").alias("newcomers"))
    )
    return (
        daily_changes.withColumn(
            "housed",
            F.sum("change").over(Window.partitionBy("adresseId").orderBy("day")),
        )
        .groupBy("adresseId")
        .agg(
            F.max("housed").alias("peak_companies"),
            F.min_by("day", F.struct(-F.col("housed"), "day")).alias("peak_day"),
            F.sum("newcomers").alias("companies_ever"),
        )
        .filter(F.col("peak_companies") >= at_least)
    )
