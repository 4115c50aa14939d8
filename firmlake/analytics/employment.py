"""Employment by industry and municipality, job creation and destruction, and high-growth companies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.functions import company
from firmlake.functions.spells import any_active_on, value_as_of
from firmlake.functions.values import year_end
from firmlake.operators.companies import get_current_companies
from firmlake.operators.ordered import with_row_number


def totals(hits: DataFrame) -> DataFrame:
    """Aggregate yearly employers, staff and FTEs by division and municipality, with subtotals labelled 'all'."""
    as_of = F.col("year_end")
    municipality = F.coalesce(
        value_as_of("municipality_code", as_of).cast("string"), F.lit("unknown")
    )
    histories = company.histories("industry_code", "municipality_code")
    base_totals = (
        get_current_companies(hits, employment=company.employment(), **histories)
        .select(*histories, F.inline("employment"))
        .filter("staff IS NOT NULL AND period.year BETWEEN 1 AND 9999")
        .withColumn("year_end", year_end("period.year"))
        .withColumns(
            {
                "division": company.division_as_of("industry_code", as_of),
                "municipality": municipality,
            }
        )
        .groupBy("period.year", "division", "municipality")
        .agg(
            F.count("*").alias("employers"),
            F.sum("staff").alias("staff"),
            F.expr("sum(nvl(full_time_equivalents, 0)) AS full_time_equivalents"),
        )
    )
    grouping_sets = [
        ["year", "division", "municipality"],
        ["year", "division"],
        ["year", "municipality"],
        ["year"],
    ]
    return (
        base_totals.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("employers", "staff", "full_time_equivalents")
            )
        )
        .fillna("all", ["division", "municipality"])
    )


def job_flows(hits: DataFrame, years: Sequence[int]) -> DataFrame:
    """Compute yearly job creation and destruction for entering, continuing and exiting companies."""

    def get_snapshot(year: Column) -> Column:
        is_active = any_active_on("life", year_end(year))
        return F.struct(
            is_active.alias("alive"),
            company.employment_for_year("employment", year)["staff"].alias("staff"),
        )

    snapshot_pairs = F.transform(
        F.lit(list(years)),
        lambda year: F.struct(
            year.alias("year"),
            get_snapshot(year - 1).alias("before"),
            get_snapshot(year).alias("after"),
        ),
    )
    return (
        get_current_companies(
            hits, life=company.lifetime_spells(), employment=company.employment()
        )
        .select(F.inline(snapshot_pairs))
        .filter("before.alive OR after.alive")
        .selectExpr(
            "year",
            "CASE WHEN NOT before.alive THEN 'entry' WHEN NOT after.alive THEN 'exit' ELSE 'continuing' END AS kind",
            "bigint(if(after.alive, after.staff, 0)) - if(before.alive, before.staff, 0) AS change",
        )
        .filter("change IS NOT NULL")
        .groupBy("year", "kind")
        .agg(
            F.count("*").alias("companies"),
            F.expr("sum(greatest(change, 0)) AS jobs_created"),
            F.expr("sum(greatest(-change, 0)) AS jobs_destroyed"),
            F.sum("change").alias("net_change"),
        )
    )


def find_high_growth_companies(hits: DataFrame) -> DataFrame:
    """Find companies with 10+ staff and annualised staff growth above 20% over three years, ranked by jobs added."""
    baseline = company.employment_for_year(
        "employment", F.col("end_year").cast("bigint") - 3
    )
    high_growth = (
        get_current_companies(
            hits,
            employment=F.filter(
                company.employment(), lambda entry: entry["staff"] >= 10
            ),
        )
        .select("*", F.inline("employment"))
        .selectExpr(
            "cvrNummer", "period.year AS end_year", "staff AS end_staff", "employment"
        )
        .select(
            "cvrNummer", "end_year", baseline["staff"].alias("start_staff"), "end_staff"
        )
        .filter("1000L * end_staff > 1728L * start_staff")
        .selectExpr(
            "*",
            "cbrt(end_staff / start_staff) - 1 AS annual_growth",
            "start_staff - end_staff AS jobs_lost",
        )
    )
    return with_row_number(
        high_growth, ["end_year"], ["jobs_lost", "cvrNummer"], "rank"
    ).drop("jobs_lost")
