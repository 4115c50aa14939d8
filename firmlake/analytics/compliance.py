"""Filing compliance: publication delays and missing annual reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlake.functions import company
from firmlake.functions.documents import ANNUAL_REPORT
from firmlake.functions.spells import any_active_on, value_as_of
from firmlake.functions.values import day, instant, lenient_year, utc_date, year_end
from firmlake.operators.companies import get_current_companies
from firmlake.operators.hits import filing_schema, decode_readable_hits
from firmlake.operators.relational import latest_per_key
from firmlake.storage.scratch import checkpoint

# The legal forms that must publish an annual report.
LIMITED_FORMS = ("ApS", "A/S")

_PERIOD_END = "regnskab.regnskabsperiode.slutDato"


def filing_delays(raw_filings: DataFrame) -> DataFrame:
    """Summarise the days from period end to publication per report year, for original and amended filings.

    The median and 90th percentile are exact. They use cumulative counts per delay to avoid sorting a year's filings.
    """
    group_keys = ["report_year", "amended"]
    hits = decode_readable_hits(
        raw_filings,
        filing_schema(
            "cvrNummer", "omgoerelse", "offentliggoerelsesTidspunkt", _PERIOD_END
        ),
    )
    period_end = day(f"_source.{_PERIOD_END}")
    published_on = utc_date(instant("_source.offentliggoerelsesTidspunkt"))
    deliveries = hits.filter("_id IS NOT NULL").select(
        *("_id", "hit_no", "_source.cvrNummer"),
        F.year(period_end).alias("report_year"),
        F.expr("_source.omgoerelse IS TRUE AS amended"),
        F.datediff(published_on, period_end).alias("delay"),
    )
    latest_deliveries = latest_per_key(deliveries, ["_id"], ["hit_no"])
    filings = checkpoint(
        latest_deliveries.filter("delay IS NOT NULL").drop("_id", "hit_no")
    )
    totals = filings.groupBy(group_keys).agg(
        F.count("*").alias("filings"),
        F.count_distinct("cvrNummer").alias("filers"),
        F.avg("delay").alias("mean_days"),
    )
    return (
        filings.groupBy(*group_keys, "delay")
        .count()
        .withColumn(
            "up_to",
            F.sum("count").over(Window.partitionBy(group_keys).orderBy("delay")),
        )
        .join(totals, group_keys)
        .groupBy(totals.columns)
        .agg(
            F.expr("min(delay) FILTER (WHERE 2 * up_to >= filings) AS median_days"),
            F.expr("min(delay) FILTER (WHERE 10 * up_to >= 9 * filings) AS p90_days"),
        )
    )


def missing_annual_reports(
    hits: DataFrame, raw_filings: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Find limited companies active at a year's start and end that filed no annual report for it in any format."""
    filed_years = (
        decode_readable_hits(
            raw_filings, filing_schema("cvrNummer", "dokumenter", _PERIOD_END)
        )
        .filter(
            F.exists(
                "_source.dokumenter",
                lambda document: document["dokumentType"] == ANNUAL_REPORT,
            )
        )
        .groupBy("_source.cvrNummer")
        .agg(F.collect_set(lenient_year(f"_source.{_PERIOD_END}")).alias("filed_years"))
    )

    def get_legal_form_if_active(year: Column) -> Column:
        last_day = year_end(year)
        is_active = any_active_on("life", F.trunc(last_day, "year")) & any_active_on(
            "life", last_day
        )
        return F.struct(
            year.alias("year"),
            F.when(is_active, value_as_of("forms", last_day)).alias("legal_form"),
        )

    return (
        get_current_companies(
            hits, life=company.lifetime_spells(), forms=company.history("legal_form")
        )
        .join(filed_years, "cvrNummer", "left")
        .select(
            "cvrNummer",
            F.inline(F.transform(F.lit(list(years)), get_legal_form_if_active)),
            "filed_years",
        )
        .filter(F.col("legal_form").isin(*LIMITED_FORMS))
        .filter("array_contains(filed_years, year) IS NOT TRUE")
        .withColumn(
            "last_filed_year",
            F.expr("array_max(filter(filed_years, filed -> filed < year))"),
        )
        .drop("filed_years")
    )
