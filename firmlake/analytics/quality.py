"""Data quality checks for the internal consistency of company documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.analytics.changes import COMPARED_FIELDS, diff_struct_fields
from firmlake.functions import company
from firmlake.functions.nested import last_item
from firmlake.functions.spells import dated_items
from firmlake.operators.companies import get_current_companies
from firmlake.operators.intervals import with_gaps

# History arrays that should have exactly one active item at a time.
SINGLE_VALUED_HISTORIES = (
    "navne",
    "beliggenhedsadresse",
    "hovedbranche",
    "virksomhedsform",
    "virksomhedsstatus",
)


def find_spell_anomalies(hits: DataFrame) -> DataFrame:
    """Return history items with a validity period issue: 'no_start', 'reversed', 'overlap' or a preceding 'gap'."""
    stack_args = ", ".join(f"'{name}', {name}" for name in SINGLE_VALUED_HISTORIES)
    items = (
        get_current_companies(
            hits,
            **{
                name: dated_items(company.field(name))
                for name in SINGLE_VALUED_HISTORIES
            },
        )
        .selectExpr(
            "cvrNummer",
            f"stack({len(SINGLE_VALUED_HISTORIES)}, {stack_args}) AS (history, items)",
        )
        .selectExpr("cvrNummer", "history", "inline(items)")
        .selectExpr(
            "*",
            "CASE WHEN starts IS NULL THEN 'no_start' WHEN ends < starts THEN 'reversed' END AS unsound",
        )
    )
    return (
        with_gaps(items, ["cvrNummer", "history", "unsound"])
        .selectExpr(
            "cvrNummer",
            "history",
            "pos AS item_pos",
            "nvl(unsound, CASE WHEN gap_days < 0 THEN 'overlap' WHEN gap_days > 0 THEN 'gap' END) AS issue",
            "starts",
            "if(unsound IS NULL AND gap_days > 0, gap_days, NULL) AS gap_days",
        )
        .filter("issue IS NOT NULL")
    )


def find_stale_latest_views(hits: DataFrame) -> DataFrame:
    """Return the fields where the server's latest view differs from the last spell in the company's history."""
    companies = get_current_companies(
        hits,
        view=F.struct(
            *(
                company.latest_view_field(name).alias(label)
                for label, name in COMPARED_FIELDS.items()
            )
        ),
        history=F.struct(
            *(
                last_item(company.history(name))["value"].alias(label)
                for label, name in COMPARED_FIELDS.items()
            )
        ),
    )
    return diff_struct_fields(companies, "view", "history")


def reconcile_employment(hits: DataFrame) -> DataFrame:
    """Check whether each quarterly headcount is within the range of its three monthly headcounts."""
    companies = get_current_companies(
        hits,
        quarters=company.employment("kvartalsbeskaeftigelse", part="kvartal"),
        months=company.employment("maanedsbeskaeftigelse", part="maaned"),
    )
    entries = (
        companies.selectExpr(
            "cvrNummer", "stack(2, false, quarters, true, months) AS (monthly, entries)"
        )
        .selectExpr("cvrNummer", "monthly", "inline(entries)")
        .filter(
            "staff IS NOT NULL AND period.year IS NOT NULL AND period.part BETWEEN 1 AND if(monthly, 12, 4)"
        )
        .selectExpr(
            "cvrNummer",
            "period.year",
            "if(monthly, int((period.part + 2) div 3), period.part) AS quarter",
            "if(monthly, NULL, staff) AS quarter_staff",
            "if(monthly, staff, NULL) AS month_staff",
        )
    )
    return entries.groupBy("cvrNummer", "year", "quarter").agg(
        F.max("quarter_staff").alias("quarter_staff"),
        F.count("month_staff").cast("int").alias("month_count"),
        F.avg("month_staff").alias("month_mean"),
        F.expr(
            """CASE WHEN count(quarter_staff) = 0 OR count(month_staff) < 3 THEN 'incomplete'
                    WHEN max(quarter_staff) >= min(month_staff) AND max(quarter_staff) <= max(month_staff) THEN 'agrees'
                    ELSE 'differs' END AS verdict"""
        ),
    )
