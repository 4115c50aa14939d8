"""Company changes between downloaded versions, and in capital, status and municipality over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.functions import company
from firmlake.functions.nested import first_of_runs, last_of_runs, pair_with_previous
from firmlake.functions.spells import valid_spells, drop_null_values
from firmlake.functions.values import number
from firmlake.operators.companies import get_current_companies, get_company_versions
from firmlake.operators.ordered import with_previous_values
from firmlake.operators.relational import latest_per_key

# Fields compared between versions and against the history, keyed by output label.
COMPARED_FIELDS = {
    "name": "name",
    "status": "status",
    "legal_form": "legal_form",
    "industry": "industry_code",
    "address": "address_id",
}


def diff_struct_fields(df: DataFrame, left: str, right: str) -> DataFrame:
    """Diff two struct columns on ``COMPARED_FIELDS``, returning a row per difference with ``field`` and both values."""
    stack_args = ", ".join(
        f"'{label}', {left}.{label}, {right}.{label}" for label in COMPARED_FIELDS
    )
    other_cols = [name for name in df.columns if name not in (left, right)]
    unpivoted = df.selectExpr(
        *other_cols,
        f"stack({len(COMPARED_FIELDS)}, {stack_args}) AS (field, {left}_value, {right}_value)",
    )
    return unpivoted.filter(f"{left}_value IS DISTINCT FROM {right}_value")


def version_changes(hits: DataFrame) -> DataFrame:
    """Diff the latest-view fields between consecutive downloaded versions of each company, ordered by update time."""
    view_cols = [
        company.latest_view_field(name).alias(label)
        for label, name in COMPARED_FIELDS.items()
    ]
    versions = (
        get_company_versions(hits)
        .filter("updated_at IS NOT NULL")
        .select("cvrNummer", "updated_at", "hit_no", *view_cols)
    )
    deduplicated = latest_per_key(versions, ["cvrNummer", "updated_at"], ["hit_no"])
    version_pairs = (
        with_previous_values(
            deduplicated, ["cvrNummer"], ["updated_at"], list(COMPARED_FIELDS), "old"
        )
        .filter("old IS NOT NULL")
        .select(
            "cvrNummer",
            F.col("updated_at").alias("changed_at"),
            "old",
            F.struct(*COMPARED_FIELDS).alias("new"),
        )
    )
    return diff_struct_fields(version_pairs, "old", "new")


def capital_changes(hits: DataFrame) -> DataFrame:
    """Return each company's initial share capital and every subsequent increase or reduction."""
    capital_spells = valid_spells(
        company.attribute_values(company.CAPITAL), value="vaerdi"
    )
    amounts = drop_null_values(
        F.transform(
            capital_spells,
            lambda spell: spell.withField("value", number(spell["value"])),
        )
    )
    return (
        get_current_companies(
            hits, steps=first_of_runs(last_of_runs(amounts, "starts"), "value")
        )
        .select("cvrNummer", F.inline(pair_with_previous("steps")))
        .selectExpr(
            "cvrNummer",
            "after.starts AS changed_on",
            "after.value AS capital",
            "before.value AS previous_capital",
            """CASE WHEN before IS NULL THEN 'initial' WHEN after.value > before.value THEN 'increase'
                    ELSE 'reduction' END AS direction""",
        )
    )


def status_transitions(hits: DataFrame) -> DataFrame:
    """Count transitions between each pair of statuses, with the mean days between their start dates."""
    return (
        get_current_companies(
            hits,
            runs=first_of_runs(drop_null_values(company.history("status")), "value"),
        )
        .select("cvrNummer", F.inline(pair_with_previous("runs")))
        .filter("before IS NOT NULL")
        .groupBy(
            F.col("before.value").alias("from_status"),
            F.col("after.value").alias("to_status"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("cvrNummer").alias("companies"),
            F.avg(F.datediff("after.starts", "before.starts")).alias("mean_days"),
        )
        .selectExpr(
            *("from_status", "to_status", "transitions", "companies"),
            "transitions / sum(transitions) OVER (PARTITION BY from_status) AS share",
            "mean_days",
        )
    )


def relocation_flows(hits: DataFrame) -> DataFrame:
    """Count relocations between municipalities per year, with the number of companies and staff that moved."""
    municipality_spells = first_of_runs(
        drop_null_values(company.history("municipality_code")), "value"
    )
    return (
        get_current_companies(
            hits, stays=municipality_spells, employment=company.employment()
        )
        .select("cvrNummer", "employment", F.inline(pair_with_previous("stays")))
        .filter("before IS NOT NULL")
        .selectExpr(
            "*", "before.value AS from_municipality", "after.value AS to_municipality"
        )
        .withColumn("year", F.year("after.starts"))
        .withColumn(
            "staff", company.employment_for_year("employment", F.col("year"))["staff"]
        )
        .groupBy("year", "from_municipality", "to_municipality")
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("cvrNummer").alias("companies"),
            F.expr("sum(nvl(staff, 0)) AS staff_moved"),
        )
    )
