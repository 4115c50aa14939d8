"""Anomaly scores for financial statements, relative to the company's other years and to its peers.

Fixed rules miss errors in internally consistent reports, such as amounts given in units instead of thousands. Such a
report is still an outlier in pay per employee, or compared with the company's other years.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlake.analytics.finance import join_companies
from firmlake.functions import company
from firmlake.functions.values import safe_ratio, year_end
from firmlake.operators.joins import LookupTable
from firmlake.operators.statements import KEY
from firmlake.storage.scratch import checkpoint

TAGS = (
    "Assets",
    "Equity",
    "ProfitLoss",
    "GrossProfitLoss",
    "Revenue",
    "EmployeeExpense",
    "AverageEmployees",
)

_MIN_PEERS = 30
# The interdecile range of a normal distribution, in standard deviations.
_DECILE_SPAN = 2.563
# Lower bound on the spread, so that near-identical peers don't turn tiny differences into extreme z-scores.
_MIN_SPREAD = 0.25


def _deviation_from_other_years(value: Column) -> Column:
    """Subtract the median of the identifier's other years from ``value``. Assumes one row per identifier and year."""
    all_years = F.collect_list(
        F.when(value.isNotNull(), F.struct(value.alias("value"), "Year"))
    )
    sorted_by_value = F.sort_array(all_years.over(Window.partitionBy("identifier")))
    other_values = F.filter(
        sorted_by_value, lambda entry: entry["Year"] != F.col("Year")
    )["value"]
    return value - F.get(
        other_values, F.floor((F.size(other_values) - 1) / 2).cast("int")
    )


def _build_signals() -> dict[str, Column]:
    """Build signals on a log scale, so that an error by a given factor has the same magnitude for every company."""
    registered_staff = company.employment_for_year("employment", F.col("Year"))["staff"]
    headcount = F.coalesce("AverageEmployees", registered_staff)
    return {
        "assets_against_other_years": _deviation_from_other_years(F.log("Assets")),
        "assets_per_head": F.log("Assets") - F.log1p(headcount),
        "pay_per_head": F.log(safe_ratio("EmployeeExpense", headcount)),
        "heads_against_register": F.log1p("AverageEmployees")
        - F.log1p(registered_staff),
        "gross_margin": F.asinh(safe_ratio("GrossProfitLoss", "Revenue")),
        "equity_ratio": F.asinh(safe_ratio("Equity", "Assets")),
        "return_on_assets": F.asinh(safe_ratio("ProfitLoss", "Assets")),
    }


def score_statements(financials: DataFrame, hits: DataFrame) -> DataFrame:
    """Return each statement's anomaly ``score``, its ``main_signal``, and that signal's value and peer median.

    Each signal is converted to a robust z-score within its year and division, falling back to all statements if the
    peer group is too small. The score is the L2 norm of the z-scores, or 0 if no signal can be computed.
    """
    signals = _build_signals()
    id_columns = [*KEY, "cvrNummer", "division"]
    joined = join_companies(
        financials,
        hits,
        "left",
        industries=company.history("industry_code"),
        employment=company.employment(),
    )
    with_signals = joined.withColumns(
        {**signals, "division": company.division_as_of("industries", year_end("Year"))}
    )
    signal_values = checkpoint(with_signals.select(*id_columns, *signals)).unpivot(
        id_columns, list(signals), "signal", "value"
    )

    def compute_stats(*group_columns: str) -> DataFrame:
        deciles = F.percentile_approx("value", [0.1, 0.5, 0.9]).alias("deciles")
        spread = f"greatest((deciles[2] - deciles[0]) / {_DECILE_SPAN}, {_MIN_SPREAD}D) AS spread"
        summary = signal_values.groupBy(*group_columns).agg(
            deciles, F.count("value").alias("peers")
        )
        return summary.selectExpr(
            *group_columns, "deciles[1] AS median", spread, "peers"
        )

    peer_stats = compute_stats("Year", "division", "signal").filter(
        F.col("peers") >= _MIN_PEERS
    )
    overall_stats = compute_stats("signal").selectExpr(
        "signal", "median AS overall_median", "spread AS overall_spread"
    )
    return (
        LookupTable(checkpoint(peer_stats), ["Year", "division", "signal"])
        .onto(signal_values, "left")
        # Safe to broadcast: one row per signal.
        .join(F.broadcast(overall_stats), "signal")
        .withColumn("peer_median", F.coalesce("median", "overall_median"))
        .withColumn(
            "z", F.expr("abs(value - peer_median) / nvl(spread, overall_spread)")
        )
        .groupBy(id_columns)
        .agg(
            F.expr("sqrt(nvl(sum(z * z), 0)) AS score"),
            F.expr(
                "max_by((signal AS main_signal, value AS signal_value, peer_median), z) AS main"
            ),
        )
        .select(*id_columns, "score", "main.*")
    )
