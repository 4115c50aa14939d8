"""Ratios and market shares from statement figures, and the statements joined to the register."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlake.analytics.states import state_as_of
from firmlake.functions import company
from firmlake.functions.spells import earliest_start
from firmlake.functions.values import safe_ratio, year_end
from firmlake.operators.companies import get_current_companies
from firmlake.operators.joins import LookupTable
from firmlake.operators.ordered import with_running_total
from firmlake.operators.statements import KEY
from firmlake.storage.scratch import checkpoint

RATIO_TAGS = (
    "Revenue",
    "ProfitLoss",
    "Assets",
    "Equity",
    "CurrentAssets",
    "CurrentLiabilities",
)

# Maps XBRL tags to their column names in the research dataset.
RESEARCH_FIGURES = {
    "Revenue": "revenue",
    "GrossProfitLoss": "gross_profit",
    "ProfitLoss": "profit",
    "Assets": "assets",
    "Equity": "equity",
}


def prior_year_value(figure: str) -> Column:
    """Return the prior year's ``figure`` for the same identifier. Assumes one row per identifier and year."""
    return F.max(figure).over(
        Window.partitionBy("identifier").orderBy("Year").rangeBetween(-1, -1)
    )


def join_companies(
    figures: DataFrame, hits: DataFrame, how: str = "inner", **columns: Column
) -> DataFrame:
    """Join statements to companies where the identifier exactly matches the CVR number cast to a string."""
    companies = get_current_companies(hits, **columns).withColumn(
        "identifier", F.col("cvrNummer").cast("string")
    )
    return figures.join(companies, "identifier", how)


def compute_financial_ratios(figures: DataFrame) -> DataFrame:
    """Compute each statement's key ratios, asset growth and return percentile.

    The percentile is the cumulative distribution of return on assets within the year.
    """
    ratios = checkpoint(
        figures.withColumn("earlier_assets", prior_year_value("Assets")).select(
            *KEY,
            safe_ratio("Equity", "Assets").alias("equity_ratio"),
            safe_ratio("ProfitLoss", "Assets").alias("return_on_assets"),
            safe_ratio("ProfitLoss", "Revenue").alias("profit_margin"),
            safe_ratio("CurrentAssets", "CurrentLiabilities").alias("current_ratio"),
            safe_ratio(
                F.col("Assets") - F.col("earlier_assets"), "earlier_assets"
            ).alias("asset_growth"),
        )
    )
    valid_returns = ratios.filter("return_on_assets IS NOT NULL")
    keys = ["Year", "return_on_assets"]
    cumulative_counts = with_running_total(
        valid_returns.groupBy(keys).count(),
        ["Year"],
        ["return_on_assets"],
        "count",
        "at_most",
    )
    # Small enough to broadcast: at most one row per four-digit year.
    year_counts = F.broadcast(
        valid_returns.groupBy("Year").agg(F.count("*").alias("in_year"))
    )
    percentiles = cumulative_counts.join(year_counts, "Year").selectExpr(
        *keys, "at_most / in_year AS return_percentile"
    )
    return (
        LookupTable(checkpoint(percentiles), keys)
        .onto(ratios, "left")
        .select(*ratios.columns, "return_percentile")
    )


def build_research_dataset(figures: DataFrame, hits: DataFrame) -> DataFrame:
    """Enrich each statement with its company's register data as of year end, keeping unmatched statements."""
    year = F.col("Year")
    joined = join_companies(
        figures,
        hits,
        "left",
        **company.histories(*company.STATE_FIELDS),
        employment=company.employment(),
        born=earliest_start(company.lifetime_spells()),
        bankruptcy_day=company.first_bankruptcy_date(),
    )
    return joined.withColumn("year_end", year_end(year)).select(
        *KEY,
        *(F.col(tag).alias(name) for tag, name in RESEARCH_FIGURES.items()),
        "cvrNummer",
        *state_as_of(F.col("year_end")),
        company.employment_for_year("employment", year)["staff"].alias("staff"),
        (year - F.year("born")).alias("age"),
        "bankruptcy_day",
    )


def compute_market_concentration(figures: DataFrame, hits: DataFrame) -> DataFrame:
    """Compute the Herfindahl index, top-four share and market leader per division and year, by gross profit."""
    market_keys = ["Year", "division"]
    company_profits = checkpoint(
        join_companies(
            figures.filter("GrossProfitLoss > 0"),
            hits,
            industries=company.history("industry_code"),
        ).select(
            "Year",
            company.division_as_of("industries", year_end("Year")).alias("division"),
            "cvrNummer",
            F.col("GrossProfitLoss").alias("figure"),
        )
    )
    totals = company_profits.groupBy(market_keys).agg(
        F.count("*").alias("companies"),
        F.sum("figure").alias("gross_profit"),
        F.expr(
            "least(try_divide(sum(figure * figure), sum(figure) * sum(figure)), 1) AS hhi"
        ),
    )
    # A constant limit on the row number is pushed down, so each task shuffles only its local top four per market.
    rank = F.row_number().over(
        Window.partitionBy(market_keys).orderBy(F.desc("figure"), "cvrNummer")
    )
    top_four = (
        company_profits.withColumn("place", rank)
        .filter("place <= 4")
        .groupBy(market_keys)
        .agg(
            F.sum("figure").alias("top_four"),
            F.min_by("cvrNummer", "place").alias("leader"),
        )
    )
    return totals.join(top_four, market_keys).selectExpr(
        *totals.columns, "top_four / gross_profit AS top_four_share", "leader"
    )
