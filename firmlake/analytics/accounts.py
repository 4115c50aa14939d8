"""Data quality checks and profiling for financial statements, which the register publishes without validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlake.functions.values import number
from firmlake.operators import statements, xbrl
from firmlake.operators.joins import KeyBloomFilter
from firmlake.operators.statements import KEY, first_value
from firmlake.storage.scratch import checkpoint, stage

BALANCE_TAGS = ("Assets", "Equity", "Liabilities", "CurrentAssets", "NoncurrentAssets")
HEADLINE_TAGS = ("Revenue", "ProfitLoss", "Assets", "Equity")
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Cells per Bloom filter word, which keeps the false positive rate under 1%.
_CELLS_PER_WORD = 4


def find_balance_violations(
    links: DataFrame, files: DataFrame, tolerance: float = 1000
) -> DataFrame:
    """Return one row per statement and violated rule. ``tolerance`` allows for figures rounded to thousands."""
    assets, equity, liabilities, current, noncurrent = (
        F.col(f"figures.{tag}") for tag in BALANCE_TAGS
    )
    has_non_numeric = F.greatest(
        *(
            F.col(tag).isNotNull() & F.col(f"figures.{tag}").isNull()
            for tag in BALANCE_TAGS
        )
    )

    def check_rule(
        name: str, difference: Column, is_violated: Column | None = None
    ) -> Column:
        is_violated = (
            F.abs(difference) > tolerance if is_violated is None else is_violated
        )
        return F.when(
            is_violated,
            F.struct(F.lit(name).alias("rule"), difference.alias("difference")),
        )

    violations = F.array(
        check_rule("balance", assets - equity - liabilities),
        check_rule("asset_sum", assets - current - noncurrent),
        check_rule("negative_assets", assets, is_violated=assets < 0),
        check_rule(
            "not_a_number", F.lit(None).cast("double"), is_violated=has_non_numeric
        ),
    )
    return (
        statements.extract_tag_values(links, files, BALANCE_TAGS)
        .withColumn(
            "figures", F.struct(*(number(tag).alias(tag) for tag in BALANCE_TAGS))
        )
        .select(*KEY, F.inline(F.array_compact(violations)))
    )


def _filter_conflict_candidates(facts: DataFrame, cell_keys: list[str]) -> DataFrame:
    """Keep all facts of cells with conflicting values, plus a few false positives. Scans ``facts`` twice.

    Only 64-bit hashes of the cell keys and values are shuffled, and the resulting Bloom filter has a bounded size.
    """
    hashed = facts.withColumn("cell_hash", F.xxhash64(*cell_keys))
    value_hash = F.xxhash64("value")
    flagged = hashed.groupBy("cell_hash").agg(
        (F.min(value_hash) != F.max(value_hash)).alias("varies")
    )
    conflicts = checkpoint(flagged.filter("varies").select("cell_hash"))
    return (
        KeyBloomFilter(
            conflicts, ["cell_hash"], conflicts.count() // _CELLS_PER_WORD + 1
        )
        .likely(hashed)
        .drop("cell_hash")
    )


def find_conflicting_values(links: DataFrame, files: DataFrame) -> DataFrame:
    """Find cells where keeping the first value hides conflicting ones, e.g. from amendments, groups or segments."""
    cell_keys = ["Year", "identifier", "tag"]
    parsed = statements.explode_facts_with_values(
        statements.extract_dated_contexts(xbrl.read_reports(files))
    )
    # A cell on which all reports agree cannot conflict, whichever reports are linked, so drop it before the shuffle.
    candidates = _filter_conflict_candidates(
        stage(parsed.select("url", *cell_keys, "fact_pos", "value")), cell_keys
    )
    facts = statements.own_year_contexts(links, candidates, dated=True)
    sort_key = F.struct("rank", "fact_pos")
    # The facts are still partitioned by report, so flagging each report's first fact needs no shuffle. Summing the
    # flags avoids a second distinct count, which would triple the rows.
    report_window = Window.partitionBy("url", *cell_keys).orderBy("fact_pos")
    return (
        facts.withColumn("opens_report", F.row_number().over(report_window) == 1)
        .groupBy(*cell_keys, "value")
        .agg(
            F.count("*").alias("facts"),
            F.count_if("opens_report").alias("reports"),
            F.min(sort_key).alias("first_place"),
            F.max(sort_key).alias("last_place"),
        )
        .groupBy(cell_keys)
        .agg(
            F.sum("facts").alias("fact_count"),
            F.count("*").alias("distinct_values"),
            F.sum("reports").alias("report_count"),
            F.min_by("value", "first_place").alias("kept_value"),
            F.max_by("value", "last_place").alias("last_value"),
        )
        .filter("distinct_values > 1")
    )


def find_restatements(
    links: DataFrame, files: DataFrame, tags: tuple[str, ...] = HEADLINE_TAGS
) -> DataFrame:
    """Find figures that differ from their comparatives in the following year's reports."""
    year_offset = F.col("report_year") - F.col("Year")
    contexts = statements.extract_dated_contexts(
        xbrl.read_reports(files, tags).join(links, "url")
    )
    return (
        statements.explode_facts_with_values(contexts.filter(year_offset.isin(0, 1)))
        .groupBy(*KEY, "tag")
        .agg(
            number(first_value(year_offset == 0)).alias("reported"),
            number(first_value(year_offset == 1)).alias("restated"),
        )
        .filter("reported != restated")
        .withColumn("change", F.col("restated") - F.col("reported"))
    )


def tag_coverage(cells: DataFrame) -> DataFrame:
    """Compute each tag's coverage per year, with zeros for years that lack the tag. Scans ``cells`` twice."""
    year_totals = cells.groupBy("Year").agg(
        F.count_distinct("identifier").alias("all_statements")
    )
    # The array is bounded: at most one entry per four-digit year.
    year_totals_array = year_totals.select(
        F.collect_list(F.struct("Year", "all_statements"))
    ).scalar()
    counts = F.struct(
        F.count("*").alias("statements"), F.count(number("value")).alias("numeric")
    )
    return (
        cells.groupBy("tag", "Year")
        .agg(counts.alias("counts"))
        .groupBy("tag")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("Year", "counts"))).alias(
                "by_year"
            )
        )
        .withColumn("every_year", year_totals_array)
        .select("tag", "by_year", F.inline("every_year"))
        .selectExpr(
            "Year",
            "tag",
            "nvl(by_year[Year].statements, 0) AS statements",
            "nvl(by_year[Year].numeric, 0) AS numeric_statements",
            "nvl(by_year[Year].statements, 0) / all_statements AS coverage",
        )
    )


def figure_quantiles(cells: DataFrame) -> DataFrame:
    """Compute the exact count and approximate quantiles of the figures per tag and year."""
    approx_quantiles = F.percentile_approx(
        "figure", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        cells.select("Year", "tag", number("value").alias("figure"))
        .groupBy("Year", "tag")
        .agg(
            F.count("figure").alias("figure_count"), approx_quantiles.alias("estimates")
        )
        .filter("figure_count > 0")
        .selectExpr(
            "Year",
            "tag",
            "figure_count",
            *(f"estimates[{i}] AS {name}" for i, name in enumerate(QUANTILES)),
        )
    )
