"""Build financial statements with one value per identifier, year and tag.

A year's statements use the facts dated in that year from that year's annual reports. If a tag has several values, the
first is kept, ordered by report rank and then document order. Dimensions and namespaces are ignored, so a group or
segment figure can take precedence over the company total, and one statement can combine several reports.
A *company totals* statement uses the first value without dimensions instead, or null if there is none.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.values import lenient_year, number
from firmlake.operators import wide, xbrl

KEY = ("identifier", "Year")
CELLS = "values_by_tag"

# Tags present in most reports. Their column names stay unsuffixed when another tag differs from them only in case.
COMMON_TAGS = (
    "EntityName",
    "Revenue",
    "GrossProfitLoss",
    "EmployeeExpense",
    "ProfitLoss",
    "AverageEmployees",
    "Assets",
    "CurrentAssets",
    "NoncurrentAssets",
    "Cash",
    "Equity",
    "Liabilities",
    "CurrentLiabilities",
)


def context_years(declaration: Column) -> Column:
    """Return the distinct years of a context's end date and instant."""
    years = F.array(
        lenient_year(declaration["end_date"]), lenient_year(declaration["instant"])
    )
    return F.array_distinct(F.array_compact(years))


def extract_dated_contexts(reports: DataFrame) -> DataFrame:
    """Explode the contexts that have an identifier and a value into one row per context and year.

    Each row has the report's columns plus ``identifier``, ``has_dimensions``, ``Year`` and ``facts``.
    """
    report_cols = [name for name in reports.columns if name != "contexts"]
    years = F.explode(context_years(F.col("declaration")))
    return (
        reports.select(*report_cols, F.inline("contexts"))
        .filter("has_value AND declaration.identifier IS NOT NULL")
        .select(
            *report_cols,
            "declaration.identifier",
            "declaration.has_dimensions",
            years.alias("Year"),
            "facts",
        )
    )


def own_year_contexts(
    links: DataFrame, reports: DataFrame, dated: bool = False
) -> DataFrame:
    """Return the linked reports' contexts that are dated in the report year, excluding prior-year comparatives.

    Set ``dated`` if ``reports`` is already the output of ``extract_dated_contexts`` or its exploded facts, which lets
    the caller filter them first.
    """
    linked = reports.join(links, "url")
    return (linked if dated else extract_dated_contexts(linked)).filter(
        "Year = report_year"
    )


def explode_facts_with_values(contexts: DataFrame) -> DataFrame:
    """Return one row per fact with a non-null value, keeping its context's columns."""
    return (
        contexts.select("*", F.inline("facts"))
        .drop("facts")
        .filter("value IS NOT NULL")
    )


def first_value(condition: Column | None = None) -> Column:
    """Return an aggregate for the first value by rank and fact position, optionally filtered by ``condition``."""
    sort_key = F.struct("rank", "fact_pos")
    return F.min_by(
        "value", sort_key if condition is None else F.when(condition, sort_key)
    )


def build_statement_cells(links: DataFrame, reports: DataFrame) -> DataFrame:
    """Build the statements in long format: ``Year``, ``identifier``, ``tag`` and ``value``."""
    facts = explode_facts_with_values(own_year_contexts(links, reports))
    return facts.groupBy("Year", "identifier", "tag").agg(first_value().alias("value"))


def _collect_cell_map() -> Column:
    return F.map_from_entries(F.collect_list(F.struct("tag", "value"))).alias(CELLS)


def build_statement_maps(cells: DataFrame) -> DataFrame:
    """Aggregate cells into one tag-to-value map per statement. A map is no larger than a row of the wide table."""
    return (
        cells.groupBy(*KEY).agg(_collect_cell_map()).select("identifier", CELLS, "Year")
    )


def report_cells(reports: DataFrame) -> DataFrame:
    """Return the first ``value`` and its ``fact_pos`` per report, identifier, year and tag, regardless of links."""
    facts = explode_facts_with_values(extract_dated_contexts(reports))
    aggregates = [
        F.min("fact_pos").alias("fact_pos"),
        F.min_by("value", "fact_pos").alias("value"),
    ]
    return facts.groupBy("url", *KEY, "tag").agg(*aggregates)


def build_report_maps(reports: DataFrame) -> DataFrame:
    """Aggregate ``report_cells`` into one tag-to-value map per report, identifier and year."""
    return report_cells(reports).groupBy("url", *KEY).agg(_collect_cell_map())


def pivot_tags(
    statements: DataFrame, layout: wide.ColumnLayout | None = None
) -> DataFrame:
    """Pivot to a wide table with ``identifier``, the tags sorted by name, and ``Year``.

    If ``layout`` is omitted, it is inferred in an extra pass over the data.
    """
    return wide.expand_map(
        statements, CELLS, layout or wide.infer_layout(statements, CELLS), COMMON_TAGS
    )


def create_empty_statements(spark: SparkSession) -> DataFrame:
    """Create an empty wide table with no tag columns."""
    return spark.range(0).selectExpr("string(NULL) AS identifier", "int(NULL) AS Year")


def as_wide_table(table: DataFrame) -> wide.WideTable:
    """Wrap a wide statement table so that its cells can be accessed by tag."""
    return wide.WideTable(table, lambda field: field.name not in KEY)


def explode_statement_maps(statements: DataFrame) -> DataFrame:
    """Explode statement maps to long format. The inverse of ``build_statement_maps``."""
    return statements.select(
        "Year", "identifier", F.explode(CELLS).alias("tag", "value")
    )


def cells_of_wide(table: DataFrame) -> DataFrame:
    """Unpivot a wide table to long format, restoring the original tag names."""
    return (
        as_wide_table(table)
        .in_rows("tag", "value")
        .select("Year", "identifier", "tag", "value")
    )


def extract_tag_values(
    links: DataFrame, files: DataFrame, tags: Sequence[str], totals: bool = False
) -> DataFrame:
    """Return one row per statement with the string values of ``tags``, using company totals if ``totals`` is set.

    Other tags are filtered out in the parser.
    """
    contexts = own_year_contexts(
        links, xbrl.read_reports(files, tags, mark_dimensions=totals)
    )
    facts = contexts.select(*KEY, "rank", "has_dimensions", F.inline_outer("facts"))
    eligible_tag = F.when(
        F.expr("value IS NOT NULL AND has_dimensions IS NOT TRUE"), F.col("tag")
    )
    return facts.groupBy(*KEY).agg(
        *(first_value(eligible_tag == tag).alias(tag) for tag in tags)
    )


def figures(
    links: DataFrame, files: DataFrame, tags: Sequence[str], totals: bool = False
) -> DataFrame:
    """Return ``extract_tag_values`` with the values parsed as numbers. Units are ignored."""
    return extract_tag_values(links, files, tags, totals).select(
        *KEY, *(number(tag).alias(tag) for tag in tags)
    )
