"""Build complete statements with a single shuffle of their values.

The task that parses a report reduces it to one map per identifier for the linked year, so prior-year comparatives are
dropped before the shuffle. The maps are shuffled once, for the join with their links. Most statements come from a
single report and need no further work; only the rest are merged, cell by cell and with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.functions.nested import first_of_runs
from firmlake.operators import xbrl
from firmlake.operators.joins import KeyBloomFilter, split_unique_and_duplicates
from firmlake.operators.relational import prevent_inlining
from firmlake.operators.statements import (
    CELLS,
    KEY,
    context_years,
    build_statement_maps,
)
from firmlake.storage.scratch import stage

UNANSWERED = "unanswered"

# Sentinel year that no date can have. Its rows carry a report's outcome through the same join as the report's maps.
_OUTCOME_POS = 0
_LINK_KEYS = ["url", "Year"]
_IS_TRANSIENT_FAILURE = (
    "http_status IS NULL OR http_status >= 500 OR http_status IN (408, 429)"
)


def _fields(struct_col: Column, *names: str) -> Column:
    return F.struct(*(struct_col[name].alias(name) for name in names))


def _contexts_with_years(contexts: Column) -> Column:
    """Select ``identifier``, ``has_dimensions``, ``years`` and ``facts`` of contexts with an identifier and a value."""

    def project_context(context: Column) -> Column:
        declaration = context["declaration"]
        fields = (
            declaration[name].alias(name) for name in ("identifier", "has_dimensions")
        )
        return F.struct(
            *fields,
            context_years(declaration).alias("years"),
            context["facts"].alias("facts"),
        )

    valid = F.filter(
        contexts,
        lambda context: context["has_value"]
        & context["declaration"]["identifier"].isNotNull(),
    )
    return F.transform(valid, project_context)


class FirstValueRule:
    """Default selection rule: each cell is the first value for its tag."""

    needs_dimensions = False

    def in_report(self, contexts: Column) -> Column:
        """Build the tag-to-cell map from one identifier's contexts in a single report."""
        facts = F.filter(
            F.flatten(contexts["facts"]), lambda fact: fact["value"].isNotNull()
        )
        by_tag = F.sort_array(
            F.transform(facts, lambda fact: _fields(fact, "tag", "fact_pos", "value"))
        )
        return F.map_from_entries(
            F.transform(
                first_of_runs(by_tag, "tag"), lambda fact: _fields(fact, "tag", "value")
            )
        )

    def across_reports(self, cell: Column, rank: Column) -> Column:
        """Return an aggregate that merges the cells of several reports into one."""
        return F.min_by(cell, rank)

    def texts(self, cells: Column) -> Column:
        """Return a map from each tag to its string value in the wide table."""
        return cells


class CompanyTotalRule(FirstValueRule):
    """Selection rule whose cells hold the ``first`` value overall and the first without dimensions (``total``)."""

    needs_dimensions = True

    def in_report(self, contexts: Column) -> Column:
        totals = super().in_report(
            F.filter(contexts, lambda context: ~context["has_dimensions"])
        )
        first_values = super().in_report(contexts)
        return F.map_zip_with(
            first_values,
            totals,
            lambda _, first, total: F.struct(
                first.alias("first"), total.alias("total")
            ),
        )

    def across_reports(self, cell: Column, rank: Column) -> Column:
        total = F.min_by(cell["total"], F.when(cell["total"].isNotNull(), rank))
        return F.struct(
            F.min_by(cell["first"], rank).alias("first"), total.alias("total")
        )

    def texts(self, cells: Column) -> Column:
        return F.transform_values(cells, lambda _, cell: cell["total"])


def _cell_maps_by_identifier(contexts: Column, rule: FirstValueRule) -> Column:
    """Group the contexts by ``identifier`` and build a cell map for each group."""

    def build_entry(identifier: Column) -> Column:
        matching_contexts = F.filter(
            contexts, lambda context: context["identifier"] == identifier
        )
        return F.struct(
            identifier.alias("identifier"),
            rule.in_report(matching_contexts).alias(CELLS),
        )

    return F.transform(F.array_distinct(contexts["identifier"]), build_entry)


def join_report_maps(
    links: DataFrame, files: DataFrame, rule: FirstValueRule = FirstValueRule()
) -> DataFrame:
    """Join each link to its report, returning an outcome row plus one row per cell map for the link's year."""
    link_years = links.withColumn(
        "Year", F.explode(F.array(F.lit(_OUTCOME_POS), "report_year"))
    )
    reason = F.when(F.expr(_IS_TRANSIENT_FAILURE), UNANSWERED).otherwise(
        F.col("reason")
    )
    years = F.array_union(
        F.array(F.lit(_OUTCOME_POS)), F.coalesce(F.flatten("dated.years"), F.array())
    )
    report_years = (
        xbrl.parse_reports(
            files.select("url", "http_status", "content"),
            mark_dimensions=rule.needs_dimensions,
        )
        .select(
            "url",
            reason.alias("reason"),
            prevent_inlining(_contexts_with_years(F.col("contexts"))).alias("dated"),
        )
        .withColumn("Year", F.explode(years))
    )
    maps = _cell_maps_by_identifier(
        F.filter(
            "dated", lambda context: F.array_contains(context["years"], F.col("Year"))
        ),
        rule,
    )
    candidates = KeyBloomFilter(link_years, _LINK_KEYS).likely(report_years)
    report_maps = candidates.select(
        *_LINK_KEYS, "reason", F.lit(True).alias("has_file"), F.inline_outer(maps)
    )
    return (
        link_years.join(report_maps.hint("merge"), _LINK_KEYS, "left")
        .filter(f"Year = {_OUTCOME_POS} OR identifier IS NOT NULL")
        .selectExpr(
            "url",
            "report_year",
            "rank",
            "if(has_file, reason, 'missing') AS reason",
            CELLS,
            *KEY,
        )
    )


class LinkedReportValues:
    """Values from the reports in ``files`` for their linked years. ``links`` should already be staged."""

    def __init__(
        self,
        links: DataFrame,
        files: DataFrame,
        rule: FirstValueRule = FirstValueRule(),
    ):
        self._rule = rule
        self._rows = stage(join_report_maps(links, files, rule), partition_by="Year")

    def outcomes(self) -> DataFrame:
        """Return each link's ``url`` and ``report_year``, with a ``reason`` if its report is unusable.

        The reason is the parser's, 'missing' if there is no file, or 'unanswered' for a timeout or transient error.
        The result may contain duplicates.
        """
        return self._rows.filter(F.col("Year") == _OUTCOME_POS).select(
            "url", "report_year", "reason"
        )

    def by_report(self) -> DataFrame:
        """Return one cell map per report and statement, with the report's ``rank``."""
        return self._rows.filter(F.col("Year") != _OUTCOME_POS).select(
            "identifier", CELLS, "Year", "rank"
        )

    def statements(self) -> DataFrame:
        """Return one cell map per statement. Filters on ``Year`` benefit from partition pruning."""
        unique, duplicates = split_unique_and_duplicates(self.by_report(), KEY)
        candidate_cells = duplicates.select(
            *KEY, "rank", F.explode(CELLS).alias("tag", "value")
        )
        merged_value = self._rule.across_reports(F.col("value"), F.col("rank"))
        cells = candidate_cells.groupBy(*KEY, "tag").agg(merged_value.alias("value"))
        return unique.drop("rank").unionByName(
            stage(build_statement_maps(cells), partition_by="Year")
        )
