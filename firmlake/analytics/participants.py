"""Analytics on company officers and other participants, and the links they create between companies."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.functions import company
from firmlake.functions.spells import earliest_start, value_as_of
from firmlake.functions.values import year_end
from firmlake.graph.walks import page_rank
from firmlake.operators.companies import get_current_companies
from firmlake.operators.intervals import merge_spells
from firmlake.operators.joins import tiled_join, tiled_self_join
from firmlake.storage.scratch import stage

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def officer_tenures(hits: DataFrame) -> DataFrame:
    """Merge each officer's roles in a company into continuous tenures and count the distinct titles in each."""
    roles = (
        get_current_companies(hits, roles=company.officer_roles())
        .select("cvrNummer", F.posexplode("roles").alias("pos", "role"))
        .select("cvrNummer", "pos", "role.*")
    )
    tenures = merge_spells(
        roles,
        ["cvrNummer", "participant"],
        title_count=F.count_distinct("value").cast("int"),
    )
    return tenures.withColumnsRenamed({"starts": "valid_from", "ends": "valid_to"})


def management_seats(hits: DataFrame, as_of: date) -> DataFrame:
    """Return one row per company and ``officer`` as of a date, with the company's officer count in ``officers``."""
    boards = get_current_companies(
        hits, board=company.participants_as_of(company.officer_roles(), F.lit(as_of))
    )
    return boards.selectExpr(
        "cvrNummer", "size(board) AS officers", "explode(board) AS officer"
    )


def board_interlocks(hits: DataFrame, as_of: date) -> DataFrame:
    """Return the pairs of companies that share officers. Every pair from the self-join contributes to the result."""
    seats = stage(management_seats(hits, as_of)).selectExpr(
        "officer", "(cvrNummer, officers) AS board"
    )
    return (
        tiled_self_join(seats, ["officer"], "board")
        .groupBy(
            F.col("lower.cvrNummer").alias("company_a"),
            F.col("higher.cvrNummer").alias("company_b"),
        )
        .agg(
            F.expr("int(count(*)) AS shared_officers"),
            F.expr(
                "count(*) / (max(lower.officers + higher.officers) - count(*)) AS overlap"
            ),
        )
    )


def network_centrality(hits: DataFrame, as_of: date) -> DataFrame:
    """Compute PageRank on the bipartite graph of companies and their officers."""
    edges = management_seats(hits, as_of).selectExpr(
        "named_struct('is_company', true, 'id', cvrNummer) AS src",
        "named_struct('is_company', false, 'id', officer) AS dst",
    )
    return page_rank(edges).selectExpr(
        "if(node.is_company, 'company', 'officer') AS node_type",
        "node.id AS node_id",
        "degree",
        "score",
    )


def bankruptcy_successors(hits: DataFrame, within_days: int = 365) -> DataFrame:
    """Find companies founded by a bankrupt company's officers up to ``within_days`` after the bankruptcy.

    The join key is the officer plus a time bucket of that length, which avoids pairing all of an officer's companies.
    """
    companies = get_current_companies(
        hits,
        born=earliest_start(company.lifetime_spells()),
        bankrupt_on=company.first_bankruptcy_date(),
        roles=company.officer_roles(),
        industries=company.history("industry_code"),
    )
    as_of = F.col("day")
    events = stage(
        companies.selectExpr(
            "*",
            "cvrNummer AS company",
            "stack(2, 'old', bankrupt_on, 'new', born) AS (side, day)",
        )
        .filter("day IS NOT NULL")
        .withColumn("industry", value_as_of("industries", as_of))
        .select(
            "side",
            "company",
            "day",
            "industry",
            F.explode(company.participants_as_of("roles", as_of)).alias("officer"),
        )
    )

    def select_side(side: str, buckets: Column) -> DataFrame:
        columns = [
            F.col(column).alias(f"{side}_{column}")
            for column in ("company", "day", "industry")
        ]
        return events.filter(F.col("side") == side).select(
            "officer", F.explode(buckets).alias("period"), *columns
        )

    bucket = F.floor(F.unix_date(as_of) / (within_days + 1))
    return (
        tiled_join(
            select_side("old", F.array(bucket, bucket + 1)),
            select_side("new", F.array(bucket)),
            ["officer", "period"],
        )
        .selectExpr(
            "*",
            "datediff(new_day, old_day) AS days_between",
            "(old_industry = new_industry) IS TRUE AS same",
        )
        .filter(
            (F.col("old_company") != F.col("new_company"))
            & F.col("days_between").between(0, within_days)
        )
        .groupBy("old_company", "new_company", "days_between")
        .agg(
            F.count("*").cast("int").alias("shared_officers"),
            F.bool_or("same").alias("same_industry"),
        )
    )


def estimate_distinct_participants(hits: DataFrame, years: Sequence[int]) -> DataFrame:
    """Estimate the distinct participants with an active role at each year end, per division and overall ('all')."""
    as_of = F.col("year_end")
    sketches = (
        get_current_companies(
            hits, roles=company.roles(), industries=company.history("industry_code")
        )
        .withColumn(
            "year_end",
            F.explode(F.transform(F.lit(list(years)), lambda year: year_end(year))),
        )
        .withColumn("division", company.division_as_of("industries", as_of))
        .withColumn(
            "participant", F.explode(company.participants_as_of("roles", as_of))
        )
        .groupBy(F.year(as_of).alias("year"), "division")
        .agg(F.hll_sketch_agg("participant", _SKETCH_BITS).alias("sketch"))
    )
    return (
        sketches.groupingSets([["year", "division"], ["year"]], "year", "division")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("participants"))
        .fillna("all", ["division"])
    )


def frequent_participants(hits: DataFrame, min_share: Decimal) -> DataFrame:
    """Return the participants listed by at least ``min_share`` of all companies, with exact company counts."""
    participant_ids = F.array_distinct(
        F.array_compact(company.field("deltagerRelation.deltager.enhedsNummer"))
    )
    total_companies = hits.select(F.count_distinct(company.field("cvrNummer"))).scalar()
    return (
        get_current_companies(hits, named=participant_ids)
        .select(F.explode("named").alias("participant"))
        .groupBy("participant")
        .agg(F.count("*").alias("companies"))
        .filter(F.col("companies") >= total_companies * min_share)
    )
