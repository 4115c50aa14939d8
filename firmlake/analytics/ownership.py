"""Point-in-time ownership analysis: groups, ultimate parents, circular ownership and beneficial owners."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.functions import company
from firmlake.functions.spells import spells_active_on
from firmlake.functions.values import number
from firmlake.graph import components, forest, rings, walks
from firmlake.operators.companies import get_current_companies
from firmlake.operators.joins import LookupTable
from firmlake.storage.scratch import stage


class Ownership:
    """The ownership graph as of a given date. The documents are read once and reused across queries."""

    def __init__(self, hits: DataFrame, as_of: date):
        company_owners = stage(
            get_current_companies(
                hits, owners=spells_active_on(company.owner_roles(), F.lit(as_of))
            )
        )
        self._companies = company_owners.select("cvrNummer")
        self._stakes = (
            company_owners.select("cvrNummer", F.inline("owners"))
            .withColumn("share", number("value"))
            .filter("share > 0 AND share <= 1")
        )

    def _between_companies(self) -> DataFrame:
        """Return an edge for each stake that a registered company, ``src``, holds in another, ``dst``."""
        stakes = self._stakes.selectExpr(
            "business_key AS src", "cvrNummer AS dst", "share", "kind"
        ).filter("src != dst")
        return LookupTable(self._companies.toDF("src"), ["src"]).onto(
            stakes, "left_semi"
        )

    def groups(self) -> DataFrame:
        """Assign every company to a group: its weakly connected component over stakes of any size."""
        members = components.assign_group_ids(
            components.component_labels(self._between_companies())
        )
        return self._companies.join(
            members.withColumnRenamed("node", "cvrNummer"), "cvrNummer", "left"
        ).selectExpr(
            "cvrNummer",
            "nvl(group_id, cvrNummer) AS group_id",
            "nvl(group_size, 1) AS group_size",
        )

    def rings(self) -> DataFrame:
        """Return the companies that are part of an ownership cycle."""
        members = rings.rings(self._between_companies().select("src", "dst"))
        return members.selectExpr(
            "node AS cvrNummer", "group_id AS ring_id", "group_size AS ring_size"
        )

    def ultimate_parents(self) -> DataFrame:
        """Return each company's majority owner and ultimate parent, which is null if the chain leads into a cycle."""
        parents = stage(
            self._between_companies()
            .filter("share > 0.5")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.min_by("src", F.struct(-F.col("share"), "src")).alias("parent"))
        )
        chains = parents.join(forest.find_roots(parents), "node").withColumnRenamed(
            "node", "cvrNummer"
        )
        return self._companies.join(chains, "cvrNummer", "left").selectExpr(
            "cvrNummer",
            "parent",
            "if(parent IS NULL, cvrNummer, top) AS ultimate_parent",
            "if(parent IS NULL, 0, depth) AS depth",
        )

    def beneficial_owners(
        self, threshold: float = 0.25, max_chain_length: int = 20
    ) -> DataFrame:
        """Find persons whose share in a company, summed over all ownership chains, exceeds ``threshold``.

        Persons who cannot exceed it are pruned first, to avoid joining a fund's many small owners to its many holdings.
        """
        is_person = F.col("kind").eqNullSafe(company.PERSON)
        direct_stakes = (
            self._stakes.filter(is_person)
            .groupBy(
                F.col("participant").alias("origin"), F.col("cvrNummer").alias("node")
            )
            .agg(F.max("share").alias("weight"))
        )
        edges = (
            self._between_companies()
            .filter(~is_person)
            .groupBy("src", "dst")
            .agg(F.max("share").alias("factor"))
        )
        return (
            walks.walk_totals(
                walks.prune_starts(direct_stakes, edges, max_chain_length, threshold),
                edges,
                max_chain_length,
            )
            .filter(F.round("total", 9) > threshold)
            .select("node", "origin", "total", "direct", "shortest")
            .toDF(
                "cvrNummer", "person", "total_share", "direct_share", "shortest_chain"
            )
        )
