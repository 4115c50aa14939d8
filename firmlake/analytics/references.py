"""Referential integrity checks across companies, filings and reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.concurrency import run_concurrently
from firmlake.functions import company, documents
from firmlake.operators import filings, statements, xbrl
from firmlake.operators.companies import get_current_companies
from firmlake.operators.hits import filing_schema, decode_readable_hits
from firmlake.operators.relational import union_all
from firmlake.storage.scratch import stage


def _filing_references(raw_filings: DataFrame) -> DataFrame:
    period_end_path = "regnskab.regnskabsperiode.slutDato"
    return decode_readable_hits(
        raw_filings, filing_schema("cvrNummer", "dokumenter", period_end_path)
    ).select(
        *("_id", "hit_no", F.col("_source.cvrNummer").cast("string").alias("filer")),
        F.col(f"_source.{period_end_path}").alias(filings.PERIOD_END),
        documents.annual_report_url("_source.dokumenter").alias(filings.REPORT_URL),
    )


def _count_referrers(
    issue: str, df: DataFrame, target: Column, count_expr: Column
) -> DataFrame:
    by_target = df.filter(target.isNotNull()).groupBy(
        target.cast("string").alias("target")
    )
    return by_target.agg(count_expr.alias("referrers")).select(
        F.lit(issue).alias("issue"), "*"
    )


def _find_filer_mismatches(latest_filings: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the ``url`` and ``filings`` count for each filer that has no facts in the report at that URL."""
    counts = latest_filings.groupBy(
        F.col(filings.REPORT_URL).alias("url"), "filer"
    ).agg(F.count("*").alias("filings"))
    used_contexts = reports.select("url", F.inline("contexts")).filter("has_facts")
    report_entities = used_contexts.selectExpr("url", "declaration.identifier AS filer")
    return counts.dropna().join(report_entities, ["url", "filer"], "left_anti")


def find_broken_references(
    hits: DataFrame, raw_filings: DataFrame, report_files: DataFrame
) -> DataFrame:
    """Return broken references by ``issue`` and ``target``, with the number of ``referrers`` for each.

    - 'unknown_filer': a filer's CVR number matches no company. Counts its filings.
    - 'unknown_participant': a participant's business key matches no company. Counts the companies that list it.
    - 'unknown_identifier': an XBRL identifier is not an exact match for any CVR number. Counts its statements.
    - 'filer_mismatch': the usable report at a URL has no facts about the filer. Counts the affected filings.

    References are aggregated before joining to avoid skew: a filer with a third of all filings becomes a single row.
    """
    participant_keys = F.array_distinct(
        company.field("deltagerRelation.deltager.forretningsnoegle")
    )
    companies, filing_refs, reports = run_concurrently(
        hits.sparkSession,
        lambda: stage(get_current_companies(hits, participants=participant_keys)),
        lambda: stage(_filing_references(raw_filings)),
        lambda: stage(xbrl.read_reports(report_files, tags=())),
    )
    latest_filings = filings.get_latest_deliveries(filing_refs)
    row_count = F.count("*")
    contexts = statements.own_year_contexts(
        filings.deduplicate_report_links(filings.select_annual_reports(filing_refs)),
        reports,
    )
    referrer_counts = [
        _count_referrers("unknown_filer", latest_filings, F.col("filer"), row_count),
        _count_referrers(
            "unknown_participant",
            companies.select(F.explode("participants").alias("key")),
            F.col("key"),
            row_count,
        ),
        _count_referrers(
            "unknown_identifier",
            contexts.select(*statements.KEY).distinct(),
            F.col("identifier"),
            row_count,
        ),
    ]
    unmatched = union_all(referrer_counts).join(
        companies.selectExpr("string(cvrNummer) AS target"), "target", "left_anti"
    )
    candidates = _count_referrers(
        "filer_mismatch",
        _find_filer_mismatches(latest_filings, reports),
        F.col("url"),
        F.sum("filings"),
    )
    filer_mismatches = candidates.join(
        reports.selectExpr("url AS target"), "target", "left_semi"
    )
    return unmatched.unionByName(filer_mismatches).select(
        "issue", "target", "referrers"
    )
