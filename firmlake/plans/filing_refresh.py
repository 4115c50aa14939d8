"""Upsert a new download into an existing filing table.

Only complete reads are merged, so rejected or interrupted reads have no effect. Existing rows are not shuffled
unless the download is too large to broadcast, and the table is swapped in as a whole.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.nested import quoted
from firmlake.operators import filings, inferred, wide
from firmlake.operators.joins import LookupTable
from firmlake.operators.json_profile import explode_fields
from firmlake.operators.relational import union_inferred
from firmlake.plans.download import Download, download_filings
from firmlake.plans.editions import DownloadVersions
from firmlake.plans.filing_index import decode_filings
from firmlake.plans.long_form import long_if_too_wide
from firmlake.plans.naming import FILINGS
from firmlake.sources import http
from firmlake.sources.search_index import PAGE_SIZE, DEFAULT_SLICES
from firmlake.storage.parquet import finish_swap, load_table, save_table, swap_table
from firmlake.storage.scratch import stage, temporary_stages

log = logging.getLogger(__name__)

_CHANGES_SCHEMA = "_id string, action string, report_changed boolean"


class FilingRefreshResult(NamedTuple):
    """The refreshed ``table``, the ``download``, and the ``changes`` made by this run.

    Each change has the filing's ``_id``, the ``action`` ('inserted' or 'replaced'), and ``report_changed``, which is
    true if the URL of its XML annual report changed, making its statement stale.
    """

    table: DataFrame
    changes: DataFrame
    download: Download


def _get_download_versions(
    spark: SparkSession, output: str, name: str
) -> DownloadVersions:
    return DownloadVersions(spark, output, f"{name}_refresh")


def is_up_to_date(spark: SparkSession, output: str, name: str = FILINGS) -> bool:
    """Return whether the table's last refresh finished with all reads complete."""
    return _get_download_versions(spark, output, name).is_finished


def _assign_hit_numbers(
    updates_df: DataFrame, replaced_df: DataFrame, next_hit_no: int
) -> DataFrame:
    """Assign each incoming filing its final ``hit_no``.

    ``_earlier`` holds the hit number and report URL of the filing it replaces, if any.
    """
    joined_df = updates_df.join(
        replaced_df.groupBy("_id").agg(F.expr("max((hit_no, report)) AS _earlier")),
        "_id",
        "left",
    )
    return joined_df.withColumn(
        "hit_no", F.coalesce("_earlier.hit_no", F.col("hit_no") + next_hit_no)
    )


def merge_filings(
    raw: DataFrame,
    output: str,
    name: str = FILINGS,
    infer: bool = False,
    max_columns: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Upsert raw hits into the table ``name``. Return the table and its change log, saved as ``{name}_changes``.

    The latest hit per ``_id`` replaces the entire existing row, so links missing from that hit are dropped. Hits
    without an ID are ignored, and no filing or column is removed. Replaced filings keep their ``hit_no`` and new ones
    are numbered after all existing ones, which preserves report order and makes the merge idempotent.

    Inferred fields are matched to existing columns by path. A column's type is widened only if new values require it.
    """
    spark = raw.sparkSession
    finish_swap(spark, output, name)
    target_df = load_table(spark, output, name)
    wide_table = filings.as_wide(target_df)
    next_hit_no = target_df.selectExpr("nvl(max(hit_no) + 1, 0)").first()[0]
    with temporary_stages(spark):
        with long_if_too_wide(lambda: explode_fields(raw), output, name):
            decoded_df, incoming_fields = decode_filings(
                raw, infer, max_columns=max_columns
            )
        updates_df = stage(
            filings.get_latest_deliveries(filings.with_link_map(decoded_df))
        )
        update_ids = LookupTable(updates_df.select("_id"), ["_id"])
        reports_df = target_df.selectExpr(
            "_id", "hit_no", f"{wide_table.cell(filings.REPORT_URL)} AS report"
        )
        numbered_df = stage(
            _assign_hit_numbers(
                updates_df, update_ids.onto(reports_df, "left_semi"), next_hit_no
            )
        )
        target_maps_df = filings.with_maps(target_df)
        unchanged_df = update_ids.onto(target_maps_df, "left_anti").select(
            *map(quoted, target_maps_df.columns)
        )
        rows = union_inferred([unchanged_df, numbered_df.drop("_earlier")])

        fields = inferred.merge_columns(
            [inferred.columns_of(target_df), incoming_fields]
        )
        layouts = wide_table.layout, wide.infer_layout(
            updates_df, filings.LINK_MAP_COLUMN, max_columns
        )
        layout = wide.merge_layouts(rows, filings.LINK_MAP_COLUMN, layouts, max_columns)
        with long_if_too_wide(lambda: filings.explode_links(rows), output, name):
            merged_df = filings.with_url_columns(
                rows, layout, fields, wide_table.plain_keys
            )
        changes_df = numbered_df.selectExpr(
            "_id",
            "if(_earlier IS NULL, 'inserted', 'replaced') AS action",
            f"{filings.LINK_MAP_COLUMN}['{filings.REPORT_URL}'] IS DISTINCT FROM _earlier.report AS report_changed",
        )
        changes_df = save_table(changes_df, output, f"{name}_changes")
        return swap_table(merged_df, output, name), changes_df


def refresh_filings(
    spark: SparkSession,
    endpoint: str,
    output: str,
    credentials: http.Credentials | None = None,
    name: str = FILINGS,
    page_size: int = PAGE_SIZE,
    reads: int = DEFAULT_SLICES,
    transport: http.Transport = http.send,
    infer: bool = False,
    max_columns: int | None = None,
) -> FilingRefreshResult:
    """Download the filing index and upsert hits from complete reads into the table ``name`` with ``merge_filings``.

    If no read completes, the table is left unchanged. While any read is incomplete, the refresh isn't marked as
    finished, and the next run retries only the incomplete reads.
    """
    finish_swap(spark, output, name)
    table = load_table(spark, output, name)
    versions = _get_download_versions(spark, output, name)
    version = versions.begin()
    download_dir = f"{output}/downloads/{name}_refresh_{version}"
    download = download_filings(
        spark, endpoint, download_dir, credentials, page_size, None, reads, transport
    )
    if download.complete_reads().isEmpty():
        log.warning("No read is complete, so %s stays as it was.", name)
        changes_df = spark.createDataFrame([], _CHANGES_SCHEMA)
    else:
        table, changes_df = merge_filings(
            download.numbered_hits(), output, name, infer, max_columns
        )
    if download.is_complete:
        versions.finish(version)
    return FilingRefreshResult(table, changes_df, download)
