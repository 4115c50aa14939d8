"""Download an index, or one year of it, and save its tables in one call. Fields outside the declared schema are kept.

An export with an incomplete scroll isn't marked as finished, and a rerun fetches only the missing data. Such an export
never overwrites a complete table. If none exists, it saves the hits from the complete scrolls and marks the output as
partial. Rerunning a finished export starts a new download and overwrites that year's tables once it is complete.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from firmlake.concurrency import map_concurrently
from firmlake.operators.scrolls import HIT_ORDER
from firmlake.plans.company_panel import MODES, get_company_paths, save_companies
from firmlake.plans.download import Download, download_companies, download_filings
from firmlake.plans.editions import DownloadVersions
from firmlake.plans.filing_index import get_filings_path, save_filings
from firmlake.plans.naming import (
    COMPANIES,
    FILINGS,
    FORMATS,
    validate_choice,
    with_year_suffix,
)
from firmlake.sources import http
from firmlake.sources.search_index import PAGE_SIZE, DEFAULT_SLICES
from firmlake.storage.parquet import is_table_complete, mark_partial, read_parquet
from firmlake.storage.scratch import new_folder

log = logging.getLogger(__name__)


class ExportResult(NamedTuple):
    """The current ``tables`` by name, this run's ``download``, and whether it was written to them (``is_saved``)."""

    tables: dict[str, DataFrame]
    download: Download
    is_saved: bool


def _get_download_versions(
    spark: SparkSession, output: str, base: str, year: int | None
) -> DownloadVersions:
    return DownloadVersions(spark, output, f"{with_year_suffix(base, year)}_export")


def is_exported(
    spark: SparkSession, output: str, base: str, year: int | None = None
) -> bool:
    """Return whether the last export of ``{base}[_{year}]`` finished with every scroll complete."""
    return _get_download_versions(spark, output, base, year).is_finished


def _read_complete_tables(
    spark: SparkSession, paths: Mapping[str, str]
) -> dict[str, DataFrame]:
    def read_table(name: str) -> DataFrame:
        path = paths[name]
        return (
            spark.read.text(path).toDF("hit")
            if path.endswith(".json")
            else read_parquet(spark, path)
        )

    return map_concurrently(
        spark,
        [name for name, path in paths.items() if is_table_complete(spark, path)],
        read_table,
    )


def _run_export(
    versions: DownloadVersions,
    output: str,
    paths: Mapping[str, str],
    download_to: Callable[[str], Download],
    save_tables: Callable[[Download, str], dict[str, DataFrame]],
) -> ExportResult:
    version = versions.begin()
    download = download_to(f"{output}/downloads/{version}")
    spark = download.tables.spark
    if download.is_complete:
        tables = save_tables(download, output)
        versions.finish(version)
        return ExportResult(tables, download, is_saved=True)
    if complete_tables := _read_complete_tables(spark, paths):
        log.warning(
            "The download is incomplete, so the tables in %s stay as they were.", output
        )
        return ExportResult(complete_tables, download, is_saved=False)
    if download.complete_reads().isEmpty():
        log.warning("No read is complete, so no table is saved in %s.", output)
        return ExportResult(
            save_tables(download, new_folder(spark, "empty-export")),
            download,
            is_saved=False,
        )
    try:
        return ExportResult(save_tables(download, output), download, is_saved=True)
    finally:
        # Mark the written tables as partial even if another write fails, so they aren't mistaken for complete.
        for path in paths.values():
            if is_table_complete(spark, path):
                mark_partial(spark, path)


def export_companies(
    spark: SparkSession,
    endpoint: str,
    output: str,
    credentials: http.Credentials | None = None,
    year: int | None = None,
    page_size: int = PAGE_SIZE,
    mode: str = "panel",
    file_format: str = "parquet",
    reads: int = DEFAULT_SLICES,
    transport: http.Transport = http.send,
    max_columns: int | None = None,
) -> ExportResult:
    """Run ``download_companies``, then ``save_companies``."""
    validate_choice("mode", mode, MODES)
    validate_choice("format", file_format, FORMATS)
    download_args = credentials, page_size, year, reads, transport

    def save_tables(download: Download, folder: str) -> dict[str, DataFrame]:
        return save_companies(
            download.hits(),
            folder,
            year,
            mode,
            file_format,
            infer=True,
            max_columns=max_columns,
        )

    versions = _get_download_versions(spark, output, COMPANIES, year)
    paths = get_company_paths(output, year, mode, file_format)
    return _run_export(
        versions,
        output,
        paths,
        lambda folder: download_companies(spark, endpoint, folder, *download_args),
        save_tables,
    )


def export_filings(
    spark: SparkSession,
    endpoint: str,
    output: str,
    credentials: http.Credentials | None = None,
    year: int | None = None,
    page_size: int = PAGE_SIZE,
    file_format: str = "parquet",
    reads: int = DEFAULT_SLICES,
    transport: http.Transport = http.send,
    max_columns: int | None = None,
) -> ExportResult:
    """Run ``download_filings``, then ``save_filings``. The flat table includes each hit's position in the download."""
    validate_choice("format", file_format, FORMATS)
    download_args = credentials, page_size, year, reads, transport

    def save_tables(download: Download, folder: str) -> dict[str, DataFrame]:
        options = {"infer": True, "carry": HIT_ORDER, "max_columns": max_columns}
        return {
            FILINGS: save_filings(
                download.numbered_hits(), folder, year, file_format, **options
            )
        }

    versions = _get_download_versions(spark, output, FILINGS, year)
    paths = {FILINGS: get_filings_path(output, year, file_format)}
    return _run_export(
        versions,
        output,
        paths,
        lambda folder: download_filings(spark, endpoint, folder, *download_args),
        save_tables,
    )
