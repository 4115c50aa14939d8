"""Run the end-to-end pipeline, from download to the company panel, the filing index and the yearly statements."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.concurrency import map_concurrently, run_concurrently
from firmlake.operators import filings, wide
from firmlake.operators.counts import count_by_table, with_empty_tables
from firmlake.operators.json_profile import explode_fields
from firmlake.operators.panel import PANEL_TABLES, get_cvr_column
from firmlake.operators.relational import union_all
from firmlake.operators.scrolls import HIT_ORDER
from firmlake.plans import statements
from firmlake.plans.company_panel import save_panel_from_json
from firmlake.plans.download import Download, download_companies, download_filings
from firmlake.plans.filing_index import decode_filings, save_flat_filings
from firmlake.plans.long_form import long_if_too_wide
from firmlake.plans.naming import COMPANIES, FILINGS, STATEMENTS, with_year_suffix
from firmlake.sources import http
from firmlake.sources.reports import ReportSource
from firmlake.sources.search_index import PAGE_SIZE, DEFAULT_SLICES
from firmlake.storage.parquet import load_table
from firmlake.storage.progress import ProgressTracker
from firmlake.storage.scratch import stage, temporary_stages

_COMPLETE_MARKER = "whole"


def _progress(spark: SparkSession, output: str, year: int | None) -> ProgressTracker:
    return ProgressTracker(spark, output, with_year_suffix("refresh", year))


def is_refreshed(spark: SparkSession, output: str, year: int | None = None) -> bool:
    """Return whether a refresh finished with all reads complete and no statement years pending."""
    return _COMPLETE_MARKER in _progress(spark, output, year).finished()


def refresh_register(
    spark: SparkSession,
    company_endpoint: str,
    filing_endpoint: str,
    reports: ReportSource,
    output: str,
    credentials: http.Credentials | None = None,
    transport: http.Transport = http.send,
    year: int | None = None,
    page_size: int = PAGE_SIZE,
    reads: int = DEFAULT_SLICES,
    infer: bool = False,
    max_columns: int | None = None,
) -> dict[str, DataFrame]:
    """Build a snapshot of the register in ``output``, optionally for one ``year``, and return its tables by name.

    Companies and filings are independent and run concurrently. Raw hits are persisted so that downstream steps never
    download them again. Incomplete reads are reported and excluded; a restart retries them and resumes at the first
    unfinished step. Each step's progress marker includes the number of complete reads it was built from, so the step
    reruns when more reads complete. With ``infer``, undeclared fields are kept. Every field, URL key and tag gets a
    column, subject to ``max_columns``.
    """
    companies_name = with_year_suffix(COMPANIES, year)
    filings_name = with_year_suffix(FILINGS, year)
    progress = _progress(spark, output, year)
    completed_steps = progress.finished()

    def load_or_download(
        download_fn: Callable[..., Download], endpoint: str, name: str
    ) -> tuple[Download, int]:
        download = Download.at(spark, output, name)
        # Retry only live endpoints: replaying recorded responses would reproduce the same failures.
        if not download.exists or (
            http.is_http_url(endpoint) and not download.is_complete
        ):
            download = download_fn(
                spark, endpoint, output, credentials, page_size, year, reads, transport
            )
        return download, download.complete_reads().count()

    def refresh_companies() -> bool:
        download, num_complete_reads = load_or_download(
            download_companies, company_endpoint, companies_name
        )
        if (step := f"company_panel-{num_complete_reads}") not in completed_steps:
            save_panel_from_json(
                download.hits().select("hit"),
                output,
                companies_name,
                infer,
                max_columns,
            )
            progress.mark(step)
        return download.is_complete

    def refresh_filings() -> bool:
        download, num_complete_reads = load_or_download(
            download_filings, filing_endpoint, filings_name
        )
        if (step := f"filing_index-{num_complete_reads}") not in completed_steps:
            with long_if_too_wide(
                lambda: explode_fields(download.hits()), output, filings_name
            ):
                decoded_df, fields = decode_filings(
                    download.hits(), infer, max_columns=max_columns
                )
            with temporary_stages(spark):
                flat_df = stage(filings.with_link_map(decoded_df, carry=HIT_ORDER))
                save_flat_filings(
                    flat_df,
                    wide.infer_layout(flat_df, filings.LINK_MAP_COLUMN, max_columns),
                    output,
                    filings_name,
                    fields,
                )
            progress.mark(step)
        # Years built from an earlier, partial filing index may be missing statements, so rebuild them.
        resume = not any(
            marker.startswith("filing_index-") for marker in completed_steps - {step}
        )
        if (step := f"yearly_statements-{num_complete_reads}") not in completed_steps:
            options = {
                "resume": resume,
                "order": F.struct(*HIT_ORDER),
                "max_columns": max_columns,
            }
            summary = statements.save_years(
                load_table(spark, output, filings_name),
                reports,
                output,
                year,
                **options,
            )
            if not summary.raise_failures().is_whole:
                return False
            progress.mark(step)
        return download.is_complete

    if all(run_concurrently(spark, refresh_companies, refresh_filings)):
        progress.mark(_COMPLETE_MARKER)
    table_names = {table: f"{companies_name}_{table}" for table in PANEL_TABLES} | {
        FILINGS: filings_name
    }
    tables = map_concurrently(
        spark, table_names, lambda table: load_table(spark, output, table_names[table])
    )
    yearly_dfs = statements.read_years(spark, output)
    return tables | {
        with_year_suffix(STATEMENTS, saved_year): yearly_dfs[saved_year]
        for saved_year in yearly_dfs
        if year in (None, saved_year)
    }


def describe_register(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute ``row_count`` and ``company_count`` for each table returned by ``refresh_register``."""

    def select_company_keys(name: str, df: DataFrame) -> DataFrame:
        key_expr = (
            "identifier"
            if name.startswith(STATEMENTS)
            else f"string({get_cvr_column(name)})"
        )
        return df.selectExpr(f"'{name}' AS table_name", f"{key_expr} AS company")

    keys_df = union_all(select_company_keys(name, df) for name, df in tables.items())
    return with_empty_tables(
        count_by_table(keys_df, "company", "company_count"), list(tables)
    )
