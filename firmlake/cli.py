"""Command-line interface with one subcommand per job. The exit status is 1 if a job only partially completes."""

from __future__ import annotations

import argparse
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from firmlake.concurrency import map_concurrently
from firmlake.operators.filings import select_annual_reports
from firmlake.operators.translate import translate_to_english
from firmlake.operators.wide import TooManyColumnsError
from firmlake.plans import company_panel, download, export, filing_index, statements
from firmlake.plans.amendments import AmendedStatements
from firmlake.plans.current import CurrentCompanies, CurrentPanel
from firmlake.plans.english_panel import publish_in_english
from firmlake.plans.filing_refresh import refresh_filings
from firmlake.plans.ingest import IngestedUpdates
from firmlake.plans.naming import COMPANIES, FORMATS
from firmlake.plans.refresh import describe_register, is_refreshed, refresh_register
from firmlake.plans.reports import FetchedReports
from firmlake.plans.version_archive import VersionArchive
from firmlake.plans.yearly_panels import merge_yearly_panels
from firmlake.queries.catalog import all_queries
from firmlake.session import build_session
from firmlake.sources.dumps import read_raw_dumps
from firmlake.sources.http import Credentials
from firmlake.sources.landing import read_path, stream_table
from firmlake.sources.reports import (
    BATCH_SIZE,
    ReportArchive,
    ReportServer,
    ReportSource,
)
from firmlake.sources.search_index import PAGE_SIZE, DEFAULT_SLICES
from firmlake.storage.parquet import read_parquet, save_table
from firmlake.streaming.companies import AppendedPanel, LatestRecords, StatusChanges
from firmlake.streaming.filings import (
    StreamingStatements,
    WeeklyFilingCounts,
    union_filings_and_reports,
)

# Read credentials from the environment, because command-line arguments appear in process lists and cluster logs.
USERNAME = "FIRMLAKE_USERNAME"
PASSWORD = "FIRMLAKE_PASSWORD"

Command = Callable[[SparkSession, Namespace], bool | None]

_DOWNLOADS = {
    "companies": download.download_companies,
    "filings": download.download_filings,
}
_STREAMS = {
    LatestRecords: ["company_updates"],
    AppendedPanel: ["company_updates"],
    StatusChanges: ["company_updates"],
    WeeklyFilingCounts: ["filing_hits"],
    StreamingStatements: ["filing_hits", "report_files"],
}
_OPTIONS = {
    "index": {"choices": list(_DOWNLOADS)},
    "job": {"choices": [job.NAME for job in _STREAMS]},
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "endpoint": {
        "help": "the index's search URL, or the path of a recorded request log"
    },
    "company_endpoint": {
        "help": "the company index's search URL, or a recorded request log"
    },
    "filing_endpoint": {
        "help": "the filing index's search URL, or a recorded request log"
    },
    "hits": {"help": "a Parquet table of hits, or the folder that a download made"},
    "run": {
        "help": "a Parquet table of new filing hits, numbered on from the earlier runs"
    },
    "updates": {"help": "a Parquet table of raw company updates"},
    "filings": {"help": "a saved flat filing table"},
    "table": {"help": "a saved panel table"},
    "landing": {"help": "the folder with the landing tables"},
    "folder": {"help": "the folder that an earlier command saved its tables in"},
    "instant": {
        "type": datetime.fromisoformat,
        "help": "a time with its zone, such as 2024-06-30T00:00Z",
    },
    "--base": {
        "default": COMPANIES,
        "help": "how the panel's table names start (default: %(default)s)",
    },
    "--totals": {
        "action": "store_true",
        "help": "use only facts without dimensions: no group or segment figures",
    },
    "--once": {
        "action": "store_true",
        "help": "keep only the last delivery of each filing",
    },
    "--dump": {
        "action": "store_true",
        "help": "the hits are JSON dumps: arrays or JSON Lines",
    },
    "--year": {"type": int, "help": "only this year"},
    "--years": {
        "type": int,
        "nargs": "+",
        "metavar": "YEAR",
        "help": "one year, or a first and a last (default: all)",
    },
    "--mode": {"choices": company_panel.MODES, "default": "panel"},
    "--format": {"choices": FORMATS, "default": "parquet"},
    "--infer": {
        "action": "store_true",
        "help": "keep fields that the declared schema doesn't have",
    },
    "--max-columns": {
        "type": int,
        "help": "give columns to only so many tags, links or fields (default: to all)",
    },
    "--redo": {"action": "store_true", "help": "write finished years again"},
    "--retry": {
        "action": "store_true",
        "help": "write the years again in which some request went unanswered",
    },
    "--panel": {
        "action": "store_true",
        "help": "keep the 22 panel tables, not whole documents",
    },
    "--page-size": {"type": int, "default": PAGE_SIZE},
    "--reads": {
        "type": int,
        "default": DEFAULT_SLICES,
        "help": "cursors to read side by side",
    },
    "--archive": {
        "help": "archived reports to use in place of the web: a table, or the output of fetch-reports"
    },
    "--batch-size": {
        "type": int,
        "default": BATCH_SIZE,
        "help": "URLs that one task fetches",
    },
    "--every": {
        "help": "keep running at an interval such as '5 minutes' (default: catch up and stop)"
    },
    "--files-per-batch": {"type": int},
}


def _credentials_from_env() -> Credentials | None:
    return (
        Credentials(os.environ[USERNAME], os.environ.get(PASSWORD, ""))
        if USERNAME in os.environ
        else None
    )


def _read_hits(spark: SparkSession, args: Namespace, table: str) -> DataFrame:
    if args.dump:
        return read_raw_dumps(spark, args.hits).select("hit_no", "hit")
    downloaded = download.Download(spark, args.hits)
    return (
        downloaded.numbered_hits()
        if downloaded.exists
        else read_path(spark, args.hits, table)
    )


def _load_report_source(spark: SparkSession, args: Namespace) -> ReportSource:
    if not args.archive:
        return ReportServer(args.batch_size)
    fetched = FetchedReports(spark, args.archive)
    return (
        fetched.archive()
        if fetched.exists
        else ReportArchive(read_path(spark, args.archive, "report_files"))
    )


def _column_options(args: Namespace) -> dict[str, object]:
    return {"infer": args.infer, "max_columns": args.max_columns}


def _download(spark: SparkSession, args: Namespace) -> bool:
    """Download an index and save its raw hits."""
    job = _DOWNLOADS[args.index]
    result = job(
        spark,
        args.endpoint,
        args.output,
        _credentials_from_env(),
        args.page_size,
        args.year,
        args.reads,
    )
    return result.is_complete


def _export(spark: SparkSession, args: Namespace) -> bool:
    """Download an index and save its tables, including every field found in the documents."""
    job = (
        partial(export.export_companies, mode=args.mode)
        if args.index == "companies"
        else export.export_filings
    )
    options = {
        "year": args.year,
        "page_size": args.page_size,
        "file_format": args.format,
        "reads": args.reads,
    }
    result = job(
        spark,
        args.endpoint,
        args.output,
        _credentials_from_env(),
        max_columns=args.max_columns,
        **options,
    )
    return result.download.is_complete


def _companies(spark: SparkSession, args: Namespace) -> None:
    """Save company hits as a panel, as a wide table or as JSON."""
    hits = _read_hits(spark, args, "company_hits")
    company_panel.save_companies(
        hits, args.output, args.year, args.mode, args.format, **_column_options(args)
    )


def _companies_by_year(spark: SparkSession, args: Namespace) -> None:
    """Save one company panel per year of last update."""
    company_panel.backfill_panels(
        _read_hits(spark, args, "company_hits"), args.output, args.years, not args.redo
    )


def _merge_years(spark: SparkSession, args: Namespace) -> None:
    """Merge the yearly company panels, keeping the latest year for each company."""
    merge_yearly_panels(spark, args.folder, args.output)


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Build history tables from all company versions, recording when each row was known."""
    updates = read_path(spark, args.updates, "company_updates")
    VersionArchive(spark, args.output).build(
        _read_hits(spark, args, "company_hits"), updates
    )


def _known_at(spark: SparkSession, args: Namespace) -> None:
    """Save an archive's history tables as they were known at a given timestamp."""
    tables = VersionArchive(spark, args.folder).known_at(args.instant)
    map_concurrently(
        spark,
        tables,
        lambda name: save_table(tables[name], args.output, f"{COMPANIES}_known_{name}"),
    )


def _filings(spark: SparkSession, args: Namespace) -> None:
    """Save filing hits as a flat table or as JSON."""
    hits = _read_hits(spark, args, "filing_hits")
    filing_index.save_filings(
        hits,
        args.output,
        args.year,
        args.format,
        once=args.once,
        **_column_options(args),
    )


def _refresh_filings(spark: SparkSession, args: Namespace) -> bool:
    """Refresh the output folder's filing table from a new download."""
    options = {
        "page_size": args.page_size,
        "reads": args.reads,
        **_column_options(args),
    }
    return refresh_filings(
        spark, args.endpoint, args.output, _credentials_from_env(), **options
    ).download.is_complete


def _filings_by_year(spark: SparkSession, args: Namespace) -> None:
    """Save one flat filing table per year."""
    hits = _read_hits(spark, args, "filing_hits")
    filing_index.backfill_filings(
        hits, args.output, args.years, not args.redo, **_column_options(args)
    )


def _stack_filings(spark: SparkSession, args: Namespace) -> None:
    """Union the output folder's yearly filing tables and deduplicate the filings."""
    filing_index.union_filing_years(spark, args.output, max_columns=args.max_columns)


def _fetch_reports(spark: SparkSession, args: Namespace) -> None:
    """Fetch and archive the annual reports linked from a filing table."""
    links = select_annual_reports(read_parquet(spark, args.filings), args.years)
    FetchedReports(spark, args.output).fetch(links, _load_report_source(spark, args))


def _statements(spark: SparkSession, args: Namespace) -> bool:
    """Save one wide statement table per year."""
    first_year, last_year = (
        (args.years[0], args.years[-1]) if args.years else (None, None)
    )
    filings = read_parquet(spark, args.filings)
    report_source = _load_report_source(spark, args)
    options = {
        "resume": not args.redo,
        "retry": args.retry,
        "max_columns": args.max_columns,
        "totals": args.totals,
    }
    return statements.save_years(
        filings, report_source, args.output, first_year, last_year, **options
    ).is_whole


def _stack_statements(spark: SparkSession, args: Namespace) -> None:
    """Union the output folder's yearly statement tables, keeping the tags from all years."""
    statements.save_unioned_years(spark, args.output, max_columns=args.max_columns)


def _refresh(spark: SparkSession, args: Namespace) -> bool:
    """Run the download, panel, filing index and statement jobs."""
    endpoints = (args.company_endpoint, args.filing_endpoint)
    options = {
        "year": args.year,
        "page_size": args.page_size,
        "reads": args.reads,
        **_column_options(args),
    }
    tables = refresh_register(
        spark,
        *endpoints,
        _load_report_source(spark, args),
        args.output,
        _credentials_from_env(),
        **options,
    )
    describe_register(tables).show(len(tables), truncate=False)
    return is_refreshed(spark, args.output, args.year)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest raw company updates as typed hits and quarantine invalid records."""
    IngestedUpdates(spark, args.output).ingest(
        read_path(spark, args.updates, "company_updates")
    )


def _update(spark: SparkSession, args: Namespace) -> None:
    """Initialise the current companies from a bulk download, then upsert the updates."""
    target = (CurrentPanel if args.panel else CurrentCompanies)(spark, args.output)
    target.load(_read_hits(spark, args, "company_hits"))
    target.merge(read_path(spark, args.updates, "company_updates"))


def _amend(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of filings into the statements, with amendments taking precedence."""
    AmendedStatements(spark, args.output).merge(
        read_path(spark, args.run, "filing_hits"), _load_report_source(spark, args)
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates tables as files arrive in a landing folder."""
    job, tables = next(
        (job, tables) for job, tables in _STREAMS.items() if job.NAME == args.job
    )
    streams = [
        stream_table(spark, args.landing, table, args.files_per_batch)
        for table in tables
    ]
    stream = (
        union_filings_and_reports(*streams)
        if job is StreamingStatements
        else streams[0]
    )
    job(spark, args.output).start(stream, args.every).awaitTermination()


def _translate(spark: SparkSession, args: Namespace) -> None:
    """Save a panel table in English."""
    name = args.table.rstrip("/").rpartition("/")[2].removesuffix(".parquet")
    save_table(
        translate_to_english(read_parquet(spark, args.table)),
        args.output,
        f"{name}_english",
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Save all panel tables in English, with a codebook."""
    publish_in_english(spark, args.folder, args.output, args.base)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query and save its result."""
    save_table(all_queries()[args.name](spark, args.landing), args.output, args.name)


_COMMANDS: dict[str, tuple[Command, str]] = {
    "download": (_download, "index endpoint --year --page-size --reads"),
    "export": (
        _export,
        "index endpoint --year --page-size --reads --mode --format --max-columns",
    ),
    "companies": (
        _companies,
        "hits --dump --year --mode --format --infer --max-columns",
    ),
    "companies-by-year": (_companies_by_year, "hits --dump --years --redo"),
    "merge-years": (_merge_years, "folder"),
    "archive": (_archive, "hits updates --dump"),
    "known-at": (_known_at, "folder instant"),
    "filings": (_filings, "hits --dump --year --format --once --infer --max-columns"),
    "refresh-filings": (
        _refresh_filings,
        "endpoint --page-size --reads --infer --max-columns",
    ),
    "filings-by-year": (
        _filings_by_year,
        "hits --dump --years --redo --infer --max-columns",
    ),
    "stack-filings": (_stack_filings, "--max-columns"),
    "fetch-reports": (_fetch_reports, "filings --years --archive --batch-size"),
    "statements": (
        _statements,
        "filings --years --totals --redo --retry --archive --batch-size --max-columns",
    ),
    "stack-statements": (_stack_statements, "--max-columns"),
    "refresh": (
        _refresh,
        "company_endpoint filing_endpoint --year --page-size --reads --infer --archive --batch-size --max-columns",
    ),
    "ingest": (_ingest, "updates"),
    "update": (_update, "hits updates --dump --panel"),
    "amend": (_amend, "run --archive --batch-size"),
    "stream": (_stream, "job landing --every --files-per-batch"),
    "translate": (_translate, "table"),
    "publish": (_publish, "folder --base"),
    "query": (_query, "name landing"),
}


def parse_args(argv: Sequence[str] | None = None) -> Namespace:
    """Parse and validate the arguments before a Spark session is started."""
    parser = argparse.ArgumentParser(prog="firmlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.add_argument(
            "--output", required=True, help="the folder for the job's tables"
        )
        subparser.set_defaults(command=handler)

    args = parser.parse_args(argv)
    if getattr(args, "years", None):
        if len(args.years) > 2 or args.years[0] > args.years[-1]:
            parser.error(
                "--years takes one year, or a first year and a last year that is not before it"
            )
        args.years = statements.year_range(*args.years)
    return args


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return the exit status."""
    args = parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("firmlake").setLevel(logging.INFO)
    try:
        return int(args.command(spark or build_session(), args) is False)
    except TooManyColumnsError as error:
        logging.getLogger(__name__).error("%s", error)
        return 1
