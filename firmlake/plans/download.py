"""Download a search index and store its raw hits. Incomplete scrolls are logged and never published."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from firmlake.concurrency import run_concurrently
from firmlake.operators import scrolls
from firmlake.plans.naming import COMPANIES, FILINGS, with_year_suffix
from firmlake.schemas import INT
from firmlake.sources import http
from firmlake.sources.dumps import write_json_lines
from firmlake.sources.search_index import (
    COMPANY_INDEX,
    FILING_INDEX,
    PAGE_SIZE,
    DEFAULT_SLICES,
    ScrollClient,
    open_index,
)
from firmlake.storage import files
from firmlake.storage.commits import COMMIT, Keyed, TableSet
from firmlake.storage.scratch import checkpoint, temporary_stages

log = logging.getLogger(__name__)

_TABLES = {
    "reads": Keyed(("scroll_no",)),
    "counted": Keyed(("scroll_no",), named_by="reads"),
}
_PAGES, _JSON = "pages", "json"


class Download:
    """The data and state that a download has persisted in its folder across runs."""

    def __init__(self, spark: SparkSession, folder: str):
        self.tables = TableSet(spark, folder, _TABLES)

    @classmethod
    def at(cls, spark: SparkSession, output: str, name: str) -> Download:
        """Open the download called ``name`` in the output folder."""
        return cls(spark, f"{output}/{name}_download")

    @property
    def exists(self) -> bool:
        """Whether at least one run has committed."""
        return self.tables.commits > 0

    @property
    def json_folder(self) -> str:
        """The JSON Lines folder for hits from complete scrolls. It has a ``_SUCCESS`` file once all are complete."""
        return f"{self.tables.folder}/{_JSON}"

    @property
    def is_complete(self) -> bool:
        """Whether every scroll has returned all its hits."""
        return files.exists(self.tables.spark, f"{self.json_folder}/_SUCCESS")

    def reads(self) -> DataFrame:
        """Return the outcome of each scroll's latest attempt."""
        return self.tables.read("reads")

    def complete_reads(self) -> DataFrame:
        """Return the scrolls that fetched all their hits."""
        return self.reads().filter(F.col("outcome") == scrolls.COMPLETE)

    def incomplete_reads(self) -> DataFrame:
        """Return the incomplete scrolls, which a rerun would retry."""
        return self.reads().filter(F.col("outcome") != scrolls.COMPLETE)

    def _pages(self) -> DataFrame:
        reader = self.tables.spark.read.schema(
            StructType([*scrolls.PAGES_TABLE, StructField(COMMIT, INT)])
        )
        return reader.parquet(f"{self.tables.folder}/{_PAGES}").withColumnRenamed(
            COMMIT, "run_no"
        )

    def hits_read(self) -> DataFrame:
        """Return every hit from each scroll's latest attempt, with its position and the scroll's ``complete`` flag."""
        return scrolls.extract_hits(self._pages(), self.tables.read("counted"))

    def hits(self) -> DataFrame:
        """Return the hits from complete scrolls, with their positions."""
        return self.hits_read().filter("complete").drop("complete")

    def numbered_hits(self) -> DataFrame:
        """Return the hits from complete scrolls with a ``hit_no`` ordered by position, as input for the table jobs."""
        bound_exprs = "nvl(max(page_no), 0) + 1L", "nvl(max(array_size(ids)), 0)"
        max_pages, max_page_size = self._pages().selectExpr(*bound_exprs).first()
        hit_no = (
            F.col("scroll_no") * max_pages + F.col("page_no")
        ) * max_page_size + F.col("hit_pos")
        return self.hits().withColumn("hit_no", hit_no)


def download_companies(
    spark: SparkSession,
    endpoint: str,
    output: str,
    credentials: http.Credentials | None = None,
    page_size: int = PAGE_SIZE,
    year: int | None = None,
    reads: int = DEFAULT_SLICES,
    transport: http.Transport = http.send,
) -> Download:
    """Download all companies, or those last updated in ``year``.

    ``endpoint`` is the index's search URL or the path of a recorded request log. A restart retries only incomplete
    scrolls and must use the same slice count (``reads``). To download from scratch, use a new output folder.
    """
    client = ScrollClient(
        COMPANY_INDEX, endpoint, credentials, page_size, year, reads, transport
    )
    return _run_download(
        Download.at(spark, output, with_year_suffix(COMPANIES, year)), client
    )


def download_filings(
    spark: SparkSession,
    endpoint: str,
    output: str,
    credentials: http.Credentials | None = None,
    page_size: int = PAGE_SIZE,
    year: int | None = None,
    reads: int = DEFAULT_SLICES,
    transport: http.Transport = http.send,
) -> Download:
    """Download all filings, or those whose accounting period starts or ends in ``year``; see ``download_companies``."""
    client = ScrollClient(
        FILING_INDEX, endpoint, credentials, page_size, year, reads, transport
    )
    return _run_download(
        Download.at(spark, output, with_year_suffix(FILINGS, year)), client
    )


def _validate_slice_count(download: Download, reads: int) -> None:
    spark = download.tables.spark
    folder = f"{download.tables.folder}/_slices"
    if files.list_file_sizes(spark, folder).keys() - {str(reads)}:
        raise ValueError(
            "This download was started with another number of reads; its slices would not line up."
        )
    files.write_text_file(spark, f"{folder}/{reads}")


def _run_download(download: Download, client: ScrollClient) -> Download:
    tables = download.tables
    spark = download.tables.spark
    if http.is_http_url(client.endpoint):
        _validate_slice_count(download, client.reads)
    complete_scrolls_df = download.complete_reads() if download.exists else None

    with temporary_stages(spark), tables.commit():
        pages_df = open_index(spark, client).save_pages(
            complete_scrolls_df, tables.open_path(_PAGES)
        )
        audit = scrolls.audit_scrolls(pages_df, client.kind.attempts)
        requests_df = checkpoint(audit.counted_requests())
        run_concurrently(
            spark,
            lambda: write_json_lines(
                scrolls.extract_hits(pages_df, requests_df.filter("complete")),
                tables.open_path(_JSON),
            ),
            lambda: tables.write(
                "counted",
                requests_df.withColumn("run_no", F.lit(tables.commits)),
                replaced=audit.reads,
            ),
            lambda: tables.write("reads", audit.reads),
        )

    failure_counts = dict(
        download.incomplete_reads().groupBy("outcome").count().collect()
    )
    if failure_counts:
        log.warning(
            "Incomplete reads were left out of %s: %s",
            download.json_folder,
            failure_counts,
        )
    else:
        files.write_text_file(spark, f"{download.json_folder}/_SUCCESS")
    return download
