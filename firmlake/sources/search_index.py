"""Live and recorded sources for the register's two search indexes. Both produce a log of requests and responses."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import count
from typing import Protocol
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from firmlake.concurrency import map_concurrently
from firmlake.functions.values import instant, lenient_year, utc_date
from firmlake.operators import scrolls
from firmlake.operators.joins import LookupTable
from firmlake.schemas import REQUEST_LOG_TABLE
from firmlake.session import set_default_batch_size
from firmlake.sources import http
from firmlake.storage import files
from firmlake.storage.parquet import write_parquet
from firmlake.storage.scratch import checkpoint

PAGE_SIZE = 3_000
DEFAULT_SLICES = 16

_PAGE_TIMEOUT = 300
_RELEASE_TIMEOUT = 10


@dataclass(frozen=True)
class IndexConfig:
    """Scroll settings for an index: keep-alive, maximum attempts per follow-up page, and the year filter's fields."""

    keep_alive: str
    attempts: int
    year_fields: tuple[str, ...]
    year_of: Callable[[Column], Column]

    def query(self, year: int | None) -> dict:
        """Build a query for documents with any of the date fields in ``year``, or for all documents if it is None."""
        if year is None:
            return {"match_all": {}}
        date_range = {"gte": f"{year:04}-01-01", "lt": f"{year + 1:04}-01-01"}
        return {
            "bool": {
                "should": [{"range": {name: date_range}} for name in self.year_fields]
            }
        }

    def finds(self, hit: Column, year: int) -> Column:
        """Return whether ``hit``, a JSON string, matches the query for ``year``."""
        dates = (
            F.get_json_object(hit, f"$._source.{name}") for name in self.year_fields
        )
        return F.array_contains(F.array(*map(self.year_of, dates)), year)


COMPANY_INDEX = IndexConfig(
    "5m",
    3,
    ("Vrvirksomhed.sidstOpdateret",),
    lambda text: F.year(utc_date(instant(text))),
)
FILING_INDEX = IndexConfig(
    "1m",
    1,
    ("regnskab.regnskabsperiode.startDato", "regnskab.regnskabsperiode.slutDato"),
    lenient_year,
)


class SearchIndex(Protocol):
    """Interface for a source of scroll pages."""

    def save_pages(self, finished_df: DataFrame | None, folder: str) -> DataFrame:
        """Save and return the parsed pages of every scroll whose ``scroll_no`` is not in ``finished_df``."""


@dataclass(frozen=True)
class ScrollClient:
    """Scrolls through one slice of an index. The server splits the index evenly into ``reads`` disjoint slices."""

    kind: IndexConfig
    endpoint: str
    credentials: http.Credentials | None = None
    page_size: int = PAGE_SIZE
    year: int | None = None
    reads: int = DEFAULT_SLICES
    transport: http.Transport = http.send

    def pages(self, scroll_no: int) -> Iterator[tuple[int, http.Response]]:
        """Yield each request's page number and response until a page is empty or fails. Always clear the scroll."""
        scroll_url = urljoin(self.endpoint, "/_search/scroll")
        search = {"size": self.page_size, "sort": ["_doc"], "track_total_hits": True}
        search["query"] = self.kind.query(self.year)
        if self.reads > 1:
            search["slice"] = {"id": scroll_no, "max": self.reads}

        url = f"{self.endpoint}?scroll={self.kind.keep_alive}"
        payload = search
        max_attempts = 1
        scroll_id = None
        try:
            for page_no in count():
                for _ in range(max_attempts):
                    response = self._send("POST", url, payload, _PAGE_TIMEOUT)
                    next_scroll_id, has_hits = _peek_response(response)
                    scroll_id = scroll_id if next_scroll_id is None else next_scroll_id
                    yield page_no, response
                    if response.status is not None:
                        break
                if next_scroll_id is None or not has_hits:
                    return
                url, max_attempts = scroll_url, self.kind.attempts
                payload = {"scroll": self.kind.keep_alive, "scroll_id": scroll_id}
        finally:
            if scroll_id is not None:
                self._send(
                    "DELETE", scroll_url, {"scroll_id": [scroll_id]}, _RELEASE_TIMEOUT
                )

    def _send(
        self, method: str, url: str, payload: dict, timeout: float
    ) -> http.Response:
        headers = {
            "Content-Type": "application/json",
            **(self.credentials.header() if self.credentials else {}),
        }
        return self.transport(
            http.Request(method, url, timeout, json.dumps(payload).encode(), headers)
        )


def _peek_response(response: http.Response) -> tuple[object, bool]:
    """Return the response's scroll ID and whether it has hits. Completeness is checked by the scroll audit."""
    scroll_id = None
    with suppress(ValueError, TypeError, KeyError):
        if response.status == 200:
            page = json.loads(response.content)
            scroll_id = page["_scroll_id"]
            hits = page["hits"]["hits"]
            return scroll_id, isinstance(hits, list) and bool(hits)
    return scroll_id, False


def _parse_and_filter_pages(log_df: DataFrame, client: ScrollClient) -> DataFrame:
    """Parse the pages and null out hits outside the client's year, as a recording may come from a different query."""
    pages_df = scrolls.parse_pages(log_df)
    if client.year is None:
        return pages_df
    return pages_df.withColumn(
        "hits",
        F.transform(
            "hits", lambda hit: F.when(client.kind.finds(hit, client.year), hit)
        ),
    )


@dataclass(frozen=True)
class RecordedIndex:
    """Replays a saved request log instead of querying the server. Scrolls cannot continue past the recording."""

    spark: SparkSession
    client: ScrollClient

    def save_pages(self, finished_df: DataFrame | None, folder: str) -> DataFrame:
        """Save the recorded pages of the unfinished scrolls."""
        log_df = self.spark.read.schema(REQUEST_LOG_TABLE).parquet(self.client.endpoint)
        if finished_df is not None:
            log_df = LookupTable(
                checkpoint(finished_df.select("scroll_no")), ["scroll_no"]
            ).onto(log_df, "left_anti")
        return write_parquet(
            _parse_and_filter_pages(log_df, self.client), f"{folder}/read=recorded"
        )


@dataclass(frozen=True)
class LiveIndex:
    """Reads a live server with one Spark job per scroll. A retried task starts over with a new scroll ID."""

    spark: SparkSession
    client: ScrollClient

    def save_pages(self, finished_df: DataFrame | None, folder: str) -> DataFrame:
        """Run the unfinished scrolls, saving each as it ends. Scrolls completed by an interrupted run are reused."""
        spark, client = self.spark, self.client
        pending = set(range(client.reads)) - (
            set() if finished_df is None else _collect_scroll_numbers(finished_df)
        )
        paths = {scroll_no: f"{folder}/read={scroll_no}" for scroll_no in pending}
        if saved_paths := [
            path for path in paths.values() if files.exists(spark, f"{path}/_SUCCESS")
        ]:
            scrolls_df = scrolls.audit_scrolls(
                self._load(saved_paths), client.kind.attempts
            ).reads
            pending -= _collect_scroll_numbers(
                scrolls_df.where(F.col("outcome") == scrolls.COMPLETE)
            )
        map_concurrently(
            spark,
            sorted(pending),
            lambda scroll_no: self._save_read(scroll_no, paths[scroll_no]),
            client.reads,
        )
        return self._load(paths.values())

    def _load(self, paths: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(scrolls.PAGES_TABLE).parquet(*paths)

    def _save_read(self, scroll_no: int, path: str) -> None:
        client = self.client
        schema = to_arrow_schema(REQUEST_LOG_TABLE)

        def run_scroll(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for request_no, (page_no, response) in enumerate(
                client.pages(scroll_no), start=scroll_no << 32
            ):
                body = (
                    None
                    if response.content is None
                    else response.content.decode(errors="replace")
                )
                row = (
                    request_no,
                    scroll_no,
                    page_no,
                    datetime.now(UTC),
                    response.status,
                    body,
                )
                yield pa.record_batch([[value] for value in row], schema=schema)

        log_df = self.spark.range(1, numPartitions=1).mapInArrow(
            run_scroll, REQUEST_LOG_TABLE
        )
        write_parquet(_parse_and_filter_pages(log_df, client), path)


def _collect_scroll_numbers(scrolls_df: DataFrame) -> set[int]:
    return {row.scroll_no for row in scrolls_df.select("scroll_no").collect()}


def open_index(spark: SparkSession, client: ScrollClient) -> SearchIndex:
    """Open the live index if the client's endpoint is an HTTP URL, otherwise the request log saved at that path."""
    set_default_batch_size(spark)
    return (LiveIndex if http.is_http_url(client.endpoint) else RecordedIndex)(
        spark, client
    )
