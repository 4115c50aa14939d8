"""Sources of XBRL reports for a list of URLs: an archive of recorded responses, or live HTTP requests."""

from __future__ import annotations

import math
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from firmlake.operators.joins import (
    LookupTable,
    having_keys,
    probably_having_keys,
    deduplicate_by_key,
)
from firmlake.schemas import REPORT_FILES_TABLE, prune_schema
from firmlake.sources import http
from firmlake.storage.scratch import stage

BATCH_SIZE = 1_000

_RESPONSE_SCHEMA = prune_schema(REPORT_FILES_TABLE, "url", "http_status", "content")
_TIMEOUT = 60
_MAX_BUFFERED_RESPONSES = 64
_MAX_FETCH_PARTITIONS = 16


class ReportSource(Protocol):
    """Interface for fetching reports by URL."""

    def answers(self, urls_df: DataFrame, exact: bool = True) -> DataFrame:
        """Return ``url``, ``http_status`` and ``content`` for the ``url`` values. URLs may be missing or duplicated.

        Callers that later join on the URL can pass ``exact=False``, which may also return a few unrequested URLs.
        """

    def with_answers(self, df: DataFrame) -> DataFrame:
        """Add ``http_status`` and ``content`` to staged rows with distinct ``url`` values, dropping unknown URLs."""

    def portions(self, num_urls: int) -> int:
        """Return how many chunks to save the responses in, so that an interrupted run wastes few requests."""


@dataclass(frozen=True)
class ReportArchive:
    """Serves reports from a table of archived responses instead of the network."""

    files: DataFrame

    def answers(self, urls_df: DataFrame, exact: bool = True) -> DataFrame:
        """Return the URLs' archived rows. With ``exact=False``, no content is shuffled for up to eight million URLs."""
        return (having_keys if exact else probably_having_keys)(
            self.files.select(*_RESPONSE_SCHEMA.names), urls_df, ["url"]
        )

    def with_answers(self, df: DataFrame) -> DataFrame:
        """Join each row to its deduplicated archived response. Content is shuffled only if ``df`` is large."""
        lookup = LookupTable(df, ["url"])
        if lookup.is_small:
            return lookup.onto(
                deduplicate_by_key(self.files.select(*_RESPONSE_SCHEMA.names), ["url"])
            )
        return self.answers(df, exact=False).dropDuplicates(["url"]).join(df, "url")

    def portions(self, num_urls: int) -> int:
        """Return 1, since rereading costs no requests and each chunk would scan the archive."""
        return 1


@dataclass(frozen=True)
class ReportServer:
    """Fetches reports over HTTP, about ``batch_size`` URLs per task and ``connections`` at a time.

    Failed requests are returned as rows. To avoid overloading the server, the task count is capped at ``max_tasks``,
    beyond which each task fetches more URLs.
    """

    batch_size: int = BATCH_SIZE
    connections: int = 8
    max_tasks: int = 128
    transport: http.Transport = http.send

    def answers(self, urls_df: DataFrame, exact: bool = True) -> DataFrame:
        """Fetch each distinct URL once. The result is always exact."""
        return self.with_answers(stage(urls_df.select("url").distinct()))

    def with_answers(self, df: DataFrame) -> DataFrame:
        """Fetch each row's URL. Responses are staged so that downstream actions don't repeat the requests."""
        transport = self.transport
        connections = self.connections

        def fetch_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with ThreadPoolExecutor(connections) as pool:
                for batch in batches:
                    for start in range(0, len(batch), _MAX_BUFFERED_RESPONSES):
                        chunk = batch.slice(start, _MAX_BUFFERED_RESPONSES)
                        requests = [
                            http.Request("GET", url, _TIMEOUT)
                            for url in chunk["url"].to_pylist()
                        ]
                        statuses, contents = zip(*pool.map(transport, requests))
                        chunk = chunk.append_column(
                            "http_status", pa.array(statuses, pa.int32())
                        )
                        yield chunk.append_column(
                            "content", pa.array(contents, pa.binary())
                        )

        # Rows are small but each needs a slow request, so partition by URL count rather than by data size.
        num_tasks = max(1, min(self.max_tasks, math.ceil(df.count() / self.batch_size)))
        schema = StructType(
            [*df.schema, _RESPONSE_SCHEMA["http_status"], _RESPONSE_SCHEMA["content"]]
        )
        return stage(df.repartition(num_tasks, "url").mapInArrow(fetch_batches, schema))

    def portions(self, num_urls: int) -> int:
        """Return the chunk count: 16, or fewer if that would leave connections idle."""
        return max(1, min(_MAX_FETCH_PARTITIONS, num_urls // self.connections))
