"""Audit a request log to determine which hits each scroll returned and whether it completed.

A scroll requests pages 0, 1, 2 and so on, and stops at the first empty or failed page. Although scrolling is
sequential, the logged pages are validated in parallel, so a very long scroll doesn't end up in a single task.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from firmlake.functions.json_items import encodable, load_with_items
from firmlake.functions.portions import portions
from firmlake.operators.joins import LookupTable
from firmlake.schemas import LONG, REQUEST_LOG_TABLE, TEXT, struct_type
from firmlake.storage.scratch import checkpoint, stage

COMPLETE = "complete"
HIT_ORDER = ("scroll_no", "page_no", "hit_pos")

_IS_READ = "page_no >= 0 AND page_no < pages_read"
_CONTENT_SCHEMA = struct_type(total=LONG, ids=ArrayType(TEXT), hits=ArrayType(TEXT))
_REQUEST_FIELDS = [field for field in REQUEST_LOG_TABLE if field.name != "body"]

PAGES_TABLE = StructType([*_REQUEST_FIELDS, *_CONTENT_SCHEMA])


def _extract_hit_id(hit: object) -> str | None:
    hit_id = hit.get("_id") if isinstance(hit, dict) else None
    if hit_id is None:
        return None
    return encodable(hit_id) if isinstance(hit_id, str) else json.dumps(hit_id)


def _parse_reported_total(total: object) -> int | None:
    value = total.get("value") if isinstance(total, dict) else total
    return (
        int(value)
        if type(value) in (int, float) and abs(value) < 1 << 63 and value.is_integer()
        else None
    )


def _parse_response_body(body: str | None) -> tuple | None:
    try:
        page = load_with_items(body or "", ("hits", "hits"))
        scroll_id = page["_scroll_id"]
        hits = page["hits"]["hits"]
    except (ValueError, TypeError, KeyError):
        return None
    if scroll_id is None or not isinstance(hits, list):
        return None
    total = _parse_reported_total(page["hits"].get("total"))
    return (
        total,
        [_extract_hit_id(hit.value) for hit in hits],
        [hit.text for hit in hits],
    )


def _parse_response_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    arrow_type = to_arrow_type(_CONTENT_SCHEMA)
    for bodies in batches:
        for chunk in portions(bodies):
            yield pa.array(
                (_parse_response_body(body.as_py()) for body in bodies[chunk]),
                arrow_type,
            )


def parse_pages(request_log: DataFrame) -> DataFrame:
    """Replace each response body with the reported ``total``, the ``ids`` and the verbatim ``hits``.

    All three are null unless the body is a JSON object with a scroll ID and a list of hits.
    """
    parse_udf = F.arrow_udf(_parse_response_batches, _CONTENT_SCHEMA)
    # Mark the UDF as nondeterministic so the optimizer doesn't evaluate it once per output field.
    parsed = request_log.withColumn(
        "content", parse_udf.asNondeterministic()(F.make_valid_utf8("body"))
    )
    return parsed.select(*(field.name for field in _REQUEST_FIELDS), "content.*")


def _summarize_requests(pages: DataFrame) -> DataFrame:
    """Replace each request's hits with ``hit_count``, and add ``stop``, the reason it would end a scroll, if any."""
    stop_reason = (
        F.when(F.col("http_status").isNull(), "no_answer")
        .when(F.col("http_status") != 200, "http_error")
        .when(F.col("ids").isNull(), "bad_body")
        .when(F.size("ids") == 0, COMPLETE)
    )
    return pages.drop("hits").withColumns(
        {"stop": stop_reason, "hit_count": F.array_size("ids")}
    )


def _first_response_per_page(summaries: DataFrame, max_attempts: int) -> DataFrame:
    """Select each page's first allowed attempt that has an HTTP status. Page 0 is allowed only one attempt."""
    # A constant limit on the row number lets every task drop a page's excess attempts before the shuffle.
    attempt_window = Window.partitionBy("scroll_no", "page_no").orderBy("request_no")
    response = F.struct("request_no", "stop", "total", "hit_count", "ids")
    return (
        summaries.withColumn("turn", F.row_number().over(attempt_window))
        .where(F.col("turn") <= max_attempts)
        .where("turn = 1 OR page_no > 0")
        .groupBy("scroll_no", "page_no")
        .agg(
            F.min_by(response, F.struct(F.isnull("http_status"), "turn")).alias(
                "answer"
            )
        )
        .select("scroll_no", "page_no", "answer.*")
    )


def _find_stop_pages(responses: DataFrame) -> DataFrame:
    """Find the page at which each scroll stopped, and the reason.

    Page 0 and the page after every response get a 'missing_page' placeholder, which an actual response overrides.
    The scroll ended at the lowest page that still has a stop reason.
    """
    page_markers = F.expr("""inline(array(
            named_struct('page', bigint(page_no), 'answered', true, 'stop', stop),
            named_struct('page', page_no + 1L, 'answered', false, 'stop', 'missing_page'),
            named_struct('page', 0L, 'answered', false, 'stop', 'missing_page')))""")
    return (
        responses.select("scroll_no", page_markers)
        .where("page >= 0")
        .groupBy("scroll_no", "page")
        .agg(F.max_by("stop", "answered").alias("stop"))
        .where("stop IS NOT NULL")
        .groupBy("scroll_no")
        .agg(
            F.min_by("stop", "page").alias("outcome"),
            F.min("page").cast("int").alias("pages_read"),
        )
    )


@dataclass(frozen=True)
class ScrollAudit:
    """The result of auditing a request log.

    ``reads`` has ``scroll_no``, ``outcome``, ``pages_read``, ``hits_read`` and ``reported_total``. The outcome is
    'complete' if the scroll reached an empty page and returned as many hits as the server reported; otherwise it is
    'count_mismatch', 'missing_page', 'no_answer', 'http_error' or 'bad_body'.
    """

    pages: DataFrame
    answers: DataFrame
    by_read: LookupTable

    @property
    def reads(self) -> DataFrame:
        """One row per scroll."""
        return self.by_read.table

    def with_distinct_ids(self) -> DataFrame:
        """Return ``reads`` with a ``distinct_ids`` count. Fewer IDs than hits means the server sent duplicates."""
        pages = self.by_read.onto(self.answers)
        ids = pages.selectExpr("*", f"explode_outer(if({_IS_READ}, ids, NULL)) AS id")
        return ids.groupBy(self.reads.columns).agg(
            F.count_distinct("id").alias("distinct_ids")
        )

    def counted_requests(self) -> DataFrame:
        """Return the requests whose hits were read, with a flag for whether their scroll was ``complete``."""
        pages = self.by_read.onto(self.answers).where(_IS_READ)
        return pages.select(
            "scroll_no", "request_no", (F.col("outcome") == COMPLETE).alias("complete")
        )

    def hits(self) -> DataFrame:
        """Extract the hits of the counted requests. This rescans the pages, so they should already be persisted."""
        return extract_hits(self.pages, checkpoint(self.counted_requests()))


def extract_hits(pages: DataFrame, counted_requests: DataFrame) -> DataFrame:
    """Return each hit of ``counted_requests`` as JSON text, with its position and its scroll's ``complete`` flag."""
    return (
        LookupTable(counted_requests, counted_requests.drop("complete").columns)
        .onto(pages)
        .select("*", F.posexplode("hits").alias("hit_pos", "hit"))
        .where("hit IS NOT NULL")
        .selectExpr(*HIT_ORDER, "requested_at AS fetched_at", "hit", "complete")
    )


def audit_scrolls(pages: DataFrame, max_attempts: int) -> ScrollAudit:
    """Audit parsed pages, allowing up to ``max_attempts`` requests for each page after the first."""
    responses = stage(
        _first_response_per_page(_summarize_requests(pages), max_attempts)
    )
    is_valid_first_page = (F.col("page_no") == 0) & (
        F.coalesce("stop", F.lit(COMPLETE)) == COMPLETE
    )
    is_count_mismatch = (F.col("outcome") == COMPLETE) & (
        F.col("reported_total") != F.col("hits_read")
    )
    scrolls = (
        LookupTable(checkpoint(_find_stop_pages(responses)), ["scroll_no"])
        .onto(responses)
        .groupBy("scroll_no", "outcome", "pages_read")
        .agg(
            F.expr(f"sum(if({_IS_READ}, hit_count, 0)) AS hits_read"),
            F.max(F.when(is_valid_first_page, F.col("total"))).alias("reported_total"),
        )
        .withColumn(
            "outcome",
            F.when(is_count_mismatch, "count_mismatch").otherwise(F.col("outcome")),
        )
    )
    return ScrollAudit(
        pages, responses, LookupTable(checkpoint(scrolls), ["scroll_no"])
    )
