"""Test that parsing a request log uses bounded Python memory regardless of partition size."""

import json

import pyarrow as pa

from firmlake.functions import portions
from firmlake.operators import scrolls
from firmlake.sources.search_index import COMPANY_INDEX, ScrollClient, open_index

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_large_page_batch_is_parsed_in_bounded_chunks():
    # The server responses are synthetic.
    hits = [
        json.dumps({"_id": str(i), "text": "x" * (5 << 20 if i == 7 else 100_000)})
        for i in range(150)
    ]
    bodies = [
        None,
        *(f'{{"_scroll_id": "c", "hits": {{"hits": [{hit}]}}}}' for hit in hits),
        "{",
    ]
    batches = list(
        scrolls._parse_response_batches(
            iter([pa.array(bodies), pa.array([], pa.string())])
        )
    )
    parsed_hits = [
        page and page["hits"] for batch in batches for page in batch.to_pylist()
    ]
    assert parsed_hits == [None, *([hit] for hit in hits), None]
    assert all(
        len(batch) == 1 or batch.nbytes <= portions.MAX_BATCH_BYTES for batch in batches
    )


def test_download_limits_arrow_batch_size_unless_already_configured(
    spark, configure, tmp_path
):
    client = ScrollClient(COMPANY_INDEX, str(tmp_path))
    configure({MAX_BATCH_BYTES_KEY: "1000"})
    open_index(spark, client)
    assert spark.conf.get(MAX_BATCH_BYTES_KEY, None) == "1000"
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    open_index(spark, client)
    assert spark.conf.get(MAX_BATCH_BYTES_KEY, None) == str(3 << 20)
