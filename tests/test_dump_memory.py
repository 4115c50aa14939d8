"""Check that writing and reading indented dumps uses little Python memory, regardless of hits per task."""

import json

import pyarrow as pa

from firmlake.sources import dumps

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
HITS = [{"_id": str(i), "text": "x" * 100_000} for i in range(150)]


def test_large_batch_is_serialized_as_multiple_arrays():
    batch = pa.record_batch(
        {"folder": ["a"] * len(HITS), "hit": list(map(json.dumps, HITS))}
    )
    arrays = [
        text
        for chunk in dumps._serialize_json_arrays(iter([batch]))
        for text in chunk["hit"].to_pylist()
    ]
    assert [hit for text in arrays for hit in json.loads(text)] == HITS
    assert max(map(len, arrays)) < 5 << 20


def test_large_batch_of_array_items_is_parsed_in_chunks():
    batch = pa.record_batch(
        {"file": ["a"] * len(HITS), "hit": [f",{json.dumps(hit)[:-1]}" for hit in HITS]}
    )
    chunks = list(dumps._parse_array_items(iter([batch])))
    assert [
        json.loads(text) for chunk in chunks for text in chunk["hit"].to_pylist()
    ] == HITS
    assert max(chunk.nbytes for chunk in chunks) < 5 << 20


def test_dump_reads_and_writes_limit_arrow_batch_size(spark, configure, tmp_path):
    configure({MAX_BATCH_BYTES_KEY: "1000"})
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    dumps.write_json_arrays(spark.range(1).selectExpr("'{}' AS hit"), str(tmp_path))
    assert spark.conf.get(MAX_BATCH_BYTES_KEY, None) == str(3 << 20)
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    dumps.read_raw_dumps(spark, str(tmp_path))
    assert spark.conf.get(MAX_BATCH_BYTES_KEY, None) == str(3 << 20)
