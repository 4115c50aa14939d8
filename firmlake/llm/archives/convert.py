"""Convert a folder of ARC files to WARC, deduplicating payloads.

The files are streamed twice. The first pass lists every record with its payload digest, and Spark selects one original
capture per payload. The second pass writes one WARC file per ARC file. Payloads are never shuffled.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.llm.archives import warc
from firmlake.llm.archives.arc import ArcRecord, CorruptSegment, read_arc
from firmlake.llm.archives.streams import (
    list_archives,
    create_archive_folder,
    reading,
    split_http,
    writing,
)
from firmlake.llm.columns import map_rows, task_count
from firmlake.operators.joins import LookupTable
from firmlake.storage.parquet import write_parquet
from firmlake.storage.scratch import stage, temporary_stages

MANIFEST = "manifest.parquet"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_NO_ADDRESS = ("-", "0.0.0.0")
_NO_TYPE = ("", "-", "no-type")
_COMPRESSION_LEVEL = 3

_CAPTURE_SCHEMA = pa.schema(
    {"path": pa.string(), "offset": pa.int64(), "payload_bytes": pa.int64()}
    | dict.fromkeys(
        ("payload_digest", "record_id", "url", "date", "http_headers"), pa.string()
    )
)
_CONVERSION_SCHEMA = pa.schema(
    {"arc": pa.string(), "warc": pa.string()}
    | dict.fromkeys(("records", "revisits", "cut_short", "damaged"), pa.int64())
    | {"first_damage": pa.string()}
)


class _OriginalCapture(NamedTuple):
    record_id: str
    url: str
    date: str


def _record_id(path: str, record: ArcRecord) -> str:
    """Return a deterministic record ID that is stable across runs and file locations."""
    name = f"{path.rpartition('/')[2]}#{record.offset} {record.date} {record.url}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _list_captures(paths: Iterator[tuple]) -> Iterator[tuple]:
    """Yield metadata for complete HTTP responses, the only records eligible for deduplication."""
    for (path,) in paths:
        with reading(path) as stream:
            for record in read_arc(stream):
                if isinstance(record, CorruptSegment) or record.is_cut_short:
                    continue
                headers, payload = split_http(record.block)
                if headers:
                    identifiers = (
                        warc.digest(payload),
                        _record_id(path, record),
                        record.url,
                        record.date,
                    )
                    yield path, record.offset, len(
                        payload
                    ), *identifiers, headers.decode("latin-1")


def _find_revisits(
    archives_df: DataFrame, priority: Column, min_payload_bytes: int
) -> DataFrame:
    """Return the ``path`` and ``offset`` of each duplicate capture, with the fields of its ``_OriginalCapture``."""
    eligible_df = map_rows(archives_df, _list_captures, _CAPTURE_SCHEMA).filter(
        F.col("payload_bytes") >= min_payload_bytes
    )
    captures_df = stage(
        eligible_df.select(
            "payload_digest",
            "path",
            "offset",
            *_OriginalCapture._fields,
            priority.alias("priority"),
        )
    )
    original = F.max(F.struct("priority", *_OriginalCapture._fields)).dropFields(
        "priority"
    )
    payloads_df = captures_df.groupBy("payload_digest").agg(
        original.alias("original"), F.count("*").alias("captures")
    )
    duplicates = LookupTable(
        stage(payloads_df.filter("captures > 1")), ["payload_digest"]
    )
    return (
        duplicates.onto(captures_df)
        .filter("record_id != original.record_id")
        .select("path", "offset", "original.*")
    )


def _build_warcinfo_record(record: ArcRecord, record_id: str, file_name: str) -> bytes:
    version, _, origin = (
        record.block.partition(b"\n")[0].decode("latin-1").split(maxsplit=2) + ["", ""]
    )[:3]
    fields = {
        "WARC-Type": warc.WARCINFO,
        "WARC-Record-ID": record_id,
        "WARC-Date": record.date,
    }
    fields |= {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    metadata = {
        "format": "WARC File Format 1.1",
        "arc-file": record.url,
        "arc-version": version,
        "arc-origin": origin,
    }
    return warc.serialize_record(
        fields,
        "".join(
            f"{name}: {value.strip()}\r\n" for name, value in metadata.items()
        ).encode(),
    )


def _build_capture_record(
    record: ArcRecord,
    record_id: str,
    warcinfo_id: str | None,
    original: _OriginalCapture | None,
) -> bytes:
    headers, payload = split_http(record.block)
    content_type = (
        "application/octet-stream"
        if record.content_type in _NO_TYPE
        else record.content_type
    )
    fields = {
        "WARC-Type": (
            warc.RESPONSE if headers or record.url.startswith("dns:") else warc.RESOURCE
        ),
        "WARC-Record-ID": record_id,
        "WARC-Date": record.date,
        "WARC-Target-URI": record.url,
        "WARC-IP-Address": None if record.ip in _NO_ADDRESS else record.ip,
        "WARC-Warcinfo-ID": warcinfo_id,
        "WARC-Payload-Digest": warc.digest(payload),
        "WARC-Truncated": "unspecified" if record.is_cut_short else None,
        "Content-Type": warc.HTTP_RESPONSE if headers else content_type,
    }
    if original is None:
        return warc.serialize_record(fields, record.block)
    fields |= {
        "WARC-Type": warc.REVISIT,
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original.record_id,
    }
    fields |= {
        "WARC-Refers-To-Target-URI": original.url,
        "WARC-Refers-To-Date": original.date,
    }
    return warc.serialize_record(fields, headers)


def _convert_file(
    path: str, folder: str, originals_by_offset: dict[int, _OriginalCapture]
) -> tuple:
    warc_name = ".warc".join(path.rpartition("/")[2].rsplit(".arc", 1))
    compress = (
        partial(gzip.compress, compresslevel=_COMPRESSION_LEVEL, mtime=0)
        if warc_name.endswith(".gz")
        else bytes
    )
    record_count = truncated_count = corrupt_count = 0
    warcinfo_id = first_error = None
    with reading(path) as source, writing(f"{folder}/{warc_name}") as target:
        for record in read_arc(source):
            if isinstance(record, CorruptSegment):
                corrupt_count += 1
                first_error = first_error or f"at byte {record.offset}: {record.reason}"
                continue
            record_id = _record_id(path, record)
            if record.is_description:
                warcinfo_id = record_id
                target.write(
                    compress(_build_warcinfo_record(record, record_id, warc_name))
                )
            else:
                target.write(
                    compress(
                        _build_capture_record(
                            record,
                            record_id,
                            warcinfo_id,
                            originals_by_offset.get(record.offset),
                        )
                    )
                )
            record_count += 1
            truncated_count += record.is_cut_short
    return (
        path,
        f"{folder}/{warc_name}",
        record_count,
        len(originals_by_offset),
        truncated_count,
        corrupt_count,
        first_error,
    )


def _convert_files(folder: str, orders: Iterator[tuple]) -> Iterator[tuple]:
    for path, revisits in groupby(orders, itemgetter(0)):
        originals_by_offset = {
            offset: _OriginalCapture(*original)
            for _, offset, *original in revisits
            if offset is not None
        }
        yield _convert_file(path, folder, originals_by_offset)


def convert_archives(
    spark: SparkSession,
    source: str,
    output: str,
    priority: Column | None = None,
    min_payload_bytes: int = 0,
) -> DataFrame:
    """Convert each ``NAME.arc[.gz]`` in ``source`` to ``NAME.warc[.gz]`` in the new folder ``output``.

    File descriptions become warcinfo records, HTTP and DNS responses become response records, and everything else
    becomes a resource record. HTTP payloads of at least ``min_payload_bytes`` are deduplicated across all files: the
    response with the highest ``priority`` keeps the payload and the rest become revisit records. ``priority`` may
    reference ``url``, ``date``, ``http_headers``, ``path`` and ``offset``, and defaults to the date. The record ID
    breaks ties, so exact duplicate records also become revisits. Empty payloads get no special handling. There is no
    record size limit; records are loaded into memory one at a time.

    Returns the manifest, which is written last to the output folder. For each file it counts ``records``,
    ``revisits``, records marked as truncated (``cut_short``) and skipped corrupt segments (``damaged``). The manifest
    is empty if ``source`` contains no archives.
    """
    archives_df = list_archives(spark, source, "arc")
    folder = create_archive_folder(spark, output)
    with temporary_stages(spark):
        revisits_df = _find_revisits(
            archives_df,
            F.col("date") if priority is None else priority,
            min_payload_bytes,
        )
        work_items_df = revisits_df.unionByName(archives_df, allowMissingColumns=True)
        partitioned_df = work_items_df.repartition(
            task_count(work_items_df), "path"
        ).sortWithinPartitions("path")
        return write_parquet(
            map_rows(
                partitioned_df, partial(_convert_files, folder), _CONVERSION_SCHEMA
            ),
            f"{output}/{MANIFEST}",
        )
