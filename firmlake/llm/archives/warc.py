"""Serialize WARC 1.1 records and read WARC files into a DataFrame."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from firmlake.llm.archives.streams import list_archives, read_block, reading, split_http
from firmlake.llm.columns import map_rows

WARCINFO = "warcinfo"
RESPONSE = "response"
RESOURCE = "resource"
REVISIT = "revisit"
HTTP_RESPONSE = "application/http; msgtype=response"

_HEADER_BY_COLUMN = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "ip": "warc-ip-address",
    "content_type": "content-type",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
    "truncated": "warc-truncated",
}
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(("path", *_HEADER_BY_COLUMN, "http_headers"), pa.string())
    | {"payload": pa.binary(), "intact": pa.bool_()}
)


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in WARC header format, ``sha1:<base32>``."""
    return (
        "sha1:"
        + base64.b32encode(
            hashlib.sha1(content, usedforsecurity=False).digest()
        ).decode()
    )


def serialize_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting empty fields and adding the block digest and content length."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": str(len(block)),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in all_fields.items() if value
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def _parse_records(
    stream: BinaryIO, path: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(
                f"{path} has no WARC record where one should start: {line[:40]!r}"
            )
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip()
        yield fields, read_block(stream, int(fields["content-length"]))


def _read_files(paths: Iterator[tuple]) -> Iterator[tuple]:
    for (path,) in paths:
        with reading(path) as stream:
            for fields, block in _parse_records(stream, path):
                is_http = fields.get("content-type", "").startswith("application/http")
                headers, payload = split_http(block) if is_http else (b"", block)
                expected_digest = fields.get("warc-block-digest", "")
                is_intact = (
                    expected_digest == digest(block)
                    if expected_digest.startswith("sha1:")
                    else None
                )
                yield path, *map(
                    fields.get, _HEADER_BY_COLUMN.values()
                ), headers.decode("latin-1"), payload, is_intact


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's ``.warc`` and ``.warc.gz`` files into a DataFrame with one row per record.

    Columns include the main WARC header fields, ``http_headers``, ``payload`` and ``intact``. ``intact`` indicates
    whether the block matches its declared SHA-1 digest, and is null if none is declared. Revisit records have an empty
    payload; ``refers_to`` identifies the record that stores it.

    Large payloads are emitted one at a time. A corrupt record or gzip member fails the query. The result is empty if
    the folder contains no archives.
    """
    return map_rows(list_archives(spark, folder, "warc"), _read_files, _RECORD_SCHEMA)
