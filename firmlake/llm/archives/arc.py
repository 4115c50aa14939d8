"""Streaming reader for version 1 and version 2 ARC files.

Each record is a header line followed by a content block whose length is the header's last field. The first record,
whose URL starts with ``filedesc:``, declares the version, which determines the fields of subsequent headers.
"""

from __future__ import annotations

import gzip
import io
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO
from urllib.parse import quote

from firmlake.llm.archives.streams import PushbackReader

EPOCH = "1970-01-01T00:00:00Z"

# Old crawlers left spaces in URLs and content types, so match fields by pattern instead of splitting on spaces.
_HEADER_PREFIX = rb"(?P<url>\S.*?) (?P<ip>[0-9a-fA-F.:]+|-) (?P<date>\d{8,17}) (?P<content_type>.{0,256}?)"
_HEADER_SUFFIX = rb" (?P<length>\d{1,18})\r?\n"
_HEADER_PATTERNS = {
    1: re.compile(_HEADER_PREFIX + _HEADER_SUFFIX),
    2: re.compile(
        _HEADER_PREFIX
        + rb" (?:\d{1,3}|-) (?P<checksum>\S+) (?P<location>\S+) (?:\d+|-) (?P<file>\S+)"
        + _HEADER_SUFFIX
    ),
}
_FILEDESC_PREFIX = b"filedesc:"
_AFTER_NUMBER = re.compile(rb"\n(?<=\d\n)")


@dataclass(frozen=True)
class ArcRecord:
    """A record at ``offset`` in the decompressed file. ``date`` uses the same ISO 8601 format as ``EPOCH``."""

    offset: int
    url: str
    ip: str
    date: str
    content_type: str
    block: bytes
    is_description: bool
    is_cut_short: bool


@dataclass(frozen=True)
class CorruptSegment:
    """A byte range starting at ``offset`` that contains no readable record."""

    offset: int
    reason: str


def _parse_timestamp(digits: bytes, fallback: str) -> str:
    """Convert an 8- to 17-digit timestamp to ISO 8601, zero-padding missing digits and dropping fractional seconds."""
    padded = digits.decode().ljust(14, "0")
    try:
        return f"{datetime.fromisoformat(f'{padded[:8]}T{padded[8:14]}').isoformat()}Z"
    except ValueError:
        return fallback


def _match_header(line: bytes, version: int) -> re.Match | None:
    if line.startswith(_FILEDESC_PREFIX):
        return _HEADER_PATTERNS[2].fullmatch(line) or _HEADER_PATTERNS[1].fullmatch(
            line
        )
    return _HEADER_PATTERNS[version].fullmatch(line)


def _ends_with_embedded_record(block: bytes, version: int) -> bool:
    """Return whether the block contains a header whose declared length exactly covers the rest of the block."""
    for line_end in _AFTER_NUMBER.finditer(block):
        end = line_end.end()
        if block.endswith(b" %d\n" % (len(block) - end), 0, end):
            return bool(
                _match_header(block[block.rfind(b"\n", 0, end - 1) + 1 : end], version)
            )
    return False


def _has_wrong_length(
    block: bytes, length: int, reader: PushbackReader, version: int
) -> bool:
    """Return whether the block just read ends mid-record or overruns into the next record.

    A valid payload may contain a header line, so an embedded header indicates a wrong length only if its length covers
    the rest of the block, it starts a gzip member, or the block isn't followed by a newline and then a record or EOF.
    """
    if _ends_with_embedded_record(block, version):
        return True
    buffer = io.BytesIO(block)
    for start in reader.member_starts(len(block)):
        buffer.seek(start)
        if _match_header(buffer.readline(), version):
            return True
    lookahead = reader.lines_ahead() or [b"\n"]
    next_is_header_or_eof = lookahead[-1].isspace() or _match_header(
        lookahead[-1], version
    )
    if (
        len(block) == length
        and next_is_header_or_eof
        and (lookahead[0].isspace() or block[-1:] in b"\n")
    ):
        return False
    return not lookahead[0].isspace() or any(
        _match_header(line, version) for line in io.BytesIO(block + lookahead[0])
    )


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord | CorruptSegment]:
    """Yield ARC records, holding one in memory at a time. Concatenated files of either version are supported.

    After an invalid header, a wrong declared length or a corrupt gzip member, reading resumes at the next header. An
    overstated length buffers as much of the file as it declares. Offsets exclude bytes lost in corrupt gzip members.
    A record with an invalid date inherits the previous record's date.
    """
    reader = PushbackReader(stream)
    version = 1
    date = EPOCH
    is_resyncing = False
    while True:
        offset = reader.offset
        try:
            if not (line := reader.line()):
                return
            if header := _match_header(line, version):
                length, date = int(header["length"]), _parse_timestamp(
                    header["date"], date
                )
                block = reader.block(length)
                is_description = line.startswith(_FILEDESC_PREFIX) and block[:2] in (
                    b"1 ",
                    b"2 ",
                )
                version = int(block[:1]) if is_description else version
                if is_resyncing := _has_wrong_length(block, length, reader, version):
                    reader.take_back(block)
                    yield CorruptSegment(offset, "the declared length is wrong")
                    continue
                url = quote(header["url"], safe=string.punctuation)
                ip, content_type = header["ip"].decode(), " ".join(
                    header["content_type"].decode("latin-1").split()
                )
                yield ArcRecord(
                    offset,
                    url,
                    ip,
                    date,
                    content_type,
                    block,
                    is_description,
                    len(block) < length,
                )
            elif not line.isspace() and not is_resyncing:
                is_resyncing = True
                yield CorruptSegment(offset, f"no header line of version {version}")
        except gzip.BadGzipFile:
            if not is_resyncing:
                yield CorruptSegment(offset, "a gzip member can't be unpacked")
            is_resyncing = True
