"""Streaming archive I/O for Spark tasks, on any filesystem PyArrow supports: shared disks, HDFS, S3 or GCS."""

from __future__ import annotations

import gzip
import io
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from firmlake.storage import files

_CHUNK_BYTES = 1 << 20
# Compressed data can expand 1000x, so decompress it in small chunks.
_COMPRESSED_CHUNK_BYTES = 8 << 10
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_END_OF_HEADERS = re.compile(rb"\r?\n\r?\n")


def create_archive_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder, which must be missing or empty, and return its fully qualified URI for use in tasks."""
    if files.list_file_sizes(spark, folder):
        raise FileExistsError(f"{folder} is not empty.")
    fs, path = files.resolve_path(spark, folder)
    fs.mkdirs(path)
    return fs.makeQualified(path).toUri().toASCIIString()


def list_archives(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """List the ``path`` of each plain or gzipped archive, partitioned by file size, without reading any content."""
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", f"*.{{{extension},{extension}.gz}}"
    )
    return reader.load(folder).selectExpr("_metadata.file_path AS path")


def _decompress_member(stream: BinaryIO) -> Iterator[bytes]:
    """Decompress one gzip member.

    The last chunk is withheld until the checksum is verified, so a corrupt record never appears complete.
    """
    decompressor = zlib.decompressobj(_GZIP_WINDOW)
    pending = b""
    while not decompressor.eof and (chunk := stream.read(_COMPRESSED_CHUNK_BYTES)):
        ready = pending
        pending = decompressor.decompress(chunk)
        yield ready
    yield pending
    if not decompressor.eof:
        raise EOFError
    stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)


def _seek_member(stream: BinaryIO, start: int) -> None:
    """Seek to the first gzip magic number at or after ``start``, or to EOF if there is none."""
    while True:
        stream.seek(start)
        chunk = stream.read(_COMPRESSED_CHUNK_BYTES)
        if _GZIP_MAGIC in chunk:
            stream.seek(start + chunk.index(_GZIP_MAGIC))
            return
        if len(chunk) < _COMPRESSED_CHUNK_BYTES:
            return
        start += len(chunk) - len(_GZIP_MAGIC)


def _decompress_members(stream: BinaryIO) -> Iterator[bytes | None]:
    """Yield decompressed chunks from all gzip members, skipping zero padding.

    An empty chunk marks the end of a member, and None marks a corrupt or truncated member.
    """
    while first_byte := stream.read(1):
        if first_byte != b"\0":
            start = stream.seek(-1, io.SEEK_CUR)
            try:
                yield from filter(None, _decompress_member(stream))
                yield b""
            except (EOFError, zlib.error):
                yield None
                _seek_member(stream, start + 1)


class _DecompressedStream(io.RawIOBase):
    def __init__(self, stream: BinaryIO):
        self._pieces = _decompress_members(stream)
        self._unread = io.BytesIO()
        self._delivered = 0
        self.member_ends: list[int] = []

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._delivered

    def readinto(self, buffer: memoryview) -> int:
        bytes_read = self._unread.readinto(buffer) or self._next_piece().readinto(
            buffer
        )
        self._delivered += bytes_read
        return bytes_read

    def _next_piece(self) -> io.BytesIO:
        for chunk in self._pieces:
            if chunk is None:
                raise gzip.BadGzipFile("A gzip member can't be unpacked.")
            if chunk:
                self._unread = io.BytesIO(chunk)
                break
            self.member_ends.append(self._delivered)
        return self._unread


class PushbackReader:
    """A reader that adds pushback to a non-seekable stream. ``offset`` is the number of bytes consumed."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._returned = io.BytesIO()
        self.offset = 0
        self._error: gzip.BadGzipFile | None = None

    def _onward(self) -> BinaryIO:
        error, self._error = self._error, None
        if error:
            raise error
        return self._stream

    def _waiting(self) -> int:
        return len(self._returned.getvalue()) - self._returned.tell()

    def line(self) -> bytes:
        """Read the next line, up to a limit of ``_CHUNK_BYTES``."""
        line = self._returned.readline(_CHUNK_BYTES)
        if not line.endswith(b"\n"):
            line += self._onward().readline(_CHUNK_BYTES - len(line))
        self.offset += len(line)
        return line

    def block(self, length: int) -> bytes:
        """Read up to ``length`` bytes."""
        block = self._returned.read(length)
        if len(block) < length:
            block += read_block(self._onward(), length - len(block))
        self.offset += len(block)
        return block

    def take_back(self, content: bytes) -> None:
        """Push back ``content``, which must be the most recently read bytes."""
        self.offset -= len(content)
        if self._waiting() and self._returned.tell() >= len(content):
            self._returned.seek(-len(content), io.SEEK_CUR)
        else:
            self._returned = io.BytesIO(content + self._returned.read())

    def lines_ahead(self) -> list[bytes]:
        """Peek at the lines up to and including the next non-blank line.

        A corrupt gzip member stops the lookahead, and its error is deferred until a read reaches it.
        """
        lines = []
        try:
            while (not lines or lines[-1].isspace()) and (line := self.line()):
                lines.append(line)
        except gzip.BadGzipFile as error:
            self._error = error
        self.take_back(b"".join(lines))
        return lines

    def member_starts(self, length: int) -> list[int]:
        """Return the relative offsets of gzip members that start within the last ``length`` bytes read."""
        if not isinstance(getattr(self._stream, "raw", None), _DecompressedStream):
            return []
        ends = self._stream.raw.member_ends
        start = self._stream.tell() - self._waiting() - length
        return [
            end - start
            for end in ends[
                bisect_right(ends, start) : bisect_left(ends, start + length)
            ]
        ]


@contextmanager
def reading(uri: str) -> Iterator[BinaryIO]:
    """Open a file for reading, transparently decompressing whole-file or per-record gzip.

    A corrupt gzip member raises ``BadGzipFile``. Subsequent reads resume at the next member.
    """
    fs, path = files.resolve_path_in_task(uri)
    with io.BufferedReader(fs.open_input_file(path), _CHUNK_BYTES) as stream:
        yield (
            io.BufferedReader(_DecompressedStream(stream))
            if stream.peek().startswith(_GZIP_MAGIC)
            else stream
        )


@contextmanager
def writing(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so failed or duplicate task attempts are safe."""
    fs, path = files.resolve_path_in_task(uri)
    temp_path = f"{path.rpartition('/')[0]}/_unfinished-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_CHUNK_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def read_block(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt length can't allocate more memory than the content needs."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, _CHUNK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers (including the blank line) and payload. Non-HTTP blocks are all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    separator = _END_OF_HEADERS.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )
