"""Split and pretty-print JSON while preserving each value's source text. These helpers run on executors.

Decoding and re-encoding a value would round long decimals, drop trailing zeros and rewrite escape sequences.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple, TextIO

_WHITESPACE = re.compile(r"[ \t\r\n]*")
_TOKEN = re.compile(r'"(?:[^"\\]++|\\.)*+"|\[\s*\]|\{\s*\}|[^\s\[\]{},:"]+|\S')
_CHUNK_SIZE = 1 << 20
# Parsing a truncated number, constant or escape ends or fails within this many characters of the end of the buffer.
_MARGIN = 16


class JsonItem(NamedTuple):
    """A JSON array element, with its decoded ``value`` and source ``text``."""

    value: object
    text: str


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON.")


class _Reader:
    """Parses the containers along the path to one array and delegates all other values to the standard decoder."""

    def __init__(self, text: str):
        self._text, self._at = text, 0
        self._decode = json.JSONDecoder(parse_constant=_reject_constant).raw_decode

    def peek(self) -> str:
        self._at = _WHITESPACE.match(self._text, self._at).end()
        return self._text[self._at : self._at + 1]

    def _take(self, *expected: str) -> str:
        if (char := self.peek()) not in expected:
            raise ValueError(
                f"Expected {' or '.join(expected)} at character {self._at}."
            )
        self._at += 1
        return char

    def _item(self) -> JsonItem:
        self.peek()
        start = self._at
        value, self._at = self._decode(self._text, start)
        return JsonItem(value, self._text[start : self._at])

    def _entries(self, opening: str, closing: str) -> Iterator[None]:
        self._take(opening)
        delimiter = self._take(closing) if self.peek() == closing else ","
        while delimiter == ",":
            yield
            delimiter = self._take(",", closing)

    def read(self, path: Sequence[str]) -> object:
        if not path and self.peek() == "[":
            return [self._item() for _ in self._entries("[", "]")]
        if not path or self.peek() != "{":
            return self._item().value
        members = {}
        for _ in self._entries("{", "}"):
            if not isinstance(key := self._item().value, str):
                raise ValueError(f"Expected a key before character {self._at}.")
            self._take(":")
            members[key] = self.read(path[1:]) if key == path[0] else self._item().value
        return members


class _StreamReader(_Reader):
    """Reads its source through a sliding buffer that grows until it contains the next item."""

    def __init__(self, source: TextIO, chunk_size: int):
        super().__init__("")
        self._source, self._chunk = source, chunk_size

    def _extend(self, start: int) -> bool:
        """Read more text and rewind to ``start``. At end of input, leave the buffer unchanged and return False."""
        if chunk := self._source.read(max(self._chunk, len(self._text) - start)):
            self._text, self._at = self._text[start:] + chunk, 0
        return bool(chunk)

    def peek(self) -> str:
        while not (char := super().peek()) and self._extend(self._at):
            continue
        return char

    def _item(self) -> JsonItem:
        self.peek()
        while True:
            start = self._at
            safe_end = len(self._text) - _MARGIN
            try:
                item = super()._item()
            except json.JSONDecodeError as error:
                may_be_truncated = error.pos >= safe_end or error.msg.startswith(
                    "Unterminated string"
                )
                if not (may_be_truncated and self._extend(start)):
                    raise
            else:
                if self._at < safe_end or not self._extend(start):
                    return item

    def texts(self) -> Iterator[str]:
        for _ in self._entries("[", "]"):
            yield self._item().text
        if self.peek():
            raise ValueError("The text goes on after its list.")


def stream_items(source: TextIO, chunk_size: int = _CHUNK_SIZE) -> Iterator[str]:
    """Stream a JSON array of any size, yielding each element's source text. Invalid JSON raises ``ValueError``."""
    return _StreamReader(source, chunk_size).texts()


def load_with_items(text: str, path: Sequence[str] = ()) -> object:
    """Decode one JSON value, reading an array at ``path`` as ``JsonItem``s. Invalid JSON raises ``ValueError``."""
    reader = _Reader(text)
    try:
        value = reader.read(path)
    except RecursionError:
        raise ValueError("The text is nested too deeply.") from None
    if reader.peek():
        raise ValueError("The text goes on after its value.")
    return value


def indent_json(text: str, depth: int = 0, indent: str = "    ") -> str:
    """Pretty-print well-formed JSON with one member or element per line, starting at indentation level ``depth``."""
    parts = [indent * depth]
    for token in _TOKEN.findall(text):
        if token in ("{", "[", ","):
            depth += token != ","
            parts.append(f"{token}\n{indent * depth}")
        elif token in ("}", "]"):
            depth -= 1
            parts.append(f"\n{indent * depth}{token}")
        elif token[0] in "{[":
            parts.append(token[0] + token[-1])
        else:
            parts.append(": " if token == ":" else token)
    return "".join(parts)


def encodable(text: str) -> str:
    """Replace lone surrogates, which JSON escapes can represent but UTF-8 cannot encode."""
    return text.encode(errors="replace").decode()
