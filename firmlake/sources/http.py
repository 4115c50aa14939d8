"""Minimal HTTP client for the data sources, with a pluggable transport for proxies and tests."""

from __future__ import annotations

import base64
import http.client
import urllib.error
import urllib.request
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import urlsplit

CONNECT_TIMEOUT = 30


@dataclass(frozen=True)
class Credentials:
    """A username and password. Passed only inside tasks and never exposed in query plans, logs or tables."""

    username: str = field(repr=False)
    password: str = field(repr=False)

    def header(self) -> dict[str, str]:
        """Return the HTTP Basic authentication header."""
        return {
            "Authorization": "Basic "
            + base64.b64encode(f"{self.username}:{self.password}".encode()).decode()
        }


@dataclass(frozen=True)
class Request:
    """An HTTP request. ``timeout`` is the socket inactivity timeout in seconds once connected."""

    method: str
    url: str
    timeout: float
    body: bytes | None = None
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)


class Response(NamedTuple):
    """An HTTP response. Both fields are ``None`` after a timeout or connection failure."""

    status: int | None = None
    content: bytes | None = None


Transport = Callable[[Request], Response]


def is_http_url(location: str) -> bool:
    """Return whether ``location`` is an HTTP(S) URL rather than a path."""
    return urlsplit(location).scheme in ("http", "https")


class _ConnectTimeoutMixin:
    """Cap the connect timeout so that unreachable servers fail fast, while keeping the full read timeout."""

    def connect(self) -> None:
        read_timeout, self.timeout = self.timeout, min(self.timeout, CONNECT_TIMEOUT)
        super().connect()
        self.sock.settimeout(read_timeout)


class _HTTPConnection(_ConnectTimeoutMixin, http.client.HTTPConnection):
    pass


class _HTTPSConnection(_ConnectTimeoutMixin, http.client.HTTPSConnection):
    pass


class _ConnectTimeoutHandler(urllib.request.HTTPHandler, urllib.request.HTTPSHandler):
    def http_open(self, request: urllib.request.Request) -> http.client.HTTPResponse:
        return self.do_open(_HTTPConnection, request)

    def https_open(self, request: urllib.request.Request) -> http.client.HTTPResponse:
        return self.do_open(_HTTPSConnection, request, context=self._context)


def send(request: Request) -> Response:
    """Send a request with ``urllib``. This is the default transport.

    URLs come from the input data, so anything other than HTTP(S), such as a local file, is rejected.
    """
    try:
        if not is_http_url(request.url):
            return Response()
        prepared_request = urllib.request.Request(
            request.url, request.body, method=request.method
        )
        for name, value in request.headers.items():
            prepared_request.add_unredirected_header(name, value)
        with urllib.request.build_opener(_ConnectTimeoutHandler).open(
            prepared_request, timeout=request.timeout
        ) as response:
            return Response(response.status, response.read())
    except urllib.error.HTTPError as error:
        return Response(error.code)
    except (OSError, ValueError, http.client.HTTPException):
        return Response()
