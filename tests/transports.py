"""In-memory fake HTTP transports that run inside Spark tasks without opening network connections."""

import json
from collections.abc import Callable
from dataclasses import dataclass, field

from firmlake.sources.http import Response, Request

HITS_PER_READ = 5


def hit(read: int, number: int, version: str) -> dict:
    return {"_id": f"{read}-{number}", "_source": {"undeclared": [version, None, "æ"]}}


@dataclass
class FakeSearchIndex:
    """Fake search index. After their first page, ``failing`` reads return HTTP 500 and ``stopping`` reads abort the job."""

    version: str
    failing: set = field(default_factory=set)
    stopping: set = field(default_factory=set)
    make_hit: Callable[[int, int, str], dict] = hit

    def __call__(self, request: Request) -> Response:
        if request.method == "DELETE":
            return Response(200)
        payload = json.loads(request.body)
        if "scroll_id" in payload:
            slice_id, offset, page_size = json.loads(payload["scroll_id"])
        else:
            slice_id, offset, page_size = payload["slice"]["id"], 0, payload["size"]
        if offset and slice_id in self.failing:
            return Response(500)
        if offset and slice_id in self.stopping:
            raise InterruptedError("The job was stopped.")
        hits = [
            self.make_hit(slice_id, hit_index, self.version)
            for hit_index in range(offset, min(offset + page_size, HITS_PER_READ))
        ]
        page = {
            "_scroll_id": json.dumps([slice_id, offset + page_size, page_size]),
            "hits": {"total": HITS_PER_READ, "hits": hits},
        }
        return Response(200, json.dumps(page).encode())


@dataclass
class FakeFileServer:
    """Fake file server. URLs missing from ``answers`` simulate no response, and URLs in ``stopping`` abort the job."""

    answers: dict
    stopping: set = field(default_factory=set)

    def __call__(self, request: Request) -> Response:
        if request.url in self.stopping:
            raise InterruptedError("The job was stopped.")
        return self.answers.get(request.url, Response())
