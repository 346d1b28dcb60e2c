"""A fake catalogue API for the remote-fetch tests. Every response is made up for the test."""

from __future__ import annotations

import json


class FakeCatalogue:
    """Deterministic responses keyed by request; picklable so executors can call it."""

    def __init__(self, pages: dict[str, list[list[dict]]], failing_pages: dict[str, int], details: dict[int, list], genres: tuple[int, str] | None = None):
        self.pages = pages
        self.failing_pages = failing_pages
        self.details = details
        self.genres = genres or (200, json.dumps({"genres": [{"id": 1, "name": "Drama"}]}))
        self.calls: dict[int, int] = {}

    def __call__(self, path: str, params: dict, timeout: float):
        assert timeout == 10
        if path == "/discover/movie":
            month = params["release_date.gte"]
            page = params["page"]
            if self.failing_pages.get(month) == page:
                return 500, {}, json.dumps({"success": False, "status_message": "Backend failure."})
            pages = self.pages.get(month, [[]])
            body = {"page": page, "results": pages[page - 1], "total_pages": len(pages)}
            return 200, {}, json.dumps(body)
        if path == "/genre/movie/list":
            return self.genres[0], {}, self.genres[1]
        movie_id = int(path.rsplit("/", 1)[1])
        script = self.details.get(movie_id, [404])
        # Attempts of one key run in one thread, in order: count them per instance copy.
        n = self.calls.get(movie_id, 0)
        self.calls[movie_id] = n + 1
        step = script[min(n, len(script) - 1)]
        if isinstance(step, tuple):
            status, headers = step
        else:
            status, headers = step, {}
        if status == 200:
            return 200, {}, json.dumps({"id": movie_id, "revenue": movie_id * 100})
        if status == "boom":
            raise ConnectionError("made-up network failure")
        return status, headers, json.dumps({"success": False, "status_message": "error"})
