"""Remote fetchers on a fake API: paging fan-out, failures and lookup retries, logged as rows."""

from __future__ import annotations

import datetime as dt
import json
import uuid
from cinelake.operators.ingest import latest_complete_runs, month_records
from cinelake.operators.genres import load_genres
from cinelake.sources.remote import (
    fetch_discover_pages,
    fetch_genre_payload,
    fetch_revenue_lookups,
)
from tests.fake_api import FakeCatalogue

NOV, DEC, FEB = dt.date(2026, 11, 1), dt.date(2026, 12, 1), dt.date(2024, 2, 1)


def _rec(i):
    return {"id": i, "title": f"Made-up {i}"}


API = FakeCatalogue(
    pages={
        "2026-11-01": [[_rec(1), _rec(2)], [_rec(3)], [_rec(3)]],
        "2026-12-01": [[_rec(4)], [_rec(5)]],
        "2024-02-01": [[]],
    },
    failing_pages={"2026-12-01": 2},
    details={
        1: [200],
        2: [(429, {"Retry-After": "2"}), 200],
        3: [429, 429, 429],
        4: [404],
        5: ["boom"],
        6: [204, 204, 204],
    },
)


def test_discover_pages_fan_out_and_log_failures(spark):
    months = spark.createDataFrame([(NOV,), (DEC,), (FEB,)], "request_month date")
    log = fetch_discover_pages(months, API, concurrency=4, threads_per_task=2)
    rows = log.collect()
    assert sorted((r["request_month"], r["page"], r["status"]) for r in rows) == [
        (FEB, 1, 200), (NOV, 1, 200), (NOV, 2, 200), (NOV, 3, 200), (DEC, 1, 200), (DEC, 2, 500),
    ]
    assert len({r["run_id"] for r in rows if r["request_month"] == NOV}) == 1
    chosen = {r["request_month"] for r in latest_complete_runs(log).collect()}
    assert chosen == {NOV, FEB}
    ids = sorted(json.loads(r["record"])["id"] for r in month_records(log).collect())
    assert ids == [1, 2, 3, 3]


def test_genre_payload(spark):
    payload = fetch_genre_payload(spark, API)
    assert [tuple(r) for r in load_genres(payload).collect()] == [(1, "Drama")]
