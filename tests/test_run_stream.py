"""The run stream: arrival order, repeats, failed and older runs, restarts and idle batches.

All film records, page fetches and lookups below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

import pytest

from cinelake.schemas import MOVIE
from cinelake.sources.warehouse import Warehouse
from cinelake.streaming.run_stream import LOADED_RUNS, PAGE_ROW, RunIngest, page_stream, start_run_ingest

NOV, DEC, OCT = dt.date(2026, 11, 1), dt.date(2026, 12, 1), dt.date(2026, 10, 1)


def _ts(day: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 12, day, 3, minute)


def _record(film_id: int, title: str) -> dict:
    return {
        "adult": False, "backdrop_path": None, "genre_ids": [101], "id": film_id, "original_language": "en",
        "original_title": title, "overview": "", "popularity": 1.5, "poster_path": None,
        "release_date": "2026-11-05", "title": title, "video": False, "vote_average": 5.0, "vote_count": 3,
    }


def _page(fetch_id, run_id, month, page, status, at, results=None, total_pages=1):
    if status == 200:
        body = json.dumps({"page": page, "results": results or [], "total_pages": total_pages})
    else:
        body = json.dumps({"success": False, "status_message": "Backend failure."})
    return (fetch_id, run_id, month, page, status, at, body)


# Arrival files, in order.
ARRIVALS = [
    [_page(1, 100, NOV, 1, 200, _ts(2), [_record(10, "Ten"), _record(11, "Eleven")], total_pages=2)],
    [
        _page(2, 100, NOV, 2, 200, _ts(2, 1), [_record(12, "Twelve")], total_pages=2),
        _page(1, 100, NOV, 1, 200, _ts(2), [_record(10, "Ten"), _record(11, "Eleven")], total_pages=2),
        _page(3, 200, DEC, 1, 500, _ts(3)),
    ],
    [_page(4, 300, DEC, 1, 200, _ts(4), [])],
    [_page(5, 90, NOV, 1, 200, _ts(1), [_record(99, "Stale")])],
]
IDLE = [_page(6, 400, NOV, 1, 503, _ts(9))]

SEED = [
    (1, "Old A", NOV, 5),
    (2, "Keep C", OCT, None),
    (3, "Old B", DEC, 7),
]

LOOKUPS = [
    (1, 10, NOV, 1, 200, None, _ts(5), json.dumps({"id": 10, "revenue": 1000})),
    (2, 11, NOV, 1, 429, "1", _ts(5), "{}"),
    (3, 11, NOV, 2, 429, "1", _ts(5), "{}"),
    (4, 11, NOV, 3, 429, "1", _ts(5), "{}"),
    (5, 12, NOV, 1, 404, None, _ts(5), "{}"),
    (6, 2, OCT, 1, 200, None, _ts(5), json.dumps({"id": 2, "revenue": 50})),
]

GENRES = [(1, _ts(1), 200, json.dumps({"genres": [{"id": 101, "name": "Action"}]}))]


@pytest.fixture()
def setup(spark, scratch):
    root = os.path.join(scratch, f"stream-{uuid.uuid4().hex[:8]}")
    wh = Warehouse(spark, os.path.join(root, "warehouse"))
    seed_rows = [
        (i, t, None, None, None, None, [101], 1.0, 1.0, 1, False, None, None, False, m, r) for i, t, m, r in SEED
    ]
    wh.import_film_table(spark.createDataFrame(seed_rows, MOVIE))
    lookups = spark.createDataFrame(
        LOOKUPS,
        "response_id long, movie_id int, request_month date, attempt int, status int, retry_after string, "
        "requested_at timestamp, body string",
    )
    genres = spark.createDataFrame(GENRES, "payload_id long, fetched_at timestamp, status int, body string")
    landing = os.path.join(root, "landing")
    return wh, RunIngest(wh, lookups, genres), landing, os.path.join(root, "checkpoint")


def _land(spark, landing: str, index: int, rows) -> None:
    spark.createDataFrame(rows, PAGE_ROW).coalesce(1).write.parquet(os.path.join(landing, f"{index:04d}"))


def _drain(spark, ingest, landing, checkpoint) -> None:
    q = start_run_ingest(page_stream(spark, os.path.join(landing, "*"), files_per_batch=1), ingest, checkpoint)
    q.awaitTermination()


def _film(wh: Warehouse):
    return sorted(
        (r["partition_month"], r["id"], r["title"], r["revenue"])
        for r in wh.film_table().select("partition_month", "id", "title", "revenue").collect()
    )


EXPECTED = sorted([(OCT, 2, "Keep C", None), (NOV, 10, "Ten", 1000), (NOV, 11, "Eleven", None), (NOV, 12, "Twelve", None)])


def test_stream_reloads_newest_complete_runs_and_survives_restart(spark, setup):
    wh, ingest, landing, checkpoint = setup
    for i, rows in enumerate(ARRIVALS[:2]):
        _land(spark, landing, i, rows)
    _drain(spark, ingest, landing, checkpoint)
    after_first = _film(wh)
    assert (NOV, 12, "Twelve", None) in after_first
    assert (DEC, 3, "Old B", 7) in after_first  # the December run failed: nothing changes

    for i, rows in enumerate(ARRIVALS[2:], start=2):
        _land(spark, landing, i, rows)
    _drain(spark, ingest, landing, checkpoint)
    assert _film(wh) == EXPECTED
    loaded = {(r["request_month"], r["run_id"]) for r in wh.read(LOADED_RUNS).collect()}
    assert loaded == {(NOV, 100), (DEC, 300)}

    assert not wh.exists("page_log")  # pages of incomplete runs wait in the stream's state
    assert wh.read("genre_year_statistics").count() >= 1


def test_idle_batch_changes_nothing(spark, setup):
    wh, ingest, landing, checkpoint = setup
    for i, rows in enumerate(ARRIVALS):
        _land(spark, landing, i, rows)
    _drain(spark, ingest, landing, checkpoint)
    before = _film(wh)
    assert before == EXPECTED
    _land(spark, landing, len(ARRIVALS), IDLE)
    _drain(spark, ingest, landing, checkpoint)
    assert _film(wh) == before


def test_stream_equals_one_batch_of_everything(spark, setup):
    wh, ingest, landing, checkpoint = setup
    _land(spark, landing, 0, [row for rows in ARRIVALS for row in rows])
    _drain(spark, ingest, landing, checkpoint)
    assert _film(wh) == EXPECTED
