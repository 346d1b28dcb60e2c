"""Film history: dated stretches of equal details, whatever the batches. All films and fetches are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import os

from cinelake.streaming.film_history import HistoryKeeper, start_film_history
from cinelake.streaming.run_stream import PAGE_ROW, page_stream

NOV, DEC = dt.date(2026, 11, 1), dt.date(2026, 12, 1)


def at(day, minute=0):
    return dt.datetime(2026, 12, day, 3, minute)


def film(i, popularity, **more):
    return {"id": i, "title": f"Made-up {i}", "popularity": popularity, "genre_ids": [1, 2]} | more


def page(fetch_id, run_id, month, number, time, films, total=1, status=200):
    return (fetch_id, run_id, month, number, status, time, json.dumps({"results": films, "total_pages": total}))


BATCHES = [
    [page(1, 10, NOV, 1, at(1), [film(1, 1.0), film(2, 5.0), film(2, 6.0)], 2)],
    [page(1, 10, NOV, 1, at(1), [film(1, 1.0), film(2, 5.0), film(2, 6.0)], 2), page(2, 10, NOV, 2, at(1, 1), [film(3, 3), film(None, 1.0)], 2)],
    [page(3, 11, NOV, 1, at(2), [film(1, 1.0), film(3, 3.5)]), page(4, 12, NOV, 1, at(3), [], status=500)],
    [page(5, 13, NOV, 1, at(4), [film(1, 1.0, genre_ids=[2, 1]), film(2, 6.0)]), page(6, 20, DEC, 1, at(4), [])],
    [page(7, 9, NOV, 1, at(1, 30), [film(1, 1.0)])],  # completes late, but was fetched between runs 10 and 11
    [page(8, 21, DEC, 1, at(5), [film(7, None)])],
]
HISTORY = {
    (NOV, 1, 10, at(1), at(4), 1.0), (NOV, 1, 13, at(4), None, 1.0), (NOV, 2, 10, at(1), at(1, 30), 6.0), (NOV, 2, 13, at(4), None, 6.0),
    (NOV, 3, 10, at(1), at(1, 30), 3.0), (NOV, 3, 11, at(2), at(4), 3.5), (DEC, 7, 21, at(5), None, None),
}


def test_history_with_a_restart_in_the_middle_of_a_run(spark, scratch):
    root = os.path.join(scratch, "film-history")
    for i, rows in enumerate(BATCHES):
        spark.createDataFrame(rows, PAGE_ROW).coalesce(1).write.parquet(f"{root}/landing/{i}")
        if i in (0, 3, 5):  # each time a new query goes on from the checkpoint
            keeper = HistoryKeeper(spark, root)
            start_film_history(page_stream(spark, f"{root}/landing/*", files_per_batch=1), keeper, f"{root}/checkpoint").awaitTermination()
    got = keeper.history.read().collect()
    assert {(r.request_month, r.id, r.from_run, r.valid_from, r.valid_to, r.popularity) for r in got} == HISTORY and len(got) == len(HISTORY)
    assert {tuple(r.genre_ids) for r in got if r.from_run == 13 and r.id == 1} == {(2, 1)}

    before = keeper.history.numbers()
    keeper(spark.createDataFrame([], "request_month date, run_id long, started_at timestamp, page int, body string"), 0)
    assert keeper.history.numbers() == before
