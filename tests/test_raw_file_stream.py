"""The raw-file stream: new monthly files refresh their month once. All films are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

from cinelake.schemas import MOVIE
from cinelake.sources.raw_files import month_file_name
from cinelake.sources.warehouse import Warehouse
from cinelake.streaming.file_stream import RawFileIngest, raw_file_stream, start_raw_file_ingest

OCT, NOV, DEC = dt.date(2026, 10, 1), dt.date(2026, 11, 1), dt.date(2026, 12, 1)


def _rec(i, title):
    return {"id": i, "title": title, "release_date": "2026-11-03", "genre_ids": [101], "popularity": 2.0,
            "vote_average": 6.0, "vote_count": 4}


def _drop(folder, name, records):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        json.dump(records, fh, ensure_ascii=False)


def test_raw_files_refresh_their_months(spark, scratch):
    root = os.path.join(scratch, f"rawstream-{uuid.uuid4().hex[:8]}")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    wh = Warehouse(spark, os.path.join(root, "warehouse"))
    seed = [(1, "Old Nov", NOV, 3), (2, "Keep Oct", OCT, None), (3, "Old Dec", DEC, 9)]
    wh.import_film_table(spark.createDataFrame(
        [(i, t, None, None, None, None, [101], 1.0, 1.0, 1, False, None, None, False, m, r) for i, t, m, r in seed],
        MOVIE,
    ))
    lookups = spark.createDataFrame(
        [(1, 10, NOV, 1, 200, None, dt.datetime(2026, 12, 1), json.dumps({"revenue": 77}))],
        "response_id long, movie_id int, request_month date, attempt int, status int, retry_after string, "
        "requested_at timestamp, body string",
    )
    genres = spark.createDataFrame(
        [(1, dt.datetime(2026, 1, 1), 200, json.dumps({"genres": [{"id": 101, "name": "Action"}]}))],
        "payload_id long, fetched_at timestamp, status int, body string",
    )
    ingest = RawFileIngest(wh, lookups, genres)
    checkpoint = os.path.join(root, "checkpoint")

    def drain():
        start_raw_file_ingest(raw_file_stream(spark, landing), ingest, checkpoint).awaitTermination()

    def film():
        return sorted((r["partition_month"], r["id"], r["title"], r["revenue"]) for r in wh.film_table().collect())

    _drop(landing, month_file_name(NOV), [_rec(10, "Dix"), _rec(11, "Onze")])
    _drop(landing, "Movies_" + month_file_name(OCT)[7:], [_rec(99, "wrong case")])
    _drop(landing, month_file_name(OCT) + ".bak", [_rec(98, "backup")])
    drain()
    assert film() == [(OCT, 2, "Keep Oct", None), (NOV, 10, "Dix", 77), (NOV, 11, "Onze", None), (DEC, 3, "Old Dec", 9)]

    _drop(landing, month_file_name(DEC), [])
    drain()
    assert film() == [(OCT, 2, "Keep Oct", None), (NOV, 10, "Dix", 77), (NOV, 11, "Onze", None)]

    before = film()
    drain()
    assert film() == before


def test_month_file_reader_errors(spark, scratch):
    import pytest

    from cinelake.sources.raw_files import read_months

    folder = os.path.join(scratch, f"rawfiles-{uuid.uuid4().hex[:8]}")
    os.makedirs(folder)
    with pytest.raises(FileNotFoundError):
        read_months(spark, folder, [NOV])
    with open(os.path.join(folder, month_file_name(NOV)), "w", encoding="utf-8") as fh:
        fh.write('[{"id": 1, "title": "made up"}, {"id": ')
    with pytest.raises(Exception):
        read_months(spark, folder, [NOV]).collect()
    _drop(folder, month_file_name(DEC), [_rec(5, "Ciné été")])
    rows = read_months(spark, folder, [DEC]).collect()
    assert [(r["id"], r["title"], r["partition_month"]) for r in rows] == [(5, "Ciné été", DEC)]
