"""Fetch-run completeness, run choice and record normalisation on a made-up page log."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from cinelake.operators.genres import load_genres
from cinelake.operators.ingest import (
    latest_complete_runs,
    load_month_partitions,
    month_records,
    normalize_records,
    page_fields,
    run_status,
)
from cinelake.schemas import MOVIE
from cinelake.streaming.run_stream import PAGE_ROW

A, B, C, D, E = (dt.date(2026, m, 1) for m in (1, 2, 3, 4, 5))


def _t(day, minute=0):
    return dt.datetime(2026, 6, day, 1, minute)


def _body(page, results, total_pages="absent", extra=None):
    b = {"page": page, "results": results}
    if total_pages != "absent":
        b["total_pages"] = total_pages
    b.update(extra or {})
    return json.dumps(b, ensure_ascii=False)


def _rec(i, **kw):
    r = {"id": i, "title": f"T{i}", "release_date": "2026-01-02", "genre_ids": [1], "popularity": 1.0}
    r.update(kw)
    return r


PAGES = [
    # month A: run 1 complete (2 pages) then run 2 newer but missing page 2
    (1, 1, A, 1, 200, _t(1), _body(1, [_rec(1), _rec(2)], 2)),
    (2, 1, A, 2, 200, _t(1, 1), _body(2, [_rec(2)], 2)),
    (3, 2, A, 1, 200, _t(2), _body(1, [_rec(9)], 2)),
    # month B: run 3 complete; run 4 newer and complete with an extra page beyond T; run 5 same time, smaller id
    (4, 3, B, 1, 200, _t(1), _body(1, [_rec(3)])),
    (5, 4, B, 1, 200, _t(3), _body(1, [_rec(4)], 1)),
    (6, 4, B, 2, 200, _t(3, 1), _body(2, [_rec(99)], 1)),
    (7, 5, B, 1, 200, _t(3), _body(1, [_rec(5)], 1)),
    # month C: only a run failing at page 2
    (8, 6, C, 1, 200, _t(1), _body(1, [_rec(6)], 2)),
    (9, 6, C, 2, 500, _t(1, 1), json.dumps({"status_message": "Backend failure."})),
    # month D: a complete run with no films
    (10, 7, D, 1, 200, _t(1), _body(1, [], 1)),
    # month E: a body without results, and the page logged twice
    (11, 8, E, 1, 200, _t(1), json.dumps({"page": 1, "total_pages": 1})),
    (11, 8, E, 1, 200, _t(1), json.dumps({"page": 1, "total_pages": 1})),
]


@pytest.fixture(scope="module")
def log(spark):
    return spark.createDataFrame(PAGES, PAGE_ROW)


def test_latest_complete_run_per_month(log):
    got = {r["request_month"]: r["run_id"] for r in latest_complete_runs(log).collect()}
    assert got == {A: 1, B: 5, D: 7, E: 8}


def test_run_status_flags(log):
    got = {r["run_id"]: (r["complete"], r["chosen"], r["pages_present"]) for r in run_status(log).collect()}
    assert got[2] == (False, False, 1)
    assert got[4] == (True, False, 1)
    assert got[6] == (False, False, 2)
    assert got[5] == (True, True, 1)


def test_records_keep_repeats_and_positions(log):
    got = sorted(
        (r["request_month"], r["page"], r["position"], json.loads(r["record"])["id"])
        for r in month_records(log).collect()
    )
    assert got == [(A, 1, 1, 1), (A, 1, 2, 2), (A, 2, 1, 2), (B, 1, 1, 5)]


def test_page_fields(log):
    got = {r["fetch_id"]: r for r in page_fields(log).collect()}
    assert len(got) == 11
    assert (got[4]["total_pages"], got[4]["total_results"], got[4]["n_results"]) == (1, None, 1)
    assert (got[11]["total_pages"], got[11]["n_results"]) == (1, 0)
    assert got[9]["error_message"] == "Backend failure." and got[9]["n_results"] is None


def test_normalisation(spark):
    records = [
        _rec(1, genre_ids=None, release_date="", title="  Café ", origin_country=["FR"]),
        {"id": 2, "title": "Café"},
        _rec(3, release_date=None, popularity=None, genre_ids=[5, 5]),
    ]
    df = spark.createDataFrame([(A, json.dumps(r)) for r in records], "request_month date, record string")
    got = {r["id"]: r for r in normalize_records(df).collect()}
    assert got[1]["genre_ids"] == [] and got[1]["release_date"] is None and got[1]["title"] == "  Café "
    assert got[2]["genre_ids"] == [] and got[2]["popularity"] is None and got[2]["title"] == "Café"
    assert got[3]["genre_ids"] == [5, 5] and got[3]["revenue"] is None
    assert all(r["partition_month"] == A for r in got.values())


def test_malformed_date_fails_the_load(spark):
    df = spark.createDataFrame([(A, json.dumps(_rec(1, release_date="2026-13-01")))], "request_month date, record string")
    with pytest.raises(Exception, match="invalid release_date"):
        normalize_records(df).collect()


def test_load_replaces_whole_months(spark, log):
    stored = [
        (100, A, 5), (100, A, 5),  # replaced by run 1
        (200, C, 7),               # C has no complete run: kept
        (300, D, 1),               # D reloaded empty: removed
        (400, dt.date(2025, 1, 1), None),
    ]
    rows = [(i, "s", None, None, None, None, [1], 1.0, 1.0, 1, False, None, None, False, m, r) for i, m, r in stored]
    out = load_month_partitions(spark.createDataFrame(rows, MOVIE), log)
    got = sorted((r["partition_month"], r["id"], r["revenue"]) for r in out.collect())
    assert got == sorted(
        [(A, 1, None), (A, 2, None), (A, 2, None), (B, 5, None), (C, 200, 7), (dt.date(2025, 1, 1), 400, None)]
    )


def test_page_fields_count_null_results_as_zero_in_any_ansi_mode(spark):
    rows = [(1, 1, A, 1, 200, _t(1), json.dumps({"page": 1, "results": None, "total_pages": 1}))]
    log = spark.createDataFrame(rows, PAGE_ROW)
    previous = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            assert page_fields(log).first()["n_results"] == 0
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


def test_genre_ids_may_have_a_decimal_point(spark):
    body = '{"genres": [{"id": 18.0, "name": "Drama"}, {"id": 35, "name": "Comedy"}]}'
    payloads = spark.sql("SELECT 1L AS payload_id, timestamp'2026-01-01' AS fetched_at, 200 AS status").selectExpr("*", f"'{body}' AS body")
    assert sorted(load_genres(payloads).collect()) == [(18, "Drama"), (35, "Comedy")]
