"""Damaged and unusual payloads lose no data; derived tables follow every change. All payloads are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from cinelake.operators.ingest import latest_complete_runs, load_month_partitions, page_fields
from cinelake.schemas import MOVIE
from cinelake.streaming.run_stream import PAGE_ROW

MONTH, OTHER = dt.date(2026, 11, 1), dt.date(2026, 12, 1)
AT = dt.datetime(2026, 12, 5)
FILM = {"id": 5.0, "title": "A", "release_date": "2026-11-02", "genre_ids": [1.0, 2], "popularity": 2, "vote_average": 7, "vote_count": 12.0}


def pages(spark, *bodies, month=MONTH):
    return spark.createDataFrame([(i, 1, month, i, 200, AT, body) for i, body in enumerate(bodies, 1)], PAGE_ROW)


@pytest.mark.parametrize("body", ["<html>busy</html>", json.dumps({"results": [FILM], "total_pages": 1})[:-9], "[]", ""])
def test_month_stays_when_its_page_is_unreadable(spark, body):
    stored = spark.createDataFrame([(7, *[None] * 13, MONTH, None)], MOVIE)
    assert latest_complete_runs(pages(spark, body)).count() == 0
    assert [r.id for r in load_month_partitions(stored, pages(spark, body)).collect()] == [7]


def test_whole_numbers_with_a_decimal_point(spark):
    first, second = json.dumps({"results": [FILM], "total_pages": 2.0, "total_results": 2.0}), json.dumps({"results": [FILM | {"id": 6.5}]})
    assert latest_complete_runs(pages(spark, first)).count() == 0
    log = pages(spark, first, second)
    assert [(r.total_pages, r.total_results) for r in page_fields(log).orderBy("page").collect()] == [(2, 2), (1, None)]
    rows = load_month_partitions(spark.createDataFrame([], MOVIE), log)
    assert rows.schema.simpleString() == MOVIE.simpleString()
    assert sorted((r.id or 0, r.vote_count, r.genre_ids) for r in rows.collect()) == [(0, 12, [1, 2]), (5, 12, [1, 2])]
