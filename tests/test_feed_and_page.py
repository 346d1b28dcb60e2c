"""File-feed cursor, ranking ties, detail order and the whole dashboard page.

Listings, titles and genres here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from cinelake.sources.warehouse import Warehouse
from cinelake.streaming.file_feed import poll_new_files, read_cursor

LISTING = "file_name string, size_bytes long, modified_at timestamp"


def _listing(spark, names):
    at = dt.datetime(2026, 12, 20)
    return spark.createDataFrame([(n, 10, at) for n in names], LISTING)


def test_feed_returns_every_new_file_and_advances_the_cursor(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, f"feed-{uuid.uuid4().hex[:8]}"))
    first = ["movies_2026-01-01_2026-01-31.json", "movies_2025-12-01_2025-12-31.json", "README.md",
             "Movies_2026-02-01_2026-02-28.json"]
    new = poll_new_files(wh, _listing(spark, first))
    assert sorted(r["file_name"] for r in new.collect()) == sorted(first[:2])
    assert read_cursor(wh) == "movies_2026-01-01_2026-01-31.json"
    assert poll_new_files(wh, _listing(spark, first)) is None
    second = first + ["movies_2026-03-01_2026-03-31.json", "movies_2026-02-01_2026-02-28.json"]
    new = poll_new_files(wh, _listing(spark, second))
    got = sorted((r["file_name"], r["partition_month"]) for r in new.collect())
    assert got == [
        ("movies_2026-02-01_2026-02-28.json", dt.date(2026, 2, 1)),
        ("movies_2026-03-01_2026-03-31.json", dt.date(2026, 3, 1)),
    ]
    assert read_cursor(wh) == "movies_2026-03-01_2026-03-31.json"


GENRE_ROWS = "id int, title string, release_year int, genre_name string, popularity double, revenue bigint, " \
    "vote_average double, vote_count int"


TITLES = "id int, title string, release_year int, genres string, popularity double, revenue bigint, " \
    "vote_average double, vote_count int, revenue_per_popularity_point double"


def _titles(spark):
    rows = [
        (1, "One", 2020, "Drama", 3.0, 300, 5.0, 1, 100.0),
        (2, "Two", 2021, "Drama, TV Movie", 1.0, 900, 6.0, 2, 900.0),
        (3, "Three", 2022, "Comedy", 2.0, 300, 7.0, 3, 150.0),
        (4, "Four", 2023, "Comedy", 9.0, 10, 8.0, 4, 1.1),
    ]
    return spark.createDataFrame(rows, TITLES)
