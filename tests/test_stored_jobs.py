"""Jobs that store tables: what they return is what they wrote, and a rerun leaves it unchanged."""

from __future__ import annotations

import glob
import os

import pytest

from cinelake.plans import jobs
from cinelake.sources.warehouse import Warehouse
from cinelake.streaming.file_feed import read_cursor


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize(
    ("job", "table", "csv"),
    [
        (jobs.genres, "genres", False),
        (jobs.movies_cleaned, "movies_cleaned", False),
        (jobs.movies_analysis, "movies_analysis", False),
        (jobs.movie_title_analysis, "movie_title_analysis", True),
        (jobs.genre_year_statistics, "genre_year_statistics", True),
        (jobs.load_month_partitions, None, False),
        (jobs.add_movie_revenues, None, False),
    ],
)
def test_job_stores_its_table(spark, data_root, scratch, job, table, csv):
    wh, tables = Warehouse(spark, os.path.join(scratch, f"stored-{job.__name__}")), os.path.join(data_root, "sf0.001")
    first = rows(job(spark, tables, wh))
    stored = lambda: rows(wh.read(table) if table else wh.film_table())
    assert first and stored() == first
    assert rows(job(spark, tables, wh)) == first == stored()
    if csv:
        parts = sorted(glob.glob(os.path.join(wh.path("exports"), table, "part-*.csv")))
        with open(parts[0], encoding="utf-8") as file:
            assert file.readline().strip().split(",") == wh.read(table).columns


def test_month_files_are_landed(spark, data_root, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "stored-month-files"))
    records = jobs.fetch_month_files(spark, os.path.join(data_root, "sf0.001"), wh)
    months = [r[0] for r in records.select("request_month").distinct().collect()]
    assert rows(wh.raw_records(months)) == rows(records.select("request_month", "record"))


def test_cursor_moves_past_new_files(spark, data_root, scratch):
    wh, tables = Warehouse(spark, os.path.join(scratch, "stored-feed")), os.path.join(data_root, "sf0.001")
    names = [r.file_name for r in jobs.new_month_files(spark, tables, wh).collect()]
    assert names and read_cursor(wh) == max(names)
    assert jobs.new_month_files(spark, tables, wh).count() == 0 and read_cursor(wh) == max(names)
