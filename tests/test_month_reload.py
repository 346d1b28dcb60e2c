"""Loading monthly raw files, and the impact of a reload, with results worked out by hand. All films are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from cinelake.operators.audit import refresh_impact
from cinelake.schemas import MOVIE
from cinelake.sources.raw_files import load_month_files, month_file_name
from cinelake.sources.warehouse import Warehouse

NOV, DEC = dt.date(2026, 11, 1), dt.date(2026, 12, 1)


def test_whole_months_are_replaced_by_their_files(spark, tmp_path):
    wh = Warehouse(spark, os.path.join(tmp_path, "warehouse"))
    write = lambda month, text: (tmp_path / month_file_name(month)).write_text(text, encoding="utf-8")
    load = lambda *months: sorted((r.partition_month, r.id, r.title) for r in load_month_files(wh, str(tmp_path), months).collect())
    write(NOV, '[{"id": 5.0, "title": "\\u00c9t\\u00e9"},\n {"id": 5, "title": "Été"}]')
    write(DEC, '[{"id": 6, "title": "Six"}]')
    november = [(NOV, 5, "Été")] * 2
    assert load(NOV, DEC) == november + [(DEC, 6, "Six")] == load(NOV, DEC)
    write(DEC, "[]")
    assert load(DEC) == november
    for broken in ('{"id": 6}', '[{"id": 6}', "<html>"):
        write(DEC, broken)
        with pytest.raises(Exception, match="holds no JSON array"):
            load(DEC)
    with pytest.raises(FileNotFoundError):
        load(dt.date(2027, 1, 1))


def test_impact_counts_films_and_lost_revenues(spark):
    blank = {f.name: None for f in MOVIE.fields}
    table = lambda *rows: spark.createDataFrame([blank | {"partition_month": NOV, "id": i, "revenue": r} for i, r in rows], MOVIE)
    got = refresh_impact(table((1, 10), (1, None), (2, 0), (3, None), (None, 9)), table((1, 10), (2, None), (4, 7), (4, 8), (None, 1)))
    assert sorted(tuple(r)[1:] for r in got.collect()) == [
        (1, 2, 1, 10, 10, False), (2, 1, 1, 0, None, True), (3, 1, 0, None, None, False), (4, 0, 2, None, 8, False),
    ]
