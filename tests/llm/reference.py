"""Answers of reference SQL on the tables of a test."""

from __future__ import annotations

from collections import Counter

import duckdb
from pyspark.sql import DataFrame


def assert_sql_agrees(got: DataFrame, sql: str, **tables: DataFrame) -> None:
    """``got`` has the columns and the multiset of rows that ``sql`` gives for ``tables``."""
    con = duckdb.connect()
    for name, table in tables.items():
        con.register(name, table.toArrow())
    answer = con.execute(sql)
    assert got.columns == [d[0] for d in answer.description]
    rows, expected = Counter(map(tuple, got.collect())), Counter(answer.fetchall())
    assert rows == expected, (list((rows - expected).items())[:5], list((expected - rows).items())[:5])
