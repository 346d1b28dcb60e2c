"""Versioned tables: whole versions only, whatever fails, and every version stays readable."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cinelake.sources.versions import VersionedTable


def rows(spark, *values):
    return spark.createDataFrame(list(values), "k int, part date").select("k", F.col("part"))


def months(spark, **counts):
    return rows(spark, *[(k, dt.date(2026, int(m[1:]), 1)) for m, n in counts.items() for k in range(n)])


def figures(df):
    return {str(r.part): r["count"] for r in df.groupBy("part").count().collect()}


def failing(df):
    return df.withColumn("k", F.when(F.col("k") == 0, F.raise_error(F.lit("stopped half-way")).cast("int")).otherwise(F.col("k")))


def test_partitions_are_replaced_and_shared(spark, scratch):
    table = VersionedTable(spark, os.path.join(scratch, "versions-parts"), "part")
    assert table.version() is None
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(months(spark, m1=2, m2=3, m3=4))
    first = table.read()
    table.replace_parts(months(spark, m2=1, m3=9), [dt.date(2026, 2, 1)], {"why": "reload"})
    table.replace_parts(months(spark), [dt.date(2026, 1, 1), dt.date(2026, 5, 1)])
    assert [figures(table.read(n)) for n in table.numbers()] == [
        {"2026-01-01": 2, "2026-02-01": 3, "2026-03-01": 4},
        {"2026-01-01": 2, "2026-02-01": 1, "2026-03-01": 4},
        {"2026-02-01": 1, "2026-03-01": 4},
    ]
    assert figures(first) == {"2026-01-01": 2, "2026-02-01": 3, "2026-03-01": 4}
    assert table.read().columns == ["k", "part"]
    assert table.changed_since(0) == ["2026-01-01", "2026-02-01"] and table.changed_since(2) == []
    written, parts = table.history()
    assert written.count() == 2 + 3 + 4 + 1 and parts.count() == 3 + 3 + 2
    assert parts.join(written.select("write", F.col("part").cast("string").alias("value")).distinct(), ["write", "value"]).count() == 8

    table.restore(0)
    assert figures(table.read()) == {"2026-01-01": 2, "2026-02-01": 3, "2026-03-01": 4} and table.version().note == {"restored": 0}


@pytest.mark.parametrize("by", [None, "part"])
def test_a_write_that_stops_changes_nothing(spark, scratch, by):
    table = VersionedTable(spark, os.path.join(scratch, f"versions-stopped-{by}"), by)
    for expected in (None, {"2026-01-01": 2}):
        with pytest.raises(Exception, match="stopped half-way"):
            table.replace(failing(months(spark, m1=1, m2=5)))
        assert expected is None and table.version() is None or figures(table.read()) == expected
        table = VersionedTable(spark, table.path, by)
        if expected is None:
            table.replace(months(spark, m1=2))


def test_a_table_can_be_made_from_itself(spark, scratch):
    table = VersionedTable(spark, os.path.join(scratch, "versions-own"))
    table.replace(months(spark, m1=2))
    table.replace(table.read().union(table.read()))
    assert figures(table.read()) == {"2026-01-01": 4}


def test_columns_added_later_are_null_before(spark, scratch):
    table = VersionedTable(spark, os.path.join(scratch, "versions-columns"), "part")
    table.replace(months(spark, m1=1, m2=1))
    table.replace_parts(months(spark, m2=1).withColumn("new", F.lit(7)), [dt.date(2026, 2, 1)])
    assert sorted((str(r.part), r.new) for r in table.read().collect()) == [("2026-01-01", None), ("2026-02-01", 7)]
