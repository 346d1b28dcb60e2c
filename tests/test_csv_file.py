"""One CSV file: its bytes, its order, and its replacement."""

from __future__ import annotations

import csv
import os

from pyspark.sql import functions as F
from cinelake.sources.csv_file import csv_records, write_csv_file


def test_bytes_by_hand(spark, scratch):
    rows = [
        (1, "plain", 7.0), (2, 'a "b", c', 12345678.9), (3, "two\nlines", 1e-05), (4, " spaces ", 1.5e16), (5, None, None), (6, "", float("nan")),
        (7, "É\r", 0.0001), (8, "x", 1e16), (9, "x", 2e23), (10, "x", 9007199254740993.0), (11, "x", 0.0), (12, "x", 1 / 3),
    ]
    path = os.path.join(scratch, "by-hand.csv")
    for some in (rows[:3], rows):  # the second file replaces the first
        write_csv_file(csv_records(spark.createDataFrame(some, "id int, `the,name` string, x double").repartition(4), [F.col("id")]), path)
    with open(path, "rb") as file:
        assert file.read().decode() == (
            'id,"the,name",x\n1,plain,7.0\n2,"a ""b"", c",12345678.9\n3,"two\nlines",1e-05\n4, spaces ,1.5e+16\n5,,\n6,,\n7,"É\r",0.0001\n'
            "8,x,1e+16\n9,x,2e+23\n10,x,9007199254740992.0\n11,x,0.0\n12,x,0.3333333333333333\n"
        )
    assert [n for n in os.listdir(scratch) if n.startswith("by-hand")] == ["by-hand.csv"]
