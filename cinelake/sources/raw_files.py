"""Monthly raw record files: ``movies_{first day}_{last day}.json``, one JSON array each.

This is the file layout a monthly fetch lands when it writes one file per
month. A JSON array cannot be split, so each file is parsed by one task; files
of different months are parsed in parallel. (The warehouse lands its own raw
records as JSON lines, which split freely.)
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.dates import month_from_file_name
from cinelake.operators.ingest import normalize_records
from cinelake.session import hadoop_path_exists
from cinelake.sources.warehouse import Warehouse


def month_file_name(month: dt.date) -> str:
    """``movies_{first day}_{last day}.json`` for the month holding ``month``."""
    first = month.replace(day=1)
    nxt = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    last = nxt - dt.timedelta(days=1)
    return f"movies_{first.isoformat()}_{last.isoformat()}.json"


def read_month_files(spark: SparkSession, paths_by_month: dict[dt.date, str]) -> DataFrame:
    """Film rows of the given month files, each stamped with the month in its file name.

    Every path must exist (``FileNotFoundError`` otherwise); a malformed file
    fails the read. An empty array gives no rows for its month.
    """
    for month, path in paths_by_month.items():
        if not hadoop_path_exists(spark, path):
            raise FileNotFoundError(f"{path}, which should hold the films of {month}, does not exist")
    if not paths_by_month:
        return normalize_records(spark.createDataFrame([], "request_month date, record string"))
    files = spark.read.text(list(paths_by_month.values()), wholetext=True).select("value", F.col("_metadata.file_name").alias("file"))
    broken = F.raise_error(F.concat("file", F.lit(" holds no JSON array")))
    elements = F.when(F.json_array_length("value").isNull(), broken).otherwise(F.from_json("value", "array<string>"))
    return normalize_records(files.select(month_from_file_name("file").alias("request_month"), F.explode(elements).alias("record")))


def read_months(spark: SparkSession, folder: str, months: Iterable[dt.date]) -> DataFrame:
    """Film rows of the raw files of ``months`` in ``folder``."""
    return read_month_files(spark, {m: f"{folder.rstrip('/')}/{month_file_name(m)}" for m in months})


def load_month_files(wh: Warehouse, folder: str, months: Iterable[dt.date]) -> DataFrame:
    """Replace ``months`` of the stored film table by what their raw files in ``folder`` hold; returns the table."""
    months = list(months)
    wh.replace_months(read_months(wh.spark, folder, months), months)
    return wh.film_table()
