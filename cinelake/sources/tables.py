"""Readers for the input tables, one Parquet dataset per table in a folder.

Each reader selects the declared columns only, so the scan's ``ReadSchema``
holds just what the queries use and later projections prune further.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.schemas import MOVIE_COLUMNS

# Columns kept from each input table.
TABLE_COLUMNS = {
    "movie_history": MOVIE_COLUMNS,
    "raw_pages": ["fetch_id", "run_id", "request_month", "page", "status", "fetched_at", "body"],
    "revenue_responses": [
        "response_id", "movie_id", "request_month", "attempt", "status", "retry_after",
        "requested_at", "body",
    ],
    "genre_payloads": ["payload_id", "fetched_at", "status", "body"],
    "landing_files": ["file_name", "size_bytes", "modified_at"],
    "orders": ["o_orderkey", "o_custkey", "o_orderdate"],
    "lineitem": ["l_orderkey", "l_partkey", "l_quantity", "l_extendedprice"],
    "nation": ["n_nationkey", "n_name"],
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared columns."""
    df = spark.read.parquet(table_path(tables_dir, name))
    cols = TABLE_COLUMNS.get(name)
    if cols is None:
        return df
    missing = [c for c in cols if c not in df.columns]
    if name == "movie_history" and missing == ["revenue"]:
        # A film table written before enrichment existed has no revenue column;
        # its rows read as not yet looked up.
        df = df.withColumn("revenue", F.lit(None).cast("long"))
    return df.select(*cols)


class Tables:
    """Lazy access to the input tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
