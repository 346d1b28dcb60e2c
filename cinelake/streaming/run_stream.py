"""Ingest fetch runs as their pages arrive, refreshing each month once per newer complete run.

Page-log rows (the ``raw_pages`` columns) arrive as files in a landing folder.
:mod:`cinelake.streaming.complete_runs` keeps the pages of incomplete runs in the
stream's state and gives each batch the runs that it completes, so no batch
reads pages of earlier ones. ``foreachBatch`` then

1. takes each month's latest completed run (page-1 fetch time, then run id), if
   it is newer than the month's last loaded run, recorded in ``stream_runs``;
2. reloads and enriches those months, rebuilds the result tables, and only then
   records the runs as loaded.

Progress lives in the stream checkpoint; a restart resumes after the last
committed batch, and a batch interrupted half-way is replayed idempotently.
Failed, incomplete and older runs change nothing, and a batch that completes
no newer run does no work. The final film table is the same whatever order or
grouping the pages arrive in.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cinelake.operators import analysis as A
from cinelake.plans.refresh import land_pages, rebuild_results, reload_landed
from cinelake.session import materialize
from cinelake.sources.warehouse import Warehouse
from cinelake.streaming.complete_runs import complete_runs

log = logging.getLogger(__name__)

LOADED_RUNS = "stream_runs"
LOADED_SCHEMA = "request_month date, run_id long, started_at timestamp"

# Columns of one logged page fetch.
PAGE_ROW = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("request_month", T.DateType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)
_PAGE_COLUMNS = [f.name for f in PAGE_ROW.fields]


def page_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Streaming page-log rows from the Parquet files dropped into ``landing``."""
    reader = spark.readStream.schema(PAGE_ROW)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing).select(*_PAGE_COLUMNS)


class RunIngest:
    """The per-batch work of the run stream, bound to one warehouse and lookup log."""

    def __init__(
        self,
        wh: Warehouse,
        revenue_responses: DataFrame,
        genre_payloads: DataFrame,
        as_of: dt.date = A.CATALOGUE_AS_OF,
    ):
        self.wh = wh
        self.revenue_responses = revenue_responses
        self.genre_payloads = genre_payloads
        self.as_of = as_of

    def _loaded_runs(self) -> DataFrame:
        spark = self.wh.spark
        if self.wh.has_table(LOADED_RUNS):
            return self.wh.read(LOADED_RUNS).select("request_month", "run_id", "started_at")
        return spark.createDataFrame([], LOADED_SCHEMA)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        pages = materialize(batch)  # once, as the stream's state moves on with it
        latest = pages.groupBy("request_month").agg(F.max(F.struct("started_at", "run_id")).alias("run")).select("request_month", "run.*")
        loaded = self._loaded_runs().select("request_month", F.struct("started_at", "run_id").alias("loaded"))
        newer = latest.join(loaded, "request_month", "left").where(
            F.col("loaded").isNull() | (F.struct("started_at", "run_id") > F.col("loaded"))
        )
        runs = newer.select("request_month", "run_id", "started_at").collect()  # a row per month
        if not runs:
            log.info("batch %d: no newer complete run", batch_id)
            return
        months = sorted(r["request_month"] for r in runs)
        bodies = pages.where(F.col("run_id").isin([r["run_id"] for r in runs]))
        reload_landed(self.wh, *land_pages(self.wh, bodies, months), self.revenue_responses)
        rebuild_results(self.wh, self.genre_payloads, self.as_of)
        runs = self.wh.spark.createDataFrame(runs, LOADED_SCHEMA)
        self.wh.table(LOADED_RUNS, "request_month").replace_parts(runs, months)
        log.info("batch %d: refreshed %s", batch_id, ", ".join(m.isoformat() for m in months))


def start_run_ingest(
    pages: DataFrame,
    ingest: RunIngest,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the run stream; ``available_now`` drains what has landed and stops."""
    writer = complete_runs(pages).writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
