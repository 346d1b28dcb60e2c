"""Refresh a month whenever its raw file lands in a watched folder.

The landing folder receives ``movies_{first day}_{last day}.json`` files (one
JSON array per month). A Structured Streaming ``binaryFile`` source lists new
files matching ``movies_*.json`` (case-sensitive) without reading their
content; each micro-batch then, per month named by a new file (the latest
file when several name the same month):

1. reads the file's records and replaces the month's rows whole (an empty
   array clears the month),
2. fills the month's missing revenues from the lookup log,
3. rebuilds the result tables.

Every new file is processed once, also when several land together or out of
name order; progress is in the stream checkpoint. A file rewritten under a name
already seen is not picked up again, so corrections land under a new name or
are applied with :func:`cinelake.plans.refresh.refresh_month`.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinelake.functions.dates import is_raw_file_name, month_from_file_name
from cinelake.operators import analysis as A
from cinelake.plans.refresh import rebuild_results, replace_enriched_months
from cinelake.sources.raw_files import read_month_files
from cinelake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RAW_FILE_GLOB = "movies_*.json"
# Schema of the binaryFile source; ``content`` is never selected, so never read.
_LISTING = "path string, modificationTime timestamp, length long, content binary"


def raw_file_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Streaming listing of new raw monthly files: ``path, modificationTime``."""
    reader = spark.readStream.format("binaryFile").schema(_LISTING).option("pathGlobFilter", RAW_FILE_GLOB)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(landing).select("path", "modificationTime")


class RawFileIngest:
    """The per-batch work of the raw-file stream."""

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

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        named = batch.select(
            "path", "modificationTime", F.element_at(F.split("path", "/"), -1).alias("file_name")
        ).where(is_raw_file_name("file_name"))
        dated = named.withColumn("month", month_from_file_name("file_name")).where(F.col("month").isNotNull())
        # One row per month named by the batch's files: bounded by the calendar.
        latest = dated.groupBy("month").agg(F.max(F.struct("modificationTime", "file_name", "path")).alias("f")).collect()
        if not latest:
            log.info("batch %d: no new monthly file", batch_id)
            return
        spark = batch.sparkSession
        paths = {r["month"]: r["f"]["path"] for r in latest}
        fresh = read_month_files(spark, paths)
        counts = {
            r["partition_month"]: r["n"]
            for r in fresh.groupBy("partition_month").agg(F.count(F.lit(1)).alias("n")).collect()
        }
        months = sorted(paths)
        filled = [m for m in months if counts.get(m, 0) > 0]
        empty = [m for m in months if counts.get(m, 0) == 0]
        replace_enriched_months(self.wh, fresh, filled, empty, self.revenue_responses)
        rebuild_results(self.wh, self.genre_payloads, self.as_of)
        log.info("batch %d: refreshed %s", batch_id, ", ".join(m.isoformat() for m in months))


def start_raw_file_ingest(
    files: DataFrame, ingest: RawFileIngest, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the raw-file stream; ``available_now`` processes what has landed and stops."""
    writer = files.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
