"""A dated history of every film's details, kept while fetch runs arrive.

A refresh overwrites a month's films, so what they were before is lost. Here each complete fetch run is a snapshot of its
month, and the history has one row per film and stretch of snapshots in which its details stayed the same.

Pages arrive as a stream, of which :mod:`cinelake.streaming.complete_runs` makes runs. The films of new snapshots are stored by month, and the history of those months alone is worked out again.

Defined cases: records without id are left out; of a film's records in one run the last counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinelake.operators.ingest import normalize_parsed
from cinelake.schemas import DISCOVER_PAGE, RAW_RECORD
from cinelake.session import materialize
from cinelake.sources.versions import VersionedTable
from cinelake.streaming.complete_runs import complete_runs

DETAILS = ("title", "release_date", "genre_ids", "popularity", "vote_average", "vote_count")


def snapshot_films(pages: DataFrame) -> DataFrame:
    """Each film's details in each run; a run also has a row whose id is NULL if it has no films."""
    results = F.from_json("body", DISCOVER_PAGE)["results"]
    records = pages.select(F.struct("request_month", "run_id", "started_at").alias("run"), "page", F.posexplode_outer(results).alias("position", "record"))
    parsed = records.select(F.struct("run", F.struct("page", "position").alias("place")).alias("at"), F.from_json("record", RAW_RECORD).alias("_r"))
    films = normalize_parsed(parsed, month_col="at").select("partition_month.*", "id", F.struct(*DETAILS).alias("details"))
    return films.groupBy("run", "id").agg(F.max_by("details", "place").alias("details")).select("run.*", "id", "details")


def film_history(snapshots: DataFrame) -> DataFrame:
    """One row per month, film and longest stretch of consecutive snapshots with equal details.

    ``valid_from`` is the start of the stretch's first run, ``valid_to`` that of the month's next run after it.
    """
    month = Window.partitionBy("request_month").orderBy("started_at", "run_id")
    runs = snapshots.select("request_month", "started_at", "run_id").distinct()
    runs = runs.withColumns({"number": F.row_number().over(month), "next_at": F.lead("started_at").over(month)})
    film = Window.partitionBy("request_month", "id").orderBy("number")
    rows = snapshots.where(F.col("id").isNotNull()).join(runs.drop("started_at"), ["request_month", "run_id"])
    same = (F.lag("number").over(film) == F.col("number") - 1) & F.lag("details").over(film).eqNullSafe(F.col("details"))
    rows = rows.withColumn("new", F.when(same, 0).otherwise(1)).withColumn("stretch", F.sum("new").over(film))
    return rows.groupBy("request_month", "id", "stretch").agg(
        F.min_by("run_id", "number").alias("from_run"), F.min_by("started_at", "number").alias("valid_from"),
        F.max_by("next_at", "number").alias("valid_to"), F.min_by("details", "number").alias("details"),
    ).select("request_month", "id", "from_run", "valid_from", "valid_to", "details.*")


class HistoryKeeper:
    """The work on each batch of complete runs: store their films, and renew the history of their months.

    Both tables note the batch they hold, so a batch that is repeated after a crash isn't stored twice.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.snapshots = VersionedTable(spark, f"{root}/film_snapshots", "snapshot")
        self.history = VersionedTable(spark, f"{root}/film_history", "request_month")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        stored, written = self.snapshots.version(), self.history.version()
        if written and written.note["batch"] >= batch_id:
            return
        batch = materialize(batch.withColumn("snapshot", F.concat_ws("_", "request_month", "run_id")))
        runs = batch.select("request_month", "snapshot").distinct().collect()  # a row per run that became complete
        if written and not runs:
            return
        if not stored or stored.note["batch"] < batch_id:
            films = snapshot_films(batch).withColumn("snapshot", F.concat_ws("_", "request_month", "run_id"))
            self.snapshots.replace_parts(films, [r.snapshot for r in runs], {"batch": batch_id})
        months = {r.request_month for r in runs}
        own = [s for s in self.snapshots.version().parts if s.split("_")[0] in set(map(str, months))]
        self.history.replace_parts(film_history(self.snapshots.read(values=own)), months, {"batch": batch_id})


def start_film_history(pages: DataFrame, keeper: HistoryKeeper, checkpoint: str) -> StreamingQuery:
    """Process what has landed of the stream ``pages`` and stop; progress and incomplete runs stay in ``checkpoint``."""
    return complete_runs(pages).writeStream.foreachBatch(keeper).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
