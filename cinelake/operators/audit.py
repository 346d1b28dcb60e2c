"""Per-month load audit: what a refresh retrieves, looks up and finds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.operators.enrich import REVENUE_LOOKUP_OUTCOMES_SQL, lookup_outcomes
from cinelake.operators.ingest import (
    FETCH_MONTH_FILES_SQL,
    LATEST_COMPLETE_RUNS_SQL,
    NORMALIZED_RECORDS_SQL,
    latest_complete_runs,
    month_record_ids,
    page_index,
)
from cinelake.session import materialize
from cinelake.sources.versions import VersionedTable


def load_audit_counts(raw_pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Per reloaded month: ``records_retrieved``, ``keys_to_fetch`` and ``lookups_found``.

    Records are those of the month's latest complete run, repeats counted. Keys
    are its distinct non-NULL record ids (after a reload every revenue is
    unknown), and a key is found when its lookup outcome for that month is
    ``found``. A month reloaded empty reports zeros.
    """
    pages = materialize(page_index(raw_pages))
    runs = materialize(latest_complete_runs(raw_pages, pages))
    records = month_record_ids(raw_pages, runs, pages)
    retrieved = records.groupBy("request_month").agg(F.count(F.lit(1)).alias("records_retrieved"))
    # Only lookups of the reloaded months matter; the month list is bounded by the calendar.
    months = runs.select("request_month")
    relevant = responses.join(F.broadcast(months), "request_month", "left_semi")
    found = (
        lookup_outcomes(relevant)
        .where(F.col("outcome") == "found")
        .select("request_month", F.col("movie_id").alias("id"), F.lit(1).alias("_found"))
    )
    keys = records.where(F.col("id").isNotNull()).select("request_month", "id").distinct()
    looked_up = (
        keys.join(found, ["request_month", "id"], "left")
        .groupBy("request_month")
        .agg(F.count(F.lit(1)).alias("keys_to_fetch"), F.count("_found").alias("lookups_found"))
    )
    out = months.join(retrieved, "request_month", "left").join(looked_up, "request_month", "left")
    return out.select(
        F.col("request_month").alias("partition_month"),
        F.coalesce("records_retrieved", F.lit(0)).cast("long").alias("records_retrieved"),
        F.coalesce("keys_to_fetch", F.lit(0)).cast("long").alias("keys_to_fetch"),
        F.coalesce("lookups_found", F.lit(0)).cast("long").alias("lookups_found"),
    )


def refresh_impact(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per month and film found in either film table: its rows and revenue in both, and whether a revenue got lost."""
    tagged = lambda movies, later: movies.where(F.col("id").isNotNull()).select("partition_month", "id", "revenue", F.lit(later).alias("_later"))
    later = F.col("_later")
    return (
        tagged(before, False).unionByName(tagged(after, True)).groupBy("partition_month", "id")
        .agg(
            F.count_if(~later).alias("rows_before"), F.count_if(later).alias("rows_after"),
            F.max(F.when(~later, F.col("revenue"))).alias("revenue_before"), F.max(F.when(later, F.col("revenue"))).alias("revenue_after"),
        )
        .withColumn("revenue_lost", F.col("revenue_before").isNotNull() & F.col("revenue_after").isNull())
    )


def version_figures(films: VersionedTable) -> DataFrame:
    """Film rows and known revenues of each month in every version of the film table.

    ``refreshed_month`` is the month whose reload made the version. Months that versions share are read once.
    """
    rows, parts = films.history()
    figures = rows.groupBy("write", "partition_month").agg(
        F.count("*").alias("film_rows"), F.count("revenue").alias("known_revenues"),
        F.sum(F.col("revenue").cast("decimal(28,0)")).alias("revenue_total"),
    )
    return parts.join(figures.withColumn("value", F.col("partition_month").cast("string")), ["write", "value"]).select(
        "version", F.to_date(F.get_json_object("note", "$.reloaded[0]")).alias("refreshed_month"),
        "partition_month", "film_rows", "known_revenues", "revenue_total",
    )


# Reference SQL (DuckDB, over ``raw_pages`` and ``revenue_responses`` views).
LOAD_AUDIT_COUNTS_SQL = f"""
WITH latest AS ({LATEST_COMPLETE_RUNS_SQL}),
records AS (
    SELECT request_month, CAST(json_extract(record, '$.id') AS INTEGER) AS id FROM ({FETCH_MONTH_FILES_SQL})
),
found AS (SELECT movie_id, request_month FROM ({REVENUE_LOOKUP_OUTCOMES_SQL}) WHERE outcome = 'found'),
keys AS (SELECT DISTINCT request_month, id FROM records WHERE id IS NOT NULL)
SELECT l.request_month AS partition_month,
       CAST((SELECT count(*) FROM records r WHERE r.request_month = l.request_month) AS BIGINT) AS records_retrieved,
       CAST((SELECT count(*) FROM keys k WHERE k.request_month = l.request_month) AS BIGINT) AS keys_to_fetch,
       CAST((SELECT count(*) FROM keys k JOIN found f ON f.movie_id = k.id AND f.request_month = k.request_month
             WHERE k.request_month = l.request_month) AS BIGINT) AS lookups_found
FROM latest l
"""

REFRESH_IMPACT_SQL = f"""
WITH fresh AS ({NORMALIZED_RECORDS_SQL}),
found AS (SELECT movie_id, request_month, revenue FROM ({REVENUE_LOOKUP_OUTCOMES_SQL}) WHERE outcome = 'found'),
film_rows AS (
    SELECT partition_month, id, revenue AS b, NULL AS a, 1 AS nb, 0 AS na FROM movie_history
    WHERE partition_month IN (SELECT request_month FROM ({LATEST_COMPLETE_RUNS_SQL}))
    UNION ALL
    SELECT f.partition_month, f.id, NULL, u.revenue, 0, 1
    FROM fresh f LEFT JOIN found u ON f.id = u.movie_id AND f.partition_month = u.request_month
)
SELECT partition_month, id, CAST(sum(nb) AS BIGINT) AS rows_before, CAST(sum(na) AS BIGINT) AS rows_after,
       max(b) AS revenue_before, max(a) AS revenue_after, max(b) IS NOT NULL AND max(a) IS NULL AS revenue_lost
FROM film_rows WHERE id IS NOT NULL GROUP BY ALL
"""
