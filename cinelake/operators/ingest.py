"""Ingest of discover-API fetch runs into the month-partitioned film table.

Input is a log of page fetches (``raw_pages``): one row per fetched page with
its run, requested month, page number, HTTP status, fetch time and response
body. Identical repeated rows (same ``fetch_id``) are copies of one fetch.

A run is *complete* when every one of its rows has status 200 and a readable
JSON object as its body, and it holds pages ``1..T``, ``T`` being ``total_pages`` in page 1's body (absent means 1).
A month is reloaded from its latest complete run (latest page-1 fetch time,
ties to the larger run id), replacing the month's rows whole - also when that
run returned no film.

Run bookkeeping works on a narrow projection of the log (ids, page, status,
times and ``total_pages`` parsed map-side), so page bodies only move for the
pages that are actually loaded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.dates import (
    is_raw_file_name,
    month_from_file_name,
    month_range_end,
    month_range_start,
    parse_iso_date_strict,
    raw_file_name,
)
from cinelake.functions.json import is_json_object, whole_number
from cinelake.operators.joins import broadcast_if_bounded
from cinelake.schemas import API_ERROR, DISCOVER_PAGE, MOVIE_COLUMNS, RAW_RECORD
from cinelake.session import materialize

_PAGE_META = "total_pages double"


def page_fields(raw_pages: DataFrame) -> DataFrame:
    """Paging fields of every distinct page fetch.

    For status 200: ``total_pages`` (absent gives 1), ``total_results`` (absent
    gives NULL) and ``n_results`` (absent gives 0). For other statuses those are
    NULL and ``error_message`` is the body's ``status_message``. Bodies are
    parsed before the copies are dropped, so only the narrow fields shuffle.
    """
    ok = F.col("status") == 200
    page = F.from_json("body", DISCOVER_PAGE)
    err = F.from_json("body", API_ERROR)
    fields = raw_pages.select(
        "fetch_id", "run_id", "request_month", "page", "status", "fetched_at",
        F.when(ok, page).alias("_p"),
        F.when(~ok, err.getField("status_message")).alias("error_message"),
    )
    out = fields.select(
        "fetch_id", "run_id", "request_month", "page", "status", "fetched_at",
        F.when(ok, F.coalesce(whole_number(F.col("_p.total_pages"), "int"), F.lit(1))).alias("total_pages"),
        F.when(ok, whole_number(F.col("_p.total_results"), "int")).alias("total_results"),
        F.when(ok, F.when(F.col("_p.results").isNull(), F.lit(0)).otherwise(F.size(F.col("_p.results")))).alias(
            "n_results"
        ),
        "error_message",
    )
    # Copies of one fetch are identical, so any survivor will do.
    return out.dropDuplicates(["fetch_id"])


def page_index(raw_pages: DataFrame) -> DataFrame:
    """One row per (run, page): the page's chosen fetch, status and page-1 ``total_pages``.

    When a page was fetched more than once in a run, the latest fetch (then the
    larger fetch id) stands for it; copies of one fetch collapse here too.
    """
    first_ok = (F.col("page") == 1) & (F.col("status") == 200)
    narrow = raw_pages.select(
        "fetch_id", "run_id", "request_month", "page", "status", "fetched_at",
        F.when(first_ok, F.coalesce(whole_number(F.from_json("body", _PAGE_META)["total_pages"], "int"), F.lit(1))).alias(
            "total_pages"
        ),
        ((F.col("status") == 200) & is_json_object("body")).alias("ok"),
    )
    per_page = narrow.groupBy("run_id", "page").agg(
        F.max("request_month").alias("request_month"),
        F.bool_and("ok").alias("page_ok"),
        F.max(F.struct("fetched_at", "fetch_id")).alias("_pick"),
        F.max("total_pages").alias("total_pages"),
    )
    return per_page.select(
        "run_id", "page", "request_month", "page_ok", "total_pages",
        F.col("_pick.fetched_at").alias("fetched_at"), F.col("_pick.fetch_id").alias("fetch_id"),
    )


def fetch_runs(raw_pages: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    """One row per run: month, page-1 fetch time, ``total_pages`` and whether it is complete.

    ``pages`` is the log's :func:`page_index`, when the caller already has it.
    """
    pages = page_index(raw_pages) if pages is None else pages
    runs = pages.groupBy("run_id").agg(
        F.max("request_month").alias("request_month"),
        F.bool_and("page_ok").alias("all_ok"),
        F.max(F.when(F.col("page") == 1, F.col("total_pages"))).alias("total_pages"),
        F.max(F.when(F.col("page") == 1, F.col("fetched_at"))).alias("started_at"),
    )
    in_range = (
        pages.select("run_id", "page")
        .join(runs.select("run_id", "total_pages"), "run_id")
        .where(F.col("page").between(F.lit(1), F.col("total_pages")))
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("pages_present"))
    )
    out = runs.join(in_range, "run_id", "left").withColumn(
        "complete",
        F.col("all_ok")
        & F.col("started_at").isNotNull()
        & F.col("total_pages").isNotNull()
        & (F.coalesce(F.col("pages_present"), F.lit(0)) == F.col("total_pages")),
    )
    return out.select(
        "run_id", "request_month", "started_at", "total_pages",
        F.coalesce(F.col("pages_present"), F.lit(0)).alias("pages_present"), "complete",
    )


def latest_complete_runs(raw_pages: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    """Per month, its latest complete run: ``request_month, run_id, started_at, total_pages``."""
    complete = fetch_runs(raw_pages, pages).where(F.col("complete"))
    best = complete.groupBy("request_month").agg(
        F.max(F.struct("started_at", "run_id", "total_pages")).alias("_best")
    )
    return best.select(
        "request_month",
        F.col("_best.run_id").alias("run_id"),
        F.col("_best.started_at").alias("started_at"),
        F.col("_best.total_pages").alias("total_pages"),
    )


def run_status(raw_pages: DataFrame) -> DataFrame:
    """Every fetch run with its completeness and whether it is its month's chosen run."""
    pages = materialize(page_index(raw_pages))
    runs = fetch_runs(raw_pages, pages)
    chosen = latest_complete_runs(raw_pages, pages).select("run_id", F.lit(True).alias("_chosen"))
    return runs.join(chosen, "run_id", "left").select(
        "run_id", "request_month", "started_at", "total_pages", "pages_present", "complete",
        F.coalesce(F.col("_chosen"), F.lit(False)).alias("chosen"),
    )


def chosen_bodies(raw_pages: DataFrame, runs: DataFrame | None, pages: DataFrame | None) -> DataFrame:
    """Bodies of pages ``1..T`` of the chosen runs: ``request_month, run_id, page, body``.

    The page list is joined to the log by fetch id, broadcast when its measured
    size allows, so only the chosen pages' bodies are read on; logged copies
    of one fetch collapse to one body.
    """
    if pages is None:
        pages = page_index(raw_pages)
    if runs is None:
        runs = latest_complete_runs(raw_pages, pages)
    chosen = pages.join(runs.select("run_id", F.col("total_pages").alias("_t")), "run_id").where(
        F.col("page").between(F.lit(1), F.col("_t"))
    )
    listed = broadcast_if_bounded(chosen.select("fetch_id", "run_id", "request_month", "page"))
    return raw_pages.select("fetch_id", "body").join(listed, "fetch_id").dropDuplicates(["fetch_id"])


def month_records(
    raw_pages: DataFrame, runs: DataFrame | None = None, pages: DataFrame | None = None
) -> DataFrame:
    """Records of each month's chosen run: ``request_month, run_id, page, position, record``.

    ``runs`` defaults to :func:`latest_complete_runs` and ``pages`` to the
    log's :func:`page_index`. Every element of the ``results`` arrays of pages
    ``1..T`` gives a row, a record shown on two pages gives two, and ``record``
    is the element as compact JSON text with every field kept.
    """
    return page_records(chosen_bodies(raw_pages, runs, pages))


def page_records(bodies: DataFrame) -> DataFrame:
    """Records of the given pages (``request_month, run_id, page, body``), as :func:`month_records` gives them."""
    exploded = bodies.select(
        "request_month", "run_id", "page",
        F.posexplode(F.from_json("body", DISCOVER_PAGE).getField("results")).alias("_pos", "record"),
    )
    return exploded.select(
        "request_month", "run_id", "page", (F.col("_pos") + 1).cast("int").alias("position"), "record"
    )


def month_record_ids(
    raw_pages: DataFrame, runs: DataFrame | None = None, pages: DataFrame | None = None
) -> DataFrame:
    """``request_month, id`` for every record of each month's chosen run, repeats kept.

    Only the ids are parsed from the page bodies, not whole records.
    """
    ids = chosen_bodies(raw_pages, runs, pages).select(
        "request_month",
        F.explode(F.from_json("body", "results array<struct<id:double>>").getField("results")).alias("_r"),
    )
    return ids.select("request_month", whole_number(F.col("_r.id"), "int").alias("id"))


def record_counts(bodies: DataFrame) -> DataFrame:
    """Number of records per month of the given pages (months without records are absent)."""
    sizes = bodies.select(
        "request_month",
        F.coalesce(F.size(F.from_json("body", DISCOVER_PAGE).getField("results")), F.lit(0)).alias("_n"),
    )
    return (
        sizes.where(F.col("_n") > 0)
        .groupBy("request_month")
        .agg(F.sum("_n").cast("long").alias("records"))
    )


def normalize_parsed(parsed: DataFrame, record_col: str = "_r", month_col: str = "partition_month") -> DataFrame:
    """Film rows from parsed records (a struct column of :data:`RAW_RECORD` fields).

    Absent or null fields give NULL; text is kept exactly. An empty or missing
    ``release_date`` gives NULL and any other value must be a ``yyyy-MM-dd``
    date, or the load fails. A missing ``genre_ids`` gives ``[]``. Revenue is
    NULL: it is looked up later.
    """
    cols = []
    for field in RAW_RECORD.fields:
        c = F.col(f"{record_col}.{field.name}")
        if field.name == "release_date":
            c = parse_iso_date_strict(c)
        elif field.name == "genre_ids":
            c = F.coalesce(F.transform(c, lambda g: whole_number(g, "int")), F.array().cast("array<int>"))
        elif field.name in ("id", "vote_count"):
            c = whole_number(c, "int")
        cols.append(c.alias(field.name))
    return parsed.select(
        *cols, F.col(month_col).alias("partition_month"), F.lit(None).cast("long").alias("revenue")
    ).select(*MOVIE_COLUMNS)


def normalize_records(records: DataFrame, month_col: str = "request_month") -> DataFrame:
    """Film rows from raw records held as JSON text (``record``), stamped with their month."""
    parsed = records.select(F.from_json("record", RAW_RECORD).alias("_r"), F.col(month_col).alias("partition_month"))
    return normalize_parsed(parsed)


def reloaded_months(raw_pages: DataFrame) -> DataFrame:
    """Months that have a complete run and are therefore replaced on load."""
    return latest_complete_runs(raw_pages).select(F.col("request_month").alias("partition_month"))


def load_month_partitions(movies: DataFrame, raw_pages: DataFrame) -> DataFrame:
    """The film table after reloading every month that has a complete run.

    Rows of other months are kept unchanged, repeats included; each reloaded
    month holds exactly the records of its latest complete run, with NULL
    revenue. The month list is bounded by the calendar, so it is broadcast to
    drop replaced months without shuffling the film table.
    """
    runs = latest_complete_runs(raw_pages)
    months = runs.select(F.col("request_month").alias("partition_month"))
    kept = movies.join(F.broadcast(months), "partition_month", "left_anti").select(*MOVIE_COLUMNS)
    fresh = normalize_records(month_records(raw_pages, runs))
    return kept.unionByName(fresh)


def month_ranges(movies: DataFrame, raw_pages: DataFrame) -> DataFrame:
    """Each month in the data with its first and last day and its raw file name."""
    months = (
        movies.select("partition_month")
        .union(raw_pages.select(F.col("request_month").alias("partition_month")))
        .where(F.col("partition_month").isNotNull())
        .distinct()
    )
    return months.select(
        "partition_month",
        month_range_start("partition_month").alias("range_start"),
        month_range_end("partition_month").alias("range_end"),
        raw_file_name("partition_month").alias("file_name"),
    )


def month_sequence(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """Every month from ``start``'s month to ``end``'s month, with its date range and raw file name.

    Columns as :func:`month_ranges`; the months are generated by ``sequence``
    over month intervals, so leap years and month lengths come from the
    calendar.
    """
    first = dt.date(start.year, start.month, 1)
    last = dt.date(end.year, end.month, 1)
    months = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("partition_month")
    )
    return months.select(
        "partition_month",
        month_range_start("partition_month").alias("range_start"),
        month_range_end("partition_month").alias("range_end"),
        raw_file_name("partition_month").alias("file_name"),
    )


def raw_month_files(listing: DataFrame) -> DataFrame:
    """Raw monthly files of a folder listing and the month each holds; other files are ignored."""
    return listing.where(is_raw_file_name("file_name")).select(
        "file_name", month_from_file_name("file_name").alias("partition_month")
    )


def files_after_cursor(listing: DataFrame, cursor: str | None) -> DataFrame:
    """Raw monthly files whose name sorts after ``cursor`` (binary order), every one of them."""
    files = listing.where(is_raw_file_name("file_name"))
    if cursor is not None:
        files = files.where(F.col("file_name") > F.lit(cursor))
    return files.select(
        "file_name", month_from_file_name("file_name").alias("partition_month"), "modified_at"
    )


# Reference SQL (DuckDB, over ``raw_pages``, ``movie_history`` and
# ``landing_files`` views).
PAGE_PAYLOAD_FIELDS_SQL = """
SELECT DISTINCT ON (fetch_id) fetch_id, run_id, request_month, page, status, fetched_at,
       CASE WHEN status = 200 THEN coalesce(TRY_CAST(json_extract(body, '$.total_pages') AS INTEGER), 1) END
           AS total_pages,
       CASE WHEN status = 200 THEN TRY_CAST(json_extract(body, '$.total_results') AS INTEGER) END AS total_results,
       CASE WHEN status = 200 THEN CAST(coalesce(json_array_length(body, '$.results'), 0) AS INTEGER) END
           AS n_results,
       CASE WHEN status <> 200 AND json_valid(body) THEN json_extract_string(body, '$.status_message') END
           AS error_message
FROM raw_pages
"""

LATEST_COMPLETE_RUNS_SQL = """
SELECT request_month, run_id, started_at, total_pages
FROM (
    SELECT r.*
    FROM (
        SELECT run_id, max(request_month) AS request_month, bool_and(status = 200) AS all_ok,
               max(CASE WHEN page = 1 AND status = 200
                        THEN coalesce(TRY_CAST(json_extract(body, '$.total_pages') AS INTEGER), 1) END) AS total_pages,
               max(CASE WHEN page = 1 THEN fetched_at END) AS started_at
        FROM raw_pages GROUP BY run_id
    ) r
    WHERE all_ok AND started_at IS NOT NULL AND total_pages IS NOT NULL
      AND total_pages = (SELECT count(DISTINCT p.page) FROM raw_pages p
                         WHERE p.run_id = r.run_id AND p.page BETWEEN 1 AND r.total_pages)
)
QUALIFY row_number() OVER (PARTITION BY request_month ORDER BY started_at DESC, run_id DESC) = 1
"""

FETCH_MONTH_FILES_SQL = f"""
WITH latest AS ({LATEST_COMPLETE_RUNS_SQL}),
picked AS (
    SELECT run_id, page, fetch_id FROM raw_pages
    QUALIFY row_number() OVER (PARTITION BY run_id, page ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
chosen AS (
    SELECT p.fetch_id, l.request_month, l.run_id, p.page
    FROM picked p JOIN latest l USING (run_id)
    WHERE p.page BETWEEN 1 AND l.total_pages
),
bodies AS (
    SELECT c.request_month, c.run_id, c.page, json_extract(b.body, '$.results[*]') AS results
    FROM chosen c JOIN (SELECT DISTINCT ON (fetch_id) fetch_id, body FROM raw_pages) b USING (fetch_id)
)
SELECT request_month, run_id, page, CAST(generate_subscripts(results, 1) AS INTEGER) AS position,
       CAST(unnest(results) AS VARCHAR) AS record
FROM bodies
"""

NORMALIZED_RECORDS_SQL = f"""
SELECT CAST(json_extract(record, '$.id') AS INTEGER) AS id,
       json_extract_string(record, '$.title') AS title,
       json_extract_string(record, '$.original_title') AS original_title,
       json_extract_string(record, '$.original_language') AS original_language,
       json_extract_string(record, '$.overview') AS overview,
       CAST(nullif(json_extract_string(record, '$.release_date'), '') AS DATE) AS release_date,
       coalesce(CAST(json_extract(record, '$.genre_ids') AS INTEGER[]), []) AS genre_ids,
       CAST(json_extract(record, '$.popularity') AS DOUBLE) AS popularity,
       CAST(json_extract(record, '$.vote_average') AS DOUBLE) AS vote_average,
       CAST(json_extract(record, '$.vote_count') AS INTEGER) AS vote_count,
       CAST(json_extract(record, '$.adult') AS BOOLEAN) AS adult,
       json_extract_string(record, '$.backdrop_path') AS backdrop_path,
       json_extract_string(record, '$.poster_path') AS poster_path,
       CAST(json_extract(record, '$.video') AS BOOLEAN) AS video,
       request_month AS partition_month,
       CAST(NULL AS BIGINT) AS revenue
FROM ({FETCH_MONTH_FILES_SQL})
"""

LOAD_MONTH_PARTITIONS_SQL = f"""
SELECT * FROM movie_history
WHERE partition_month NOT IN (SELECT request_month FROM ({LATEST_COMPLETE_RUNS_SQL}))
UNION ALL
{NORMALIZED_RECORDS_SQL}
"""

RUN_STATUS_SQL = f"""
WITH runs AS (
    SELECT r.run_id, r.request_month, r.started_at, r.total_pages,
           CAST((SELECT count(DISTINCT p.page) FROM raw_pages p
                 WHERE p.run_id = r.run_id AND p.page BETWEEN 1 AND r.total_pages) AS BIGINT) AS pages_present,
           r.all_ok
    FROM (
        SELECT run_id, max(request_month) AS request_month, bool_and(status = 200) AS all_ok,
               max(CASE WHEN page = 1 AND status = 200
                        THEN coalesce(TRY_CAST(json_extract(body, '$.total_pages') AS INTEGER), 1) END) AS total_pages,
               max(CASE WHEN page = 1 THEN fetched_at END) AS started_at
        FROM raw_pages GROUP BY run_id
    ) r
)
SELECT run_id, request_month, started_at, total_pages, pages_present,
       coalesce(all_ok AND started_at IS NOT NULL AND total_pages IS NOT NULL AND pages_present = total_pages, false)
           AS complete,
       run_id IN (SELECT run_id FROM ({LATEST_COMPLETE_RUNS_SQL})) AS chosen
FROM runs
"""

MONTH_RANGES_SQL = """
SELECT partition_month,
       strftime(date_trunc('month', partition_month), '%Y-%m-%d') AS range_start,
       strftime(last_day(partition_month), '%Y-%m-%d') AS range_end,
       'movies_' || strftime(date_trunc('month', partition_month), '%Y-%m-%d') || '_'
           || strftime(last_day(partition_month), '%Y-%m-%d') || '.json' AS file_name
FROM (SELECT partition_month FROM movie_history UNION SELECT request_month FROM raw_pages)
WHERE partition_month IS NOT NULL
"""

PARTITION_FROM_FILENAME_SQL = """
SELECT file_name, CAST(try_strptime(split_part(file_name, '_', 2), '%Y-%m-%d') AS DATE) AS partition_month
FROM landing_files
WHERE starts_with(file_name, 'movies_') AND ends_with(file_name, '.json')
"""

NEW_MONTH_FILES_SQL = """
SELECT file_name, CAST(try_strptime(split_part(file_name, '_', 2), '%Y-%m-%d') AS DATE) AS partition_month,
       modified_at
FROM landing_files
WHERE starts_with(file_name, 'movies_') AND ends_with(file_name, '.json')
  AND file_name > 'movies_2025-12-01_2025-12-31.json'
"""
