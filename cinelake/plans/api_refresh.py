"""Refreshing months straight from the remote catalogue API.

The pages of all months are fetched and logged, complete months are landed and loaded, their films' revenues are
looked up in batches and merged, and the derived tables are rebuilt. Each batch of lookups is stored in the warehouse
before the next begins, so a late failure repeats no earlier calls. A month with a failed page stays as it is. Without a
genre list nothing is fetched or changed, as no result could name its genres.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.json import is_json_object
from cinelake.operators import analysis as A
from cinelake.operators import ingest as I
from cinelake.operators.enrich import MAX_ATTEMPTS, RATE_LIMITED, missing_revenue_keys
from cinelake.plans.refresh import choose_runs, land, rebuild_results, replace_enriched_months
from cinelake.session import materialize
from cinelake.sources import remote as R
from cinelake.sources.warehouse import Warehouse

PAGE_LOG, LOOKUP_LOG = "page_log", "lookup_log"
#: Lookups made before their responses are stored, on average.
BATCH = 50_000


def refresh_from_api(
    wh: Warehouse,
    transport: R.Transport,
    months: DataFrame,
    as_of: dt.date = A.CATALOGUE_AS_OF,
    concurrency: int = R.MAX_WORKERS,
    batch: int = BATCH,
    sleep: Callable[[float], None] = time.sleep,
    page_parameters: Callable[[DataFrame], DataFrame] = lambda requests: requests,
    lookup_parameters: Callable[[DataFrame], DataFrame] = lambda keys: keys,
) -> DataFrame:
    """Refresh ``months`` (``request_month``) and return the log of this refresh's calls, as :func:`calls` gives it.

    ``page_parameters`` and ``lookup_parameters`` may add columns to the pages requested (``request_month, page``) and
    the keys looked up (``id, partition_month``), which the transport gets as parameters.
    """
    genres = R.fetch_genre_payload(wh.spark, transport)
    status, readable = genres.select("status", is_json_object("body")).first()
    if status != 200 or not readable:
        raise ConnectionError(f"the API gave no genre list (status {status})")
    pages = wh.append_log(PAGE_LOG, R.fetch_discover_pages(months, transport, concurrency, parameters=page_parameters))
    filled, empty = land(wh, choose_runs(pages))
    fresh = I.normalize_records(wh.raw_records(filled + empty))
    keys = materialize(lookup_parameters(missing_revenue_keys(fresh)))
    batches = -(-keys.count() // batch)
    lookups = wh.spark.createDataFrame([], R.LOOKUP_LOG_SCHEMA)
    for i in range(batches):
        part = keys.where(F.pmod(F.xxhash64("id", "partition_month"), F.lit(batches)) == i)
        lookups = lookups.unionByName(wh.append_log(LOOKUP_LOG, R.fetch_revenue_lookups(part, transport, concurrency, sleep=sleep)))
    if filled or empty:
        replace_enriched_months(wh, fresh, filled, empty, lookups)
        rebuild_results(wh, genres, as_of)
    return calls(pages, lookups)


def calls(pages: DataFrame, lookups: DataFrame) -> DataFrame:
    """One row per logged call: month, kind, target, attempt, status (NULL without a response) and the wait after it."""
    answered = F.when(~((F.col("status") == R.TRANSPORT_ERROR) & F.col("body").startswith(R.NO_RESPONSE)), F.col("status"))
    asked_to_wait = F.when(F.col("retry_after").rlike(r"\A[0-9]+\z"), F.col("retry_after").try_cast("long"))
    waits = (F.col("status") == RATE_LIMITED) & (F.col("attempt") < MAX_ATTEMPTS)
    return pages.select(
        "request_month", F.lit("page").alias("kind"), F.col("page").cast("long").alias("target"), F.lit(1).alias("attempt"),
        answered.alias("status"), F.lit(0).cast("long").alias("wait_seconds"),
    ).unionByName(lookups.select(
        "request_month", F.lit("lookup").alias("kind"), F.col("movie_id").cast("long").alias("target"), "attempt",
        answered.alias("status"),
        F.when(waits, F.coalesce(asked_to_wait, F.lit(R.DEFAULT_RETRY_SECONDS))).otherwise(0).cast("long").alias("wait_seconds"),
    ))
