"""Fetching from the remote catalogue API as Spark jobs, producing response logs.

The remote calls run on executors inside ``mapInPandas``: each task works
through its share of keys with a small thread pool, so the total number of
concurrent requests is ``partitions * threads_per_task``. Every response is
logged as a row, in the same shape as the logs the rest of the engine reads:

* discover pages -> ``raw_pages`` rows (one per page fetch);
* movie-detail lookups -> ``revenue_responses`` rows (one per attempt);
* the genre list -> a ``genre_payloads`` row.

A fetch is materialised once (``checkpoint``) before anything reads it, because
Spark may recompute a task and would otherwise call the API again. Decisions
(which run is complete, what a lookup found) are made later from the logs.

The transport is any picklable callable ``transport(path, params, timeout) ->
(status, headers, body)``; it keeps the API token to itself, out of plans and
columns, and gives up after ``timeout`` seconds by raising an ``OSError`` such as
``TimeoutError``. Network errors are logged like failed calls; other exceptions
are bugs and fail the job. Further columns of requested pages and keys go to the
transport as parameters.
"""

from __future__ import annotations

import concurrent.futures
import datetime as dt
import hashlib
import http.client
import re
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.dates import month_range_end, month_range_start
from cinelake.functions.json import whole_number
from cinelake.schemas import DISCOVER_PAGE
from cinelake.session import materialize

Transport = Callable[[str, dict, float], tuple[int, dict, str]]

DISCOVER_PATH = "/discover/movie"
DETAIL_PATH = "/movie/{id}"
GENRE_PATH = "/genre/movie/list"

# Lookup settings: worker threads, attempts per key, default wait on 429.
MAX_WORKERS = 8
MAX_ATTEMPTS = 3
DEFAULT_RETRY_SECONDS = 1
# Seconds after which a call is given up.
TIMEOUT_SECONDS = 10.0
# Status logged when the transport itself fails (no HTTP response).
TRANSPORT_ERROR = 599
NO_RESPONSE = '{"status_message": "transport error: '

PAGE_LOG_SCHEMA = (
    "fetch_id long, run_id long, request_month date, page int, status int, fetched_at timestamp, body string"
)
LOOKUP_LOG_SCHEMA = (
    "response_id long, movie_id int, request_month date, attempt int, status int, retry_after string, "
    "requested_at timestamp, body string"
)
GENRE_LOG_SCHEMA = "payload_id long, fetched_at timestamp, status int, body string"


def _id64(*parts) -> int:
    """A stable 63-bit id from the given parts."""
    digest = hashlib.blake2b("|".join(map(str, parts)).encode(), digest_size=8).digest()
    return int.from_bytes(digest, "big") & 0x7FFFFFFFFFFFFFFF


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _call(transport: Transport, path: str, params: dict) -> tuple[int, dict, str]:
    try:
        return transport(path, params, TIMEOUT_SECONDS)
    except (OSError, http.client.HTTPException) as exc:
        return TRANSPORT_ERROR, {}, f'{NO_RESPONSE}{type(exc).__name__}"}}'


def _further(row, known: tuple[str, ...]) -> dict:
    """Columns of a request besides the ``known`` ones, as parameters."""
    return {name: value for name, value in row._asdict().items() if name not in known}


def retry_wait_seconds(retry_after: str | None) -> int:
    """Seconds to wait after a 429: the Retry-After value when it is all digits, else 1."""
    return int(retry_after) if re.fullmatch("[0-9]+", retry_after or "") else DEFAULT_RETRY_SECONDS


def _pool_map(fn, items, threads: int):
    with concurrent.futures.ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
        yield from pool.map(fn, items)


def _spread(df: DataFrame, concurrency: int, threads: int) -> DataFrame:
    tasks = max(1, -(-concurrency // max(1, threads)))
    return df.repartition(tasks)


def fetch_discover_pages(
    months: DataFrame,
    transport: Transport,
    concurrency: int = MAX_WORKERS,
    threads_per_task: int = 4,
    parameters: Callable[[DataFrame], DataFrame] = lambda requests: requests,
) -> DataFrame:
    """Fetch every page of the discover listing for each month in ``months.request_month``.

    Page 1 of every month is fetched first; its ``total_pages`` (absent means
    1) then fans out pages ``2..T`` across the cluster. Each month's fetch is
    one run with its own ``run_id``. Failed pages are logged with their status;
    a run with any failed page is never loaded. ``parameters`` may add columns to
    the requests (``request_month, page``). Returns the page-log rows, checkpointed.
    """
    requests = months.select(
        "request_month",
        month_range_start("request_month").alias("gte"),
        month_range_end("request_month").alias("lte"),
        F.lit(1).alias("page"),
    )
    started = _now().isoformat()

    def run_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            def one(row):
                params = {"release_date.gte": row.gte, "release_date.lte": row.lte, "page": int(row.page)}
                params |= _further(row, ("request_month", "gte", "lte", "page"))
                at = _now()
                status, _, body = _call(transport, DISCOVER_PATH, params)
                run = _id64("run", row.request_month, started)
                return (_id64("fetch", run, row.page, at.isoformat()), run, row.request_month, int(row.page), status, at, body)

            rows = list(_pool_map(one, list(pdf.itertuples(index=False)), threads_per_task))
            yield pd.DataFrame(rows, columns=["fetch_id", "run_id", "request_month", "page", "status", "fetched_at", "body"])

    first = materialize(_spread(parameters(requests), concurrency, threads_per_task).mapInPandas(run_pages, PAGE_LOG_SCHEMA))
    total = F.coalesce(whole_number(F.from_json("body", DISCOVER_PAGE)["total_pages"], "int"), F.lit(1))
    more = (
        first.where((F.col("status") == 200) & (total > 1))
        .select("request_month", F.explode(F.sequence(F.lit(2), total)).alias("page"))
        .select(
            "request_month",
            month_range_start("request_month").alias("gte"),
            month_range_end("request_month").alias("lte"),
            "page",
        )
    )
    rest = materialize(_spread(parameters(more), concurrency, threads_per_task).mapInPandas(run_pages, PAGE_LOG_SCHEMA))
    return first.unionByName(rest)


def fetch_revenue_lookups(
    keys: DataFrame,
    transport: Transport,
    concurrency: int = MAX_WORKERS,
    threads_per_task: int = 4,
    max_attempts: int = MAX_ATTEMPTS,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Look up each key's movie detail, logging every attempt.

    ``keys`` has ``id`` and ``partition_month``. A 200 ends the key; a 429
    waits (Retry-After when all digits, else 1 s, never after the last attempt)
    and tries again; any other status of 400 or more, or a transport failure,
    ends it; other statuses use up the attempts. Returns the lookup-log rows,
    checkpointed.
    """
    work = keys.select(F.col("id").alias("movie_id"), F.col("partition_month").alias("request_month"), *[c for c in keys.columns if c not in ("id", "partition_month")])

    def lookups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            def one(row):
                out, params = [], _further(row, ("movie_id", "request_month"))
                for attempt in range(1, max_attempts + 1):
                    at = _now()
                    status, headers, body = _call(transport, DETAIL_PATH.format(id=int(row.movie_id)), params | {"attempt": attempt} if params else {})
                    retry_after = headers.get("Retry-After") if status == 429 else None
                    rid = _id64("lookup", row.movie_id, row.request_month, attempt, at.isoformat())
                    out.append((rid, int(row.movie_id), row.request_month, attempt, status, retry_after, at, body))
                    if status == 200 or (status >= 400 and status != 429):
                        break
                    if status == 429 and attempt < max_attempts:
                        sleep(retry_wait_seconds(retry_after))
                return out

            rows = [r for key_rows in _pool_map(one, list(pdf.itertuples(index=False)), threads_per_task) for r in key_rows]
            yield pd.DataFrame(
                rows,
                columns=["response_id", "movie_id", "request_month", "attempt", "status", "retry_after", "requested_at", "body"],
            )

    return materialize(_spread(work, concurrency, threads_per_task).mapInPandas(lookups, LOOKUP_LOG_SCHEMA))


def fetch_genre_payload(spark: SparkSession, transport: Transport) -> DataFrame:
    """Fetch the genre list once, on an executor, as one genre-payload log row."""

    def one(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            at = _now()
            status, _, body = _call(transport, GENRE_PATH, {})
            yield pd.DataFrame([(_id64("genres", at.isoformat()), at, status, body)],
                               columns=["payload_id", "fetched_at", "status", "body"])

    return materialize(spark.range(1, numPartitions=1).mapInPandas(one, GENRE_LOG_SCHEMA))
