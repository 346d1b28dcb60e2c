"""Fetch runs out of a stream of their pages.

A keyed state holds, for each run, the pages that have come. With the last missing page it hands on all of them and
forgets them. So no batch reads pages of earlier ones, and a stop in the middle of a run costs nothing.

Defined cases: repeated page rows count once; of a page fetched more than once while its run is incomplete the latest
fetch counts; a run with a failed or unreadable page never counts; a run is final once it is complete.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from cinelake.functions.json import is_json_object, whole_number

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


# Pages that are stored, read and handed on together: each access to the state has a fixed cost.
GROUP = 100


class CompleteRuns(StatefulProcessor):
    """Collects the pages of each run until pages 1 to ``total_pages`` are there, all readable. Times are microseconds."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        # the latest fetch of each page (page, fetched_at, fetch_id, total_pages), and the number of groups of pages stored
        self.known = handle.getValueState("known", "fetches array<array<bigint>>, stored int")
        self.groups = handle.getMapState("groups", "number int", "fetches array<array<bigint>>, bodies array<string>")
        self.over = handle.getValueState("over", "over boolean")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        if self.over.exists():
            return
        fetches, stored = self.known.get() or ([], 0)
        latest = {f[0]: tuple(f) for f in fetches}
        for batch in rows:
            if not batch["ok"].all():
                self.finish()
                return
            new = []
            for r in batch.itertuples(index=False):
                fetch = (int(r.page), int(r.fetched_at), int(r.fetch_id), int(r.total_pages))
                if fetch[0] not in latest or latest[fetch[0]][:3] < fetch[:3]:
                    latest[fetch[0]] = fetch
                    new.append((fetch, r.body))
            for i in range(0, len(new), GROUP):
                group = new[i : i + GROUP]
                self.groups.updateValue((stored,), ([list(f) for f, _ in group], [body for _, body in group]))
                stored += 1
        if 1 in latest and all(n in latest for n in range(2, latest[1][3] + 1)):
            yield from self.pages(key, latest, stored)
            self.finish()
        else:
            self.known.update(([list(f) for f in latest.values()], stored))

    def pages(self, key, latest: dict[int, tuple], stored: int) -> Iterator[pd.DataFrame]:
        """The run's pages; one without a body if it has none."""
        _, started_at, _, total = latest[1]
        run = {"request_month": key[0], "run_id": key[1], "started_at": started_at}
        if total < 1:
            yield pd.DataFrame([run | {"page": 1, "body": None}])
            return
        for number in range(stored):
            fetches, bodies = self.groups.getValue((number,))
            found = [run | {"page": f[0], "body": body} for f, body in zip(fetches, bodies) if 1 <= f[0] <= total and latest[f[0]] == tuple(f)]
            if found:
                yield pd.DataFrame(found)

    def finish(self) -> None:
        self.known.clear()
        self.groups.clear()
        self.over.update((True,))

    def close(self) -> None:
        pass


def complete_runs(pages: DataFrame) -> DataFrame:
    """Pages of every run of the stream ``pages`` (the columns of the page log) as soon as the run is complete."""
    pages.sparkSession.conf.set(STATE_STORE, ROCKSDB)  # the only store for this kind of state
    total = F.coalesce(whole_number(F.from_json("body", "total_pages double")["total_pages"], "int"), F.lit(1))
    rows = pages.select(
        F.col("request_month").cast("string").alias("request_month"), "run_id", "page", F.unix_micros("fetched_at").alias("fetched_at"), "fetch_id",
        total.alias("total_pages"), ((F.col("status") == 200) & is_json_object("body")).alias("ok"), "body",
    )
    found = rows.groupBy("request_month", "run_id").transformWithStateInPandas(
        CompleteRuns(), "request_month string, run_id long, started_at long, page int, body string", "Append", "None"
    )
    found = found.repartition("run_id", "page")  # a run comes out of one task, but its pages are read by many
    return found.withColumns({"request_month": F.to_date("request_month"), "started_at": F.timestamp_micros("started_at")})
