"""Keeping a run's pages in the stream's state: few accesses, and one body per page. All pages are made up for the test."""

from __future__ import annotations

import pandas as pd

from cinelake.streaming.complete_runs import CompleteRuns


class State:
    """A value, or values by key, that counts how often it is used."""

    def __init__(self):
        self.values, self.uses = {}, 0

    def _use(self):
        self.uses += 1
        return self.values

    def exists(self):
        return bool(self._use())

    def containsKey(self, key):
        return key in self._use()

    def get(self):
        return self._use().get(None)

    def getValue(self, key):
        return self._use().get(key)

    def update(self, value):
        self._use()[None] = value

    def updateValue(self, key, value):
        self._use()[key] = value

    def clear(self):
        self._use().clear()


class Handle:
    def __init__(self):
        self.states = []

    def getValueState(self, name, *schemas):
        self.states.append(State())
        return self.states[-1]

    getMapState = getValueState


def pages(numbers, fetch_id, total, ok=True):
    return pd.DataFrame([{"page": n, "fetched_at": 1000 + fetch_id, "fetch_id": fetch_id, "total_pages": total, "ok": ok, "body": f"{n}/{fetch_id}"} for n in numbers])


def started():
    runs, handle = CompleteRuns(), Handle()
    runs.init(handle)
    return runs, handle


def arrive(runs, *batches):
    found = list(runs.handleInputRows(("2026-11-01", 7), iter(batches), None))
    return [tuple(r) for r in pd.concat(found)[["started_at", "page", "body"]].itertuples(index=False)] if found else []


def test_long_run_takes_few_accesses_and_its_latest_fetches_count():
    runs, handle = started()
    assert arrive(runs, pages(range(1, 1501), 1, 2500)) == []
    assert arrive(runs, pages([3, 2600], 2, 2500), pages([4], 0, 2500)) == []  # page 3 again, page 4 from an earlier fetch
    got = arrive(runs, pages(range(1501, 2501), 3, 2500))
    assert sorted(got) == [(1001, n, f"{n}/{2 if n == 3 else 1 if n <= 1500 else 3}") for n in range(1, 2501)]
    assert sum(s.uses for s in handle.states) < 100
    assert arrive(runs, pages(range(1, 2501), 4, 2500)) == []  # a run is final once it is complete


def test_run_without_pages_and_run_with_a_failed_page():
    assert arrive(started()[0], pages([1], 1, 0)) == [(1001, 1, None)]
    runs, _ = started()
    assert arrive(runs, pages([1], 1, 2), pages([2], 2, 2, ok=False)) == []
    assert arrive(runs, pages([2], 3, 2)) == []
