"""Nearest neighbours against brute force."""

from __future__ import annotations

import numpy as np

from cinelake.llm import vector_search as V

ROWS = "vec_id long, embedding array<float>, list int"


def brute_force(rows, k):
    ids = np.array([i for i, *_ in rows])
    x = np.array([v for _, v, *_ in rows], np.float32).astype(float)
    out = {}
    for i, q in zip(ids, x):
        scores = x @ q
        order = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:k]
        out[int(i)] = [(int(ids[j]), scores[j]) for j in order]
    return out


def vectors(n=3000, size=24, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(20, size))
    x = centres[rng.integers(0, 20, n)] + rng.normal(size=(n, size)) * 0.7
    return [(i, row.tolist(), 0) for i, row in enumerate((x * rng.uniform(0.5, 2, (n, 1))).astype(np.float32))]


def found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


def test_recall(spark, monkeypatch):
    rows = vectors()
    table = spark.createDataFrame(rows, ROWS)
    got, want = found(V.search(table, table.filter("vec_id % 20 = 0"))), brute_force(rows, 20)
    assert set(got) == set(range(0, 3000, 20)) and all(len(hits) == 20 for hits in got.values())
    assert np.mean([len({i for i, _ in hits} & {i for i, _ in want[q]}) / 20 for q, hits in got.items()]) > 0.93
    exact = {i: v for i, v, _ in rows}
    assert all(abs(s - np.dot(np.float64(exact[i]), np.float64(exact[q]))) < 1e-12 for q, hits in got.items() for i, s in hits)


def test_one_list_is_exact_with_ties_and_odd_rows(spark):
    rows = [(i, [float(i % 7), 1.0, -float(i % 3)], 0) for i in range(200)]
    odd = [(900, None, 0), (901, [0.0, 0.0, 0.0], 0), (902, [1.0, None, 1.0], 0), (903, [float("nan"), 1.0, 1.0], 0), (904, [float("inf"), 1.0, 1.0], 0), (905, [1.0], 0), (None, [9.0, 9.0, 9.0], 0), (906, [], 0)]
    table = spark.createDataFrame(rows + odd, ROWS)
    got, want = found(V.search(table, table, k=10, lists=1)), brute_force(rows, 10)
    assert got == want


def test_few_candidates_and_none(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0], 0), (20, [0.5, 0.5], 0)], ROWS)
    assert found(V.search(table, table)) == {0: [(20, 0.5)], 20: [(0, 0.5)]}
    assert V.search(table.limit(0), table.limit(0)).count() == 0


def test_an_id_repeated_nearby_counts_once(spark):
    rows = [(i, [1.0, i / 100], 0) for i in range(40)]
    table = spark.createDataFrame(rows + [rows[39]] * 30, ROWS)
    assert found(V.search(table, table.filter("vec_id = 0"), k=5, lists=1)) == {0: [(i, 1.0) for i in range(1, 6)]}
    got = found(V.search(table, table.filter("vec_id = 1"), k=5, lists=1))
    assert [i for i, _ in got[1]] == [39, 38, 37, 36, 35]


def test_most_rows_alike_still_fill_every_answer(spark):
    rows = vectors(900) + [(i, [1.0] * 24, 0) for i in range(900, 1400)]
    got = found(V.search(spark.createDataFrame(rows, ROWS), spark.createDataFrame(rows[880:920], ROWS)))
    assert len(got) == 40 and all(len(hits) == 20 for hits in got.values())
    hits = [i for i, _ in got[905] if i >= 900]
    assert hits == [i for i in range(900, 1400) if i != 905][: len(hits)]


def test_queries_in_small_distant_clusters_get_all_their_neighbours(spark):
    rng = np.random.default_rng(3)
    near, far = rng.normal(size=(3000, 8)), rng.normal(size=(5, 8)) * 0.01 + 60 * np.eye(8)[0]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate([*near, *far])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = V.search(vectors, vectors.filter("vec_id >= 3000"), k=20, probes=1).groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in got} == {i: 20 for i in range(3000, 3005)}
