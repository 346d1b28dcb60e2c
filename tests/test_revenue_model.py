"""Revenue estimates, effects and carried-over revenues against plain Python. Made-up films are marked as such."""

from __future__ import annotations

import math
import os
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cinelake.operators import revenue_model as M
from cinelake.sources.tables import Tables


def test_estimates_are_close_and_ignore_the_films_own_revenue(spark, data_root):
    movies = Tables(spark, os.path.join(data_root, "sf0.01")).movie_history
    got = {r.id: r for r in M.estimate_revenues(movies).collect()}
    assert len(got) == movies.where("id IS NOT NULL").select("id").distinct().count()
    assert all(0 < r.estimated_revenue < math.inf for r in got.values())
    known = {i: math.log(r.revenue) for i, r in got.items() if r.revenue}
    middle = statistics.median(known.values())
    error = sum(abs(math.log(got[i].estimated_revenue) - y) for i, y in known.items())
    assert error <= 0.8 * sum(abs(middle - y) for y in known.values())

    for i, revenue in zip(sorted(known)[::200], (None, 10**15)):
        changed = movies.withColumn("revenue", F.when(F.col("id") == i, F.lit(revenue)).otherwise(F.col("revenue"))).repartition(5)
        (estimate,) = M.estimate_revenues(changed).where(F.col("id") == i).collect()
        assert estimate.estimated_revenue == pytest.approx(got[i].estimated_revenue, rel=1e-9) and estimate.revenue == revenue


def effect_by_hand(films):
    """(x, y, year) of one genre's films, both measures as logarithms."""
    years = defaultdict(list)
    for x, y, year in films:
        years[year].append((x, y))
    rows = [(x - statistics.fmean(a for a, _ in own), y - statistics.fmean(b for _, b in own)) for own in years.values() for x, y in own]
    varies = all(any(len({f[k] for f in own}) > 1 for own in years.values()) for k in (0, 1))
    if not varies:
        return len(films), len(years), None, None
    xx = sum(x * x for x, _ in rows)
    effect, left = sum(x * y for x, y in rows) / xx, len(films) - len(years) - 1
    return len(films), len(years), effect, math.sqrt(sum((y - effect * x) ** 2 for x, y in rows) / left / xx) if left >= 1 else None


def test_effects(spark):
    rng = random.Random(2)  # made-up films
    measures = [(rng.choice([0.0, 1.5, 3.0, 8.0]), rng.randint(1, 10**9)) for _ in range(200)]
    rows = [(i, f"t{i}", 2020 + i % 4, g, *m) for i, m in enumerate(measures) for g in rng.sample(["A", "B", "C"], 2)]
    rows += [(900, "x", 2020, "few", 1.0, 5), (901, "x", 2020, "few", 2.0, 9), (902, "x", 2020, "same", 0.1, 7), (903, "x", 2020, "same", 0.1, 8), (904, "x", 2020, None, 1.0, 7)]
    analysis = spark.createDataFrame(rows + rows[:50], "id int, title string, release_year int, genre_name string, popularity double, revenue long")
    films = defaultdict(list)
    for _, _, year, genre, popularity, revenue in rows:
        if popularity and genre:
            films[genre].append((math.log(popularity), math.log(revenue), year))
    got = {r.genre_name: r for r in M.popularity_effects(analysis).collect()}
    assert got.keys() == films.keys()
    for genre, own in films.items():
        n, years, effect, error = effect_by_hand(own)
        r, close = got[genre], lambda v: v if v is None else pytest.approx(v, rel=1e-9)
        assert (r.n_films, r.n_years, r.effect, r.std_error) == (n, years, close(effect), close(error)), genre
        assert r.low == (None if error is None else pytest.approx(effect - 1.96 * error))
