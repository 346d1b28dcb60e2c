"""Revenue against popularity: estimates for films without a reported revenue, and the effect within each genre."""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Groups of films whose estimates come from the films of all other groups.
FOLDS = 10
#: Weight of the assumption that a feature has no effect, in films.
PRIOR = 1.0
#: Natural logarithms that estimates stay between.
LEAST, MOST = 0.0, 40.0


def features() -> list[Column]:
    """What a film's revenue is estimated from; what is missing counts as zero, with a flag of its own."""
    known = lambda c: F.when(~F.isnan(c) & (F.abs(c) < float("inf")), F.greatest(F.col(c), F.lit(0)))
    popularity, votes, rating = known("popularity"), known("vote_count"), known("vote_average")
    year = F.year("release_date") - 2020
    flag = lambda c: c.isNull().cast("double")
    columns = [F.ln(popularity + 0.1), flag(popularity), F.ln(votes + 1), rating, flag(rating), year / 10, flag(year)]
    return [F.lit(1.0), *[F.coalesce(c.cast("double"), F.lit(0.0)) for c in columns]]


def estimate_revenues(movies: DataFrame) -> DataFrame:
    """Each film's greatest positive ``revenue``, or NULL, and its ``estimated_revenue``.

    The logarithm of revenue is estimated linearly, by least squares over the films of the other folds, so a film's own
    revenue has no part in its estimate. One pass collects sums of products per fold, which are few whatever the number
    of films. The estimate is NULL only if no film of another fold has a revenue.
    """
    films = movies.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.max(F.when(F.col("revenue") > 0, F.col("revenue"))).alias("revenue"),
        *[F.max(F.when(~F.isnan(c), F.col(c)) if c == "popularity" else c).alias(c) for c in ("popularity", "vote_count", "vote_average", "release_date")],
    )
    names = [f"x{i}" for i in range(len(features()))]
    films = films.select("id", "revenue", F.pmod(F.xxhash64("id"), F.lit(FOLDS)).cast("int").alias("fold"), *[c.alias(n) for n, c in zip(names, features())])
    known = films.where("revenue IS NOT NULL").withColumn("y", F.ln("revenue"))
    pairs = [(a, b) for i, a in enumerate(names) for b in [*names[i:], "y"]]
    sums = {r["fold"]: r for r in known.groupBy("fold").agg(*[F.sum(F.col(a) * F.col(b)).alias(f"{a}_{b}") for a, b in pairs]).collect()}

    def fitted(fold: int) -> list[float | None]:
        others = [r for k, r in sorted(sums.items()) if k != fold]
        if not others:
            return [None] * len(names)
        of = {pair: sum(r[f"{pair[0]}_{pair[1]}"] for r in others) for pair in pairs}
        products = np.array([[of[min(a, b), max(a, b)] for b in names] for a in names])
        prior = PRIOR * np.diag([0.0, *[1.0] * (len(names) - 1)])
        return np.linalg.solve(products + prior, [of[a, "y"] for a in names]).tolist()

    weights = list(zip(*map(fitted, range(FOLDS))))
    own = lambda values: F.element_at(F.array(*[F.lit(v).cast("double") for v in values]), F.col("fold") + 1)
    log = reduce(add, [F.col(n) * own(values) for n, values in zip(names, weights)])
    bounded = F.when(log.isNotNull(), F.greatest(F.least(log, F.lit(MOST)), F.lit(LEAST)))
    return films.select("id", "revenue", F.exp(bounded).alias("estimated_revenue"))


def popularity_effects(analysis: DataFrame) -> DataFrame:
    """Per genre: by how many percent revenue rises with 1% more popularity, among films of the same year.

    The slope of ln(revenue) over ln(popularity), each taken from its mean over the genre's films of that year, with its
    standard error and a 95% interval. Films are those of the title analysis with a popularity above 0. The slope is NULL
    unless both measures vary within some year, and the error also if too few films are left to judge by.
    """
    films = analysis.groupBy("id", "title", "release_year").agg(
        F.collect_set("genre_name").alias("genres"), F.ln(F.max("popularity")).alias("x"), F.ln(F.max("revenue")).alias("y"), F.max("popularity").alias("popularity")
    )
    carried = films.where("popularity > 0").select(F.explode("genres").alias("genre_name"), "release_year", "x", "y")
    n = F.count("*")
    years = carried.groupBy("genre_name", "release_year").agg(
        n.alias("n"), (F.var_pop("x") * n).alias("xx"), (F.var_pop("y") * n).alias("yy"), (F.covar_pop("x", "y") * n).alias("xy"),
        (F.min("x") < F.max("x")).alias("x_varies"), (F.min("y") < F.max("y")).alias("y_varies"),
    )
    sums = years.groupBy("genre_name").agg(
        F.sum("n").alias("n_films"), F.count("*").cast("int").alias("n_years"),
        *[F.sum(F.when(F.col("x_varies"), F.col(c)).otherwise(0.0) if c != "yy" else F.when(F.col("y_varies"), F.col(c)).otherwise(0.0)).alias(c) for c in ("xx", "xy", "yy")],
        (F.bool_or("x_varies") & F.bool_or("y_varies")).alias("varies"),
    )
    sums = sums.withColumn("effect", F.when(F.col("varies"), F.col("xy") / F.col("xx")))
    left = F.col("n_films") - F.col("n_years") - 1
    off = F.greatest(F.col("yy") - F.col("effect") * F.col("xy"), F.lit(0.0))
    sums = sums.withColumn("std_error", F.when(F.col("varies") & (left >= 1), F.sqrt(off / left / F.col("xx"))))
    return sums.select(
        "genre_name", "n_films", "n_years", "effect", "std_error",
        (F.col("effect") - 1.96 * F.col("std_error")).alias("low"), (F.col("effect") + 1.96 * F.col("std_error")).alias("high"),
    )
