"""Genre-year statistics from summaries of single months that can be merged.

Means and correlations merge through row counts, sums, and sums of squares around each month's own means; these are moved
to the common mean, so large revenues cost no precision. Distinct films can't be added up, as a film may be stored in
several months: their ids are kept as sets. A set is split by id into ranges of 32,768. Where a month has few films of a
range, it lists them; where it has many, it keeps a bitmap with one bit per possible id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.operators.analysis import CATALOGUE_AS_OF, LOOKBACK_YEARS, clean_movies
from cinelake.operators.joins import broadcast_if_bounded
from cinelake.schemas import GENRE_YEAR_STATISTICS_COLUMNS

GROUP = ("partition_month", "genre_id", "release_year")
#: Up to so many films of a range are listed: then the list is smaller than the bitmap's 4,096 bytes.
LISTED = 1000


def month_measures(films: DataFrame) -> DataFrame:
    """Per month, genre id and release year: what means and correlations are merged from."""
    x, y = F.col("popularity"), F.col("revenue").cast("double")
    n = F.count("*")
    return clean_movies(films, keep=("partition_month",)).groupBy(*GROUP).agg(
        n.alias("n"), F.sum(x).alias("sum_x"), F.sum(F.col("revenue").cast("decimal(38,0)")).alias("sum_y"),
        (F.var_pop(x) * n).alias("xx"), (F.var_pop(y) * n).alias("yy"), (F.covar_pop(x, y) * n).alias("xy"),
        F.min(x).alias("min_x"), F.max(x).alias("max_x"), F.min("revenue").alias("min_y"), F.max("revenue").alias("max_y"),
    )


def month_film_sets(films: DataFrame) -> DataFrame:
    """Per month, genre id, release year and range of ids: the films, as a list of places in the range or as a bitmap."""
    cleaned = clean_movies(films, keep=("partition_month",)).where(F.col("id").isNotNull())
    placed = cleaned.select(*GROUP, F.bitmap_bucket_number("id").alias("id_range"), F.bitmap_bit_position("id").alias("place"))
    sets = placed.groupBy(*GROUP, "id_range").agg(F.bitmap_construct_agg("place").alias("bitmap"), F.slice(F.collect_set("place"), 1, LISTED + 1).alias("listed"))
    few = F.size("listed") <= LISTED
    return sets.select(*GROUP, "id_range", F.when(few, F.col("listed")).alias("listed"), F.when(~few, F.col("bitmap")).alias("bitmap"))


def named(summaries: DataFrame, genres: DataFrame, as_of: dt.date, lookback_years: int) -> DataFrame:
    """Summaries of the release years that count, by genre name."""
    recent = summaries.where(F.col("release_year") >= as_of.year - lookback_years)
    return recent.join(broadcast_if_bounded(genres.select("genre_id", "genre_name")), "genre_id")


def count_films(sets: DataFrame) -> DataFrame:
    """Distinct films per genre name and release year."""
    key = ["genre_name", "release_year", "id_range"]
    listed = sets.select(*key, F.explode("listed").alias("place")).groupBy(*key).agg(F.bitmap_construct_agg("place").alias("bitmap"))
    both = listed.union(sets.where(F.col("bitmap").isNotNull()).select(*key, "bitmap"))
    return both.groupBy(*key).agg(F.bitmap_count(F.bitmap_or_agg("bitmap")).alias("n")).groupBy(*key[:2]).agg(F.sum("n").alias("nb_films"))


def merged_statistics(
    measures: DataFrame, sets: DataFrame, genres: DataFrame,
    as_of: dt.date = CATALOGUE_AS_OF, lookback_years: int = LOOKBACK_YEARS,
) -> DataFrame:
    """``genre_year_statistics`` of all summarised months together.

    Equals :func:`cinelake.operators.analysis.genre_year_statistics` over the films themselves. A group has one row per
    month and genre id here, so its window is bounded by the calendar.
    """
    group = Window.partitionBy("genre_name", "release_year")
    rows = named(measures, genres, as_of, lookback_years)
    mean = lambda c: F.sum(F.col(c)).over(group).cast("double") / F.sum("n").over(group)
    off = lambda c, m: F.col(c).cast("double") / F.col("n") - F.col(m)
    rows = rows.withColumns({"mean_x": mean("sum_x"), "mean_y": mean("sum_y")})
    rows = rows.withColumns({"dx": off("sum_x", "mean_x"), "dy": off("sum_y", "mean_y")})
    around: dict[str, Column] = {c: F.sum(F.col(c) + F.col("n") * F.col(f"d{c[0]}") * F.col(f"d{c[1]}")) for c in ("xx", "yy", "xy")}
    varied = (F.min("min_x") < F.max("max_x")) & (F.min("min_y") < F.max("max_y"))
    correlation = F.try_divide(around["xy"], F.sqrt(around["xx"]) * F.sqrt(around["yy"]))
    merged = rows.groupBy("genre_name", "release_year").agg(
        F.first("mean_x").alias("avg_popularity"), F.first("mean_y").alias("avg_revenue"),
        F.when(varied & ~F.isnan(correlation), correlation).alias("popularity_revenue_correlation"),
    )
    films = count_films(named(sets, genres, as_of, lookback_years)).select(F.col("genre_name").alias("g"), F.col("release_year").alias("y"), "nb_films")
    same = F.col("genre_name").eqNullSafe(F.col("g")) & (F.col("release_year") == F.col("y"))
    return merged.join(films, same, "left").fillna(0, ["nb_films"]).select(*GENRE_YEAR_STATISTICS_COLUMNS)
