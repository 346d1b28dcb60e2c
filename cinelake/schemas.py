"""Declared schemas of every table and payload the engine reads or writes.

All fields are nullable: the inputs are logs of remote responses and nothing in
them is guaranteed. JSON payloads are always parsed with these schemas, never
with inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

# One film record as the discover endpoint returns it (extra fields are ignored). Whole numbers may be written
# with a decimal point, so they are parsed as doubles and take their column's type afterwards.
RAW_RECORD = T.StructType(
    [
        T.StructField("id", T.DoubleType()),
        T.StructField("title", T.StringType()),
        T.StructField("original_title", T.StringType()),
        T.StructField("original_language", T.StringType()),
        T.StructField("overview", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("genre_ids", T.ArrayType(T.DoubleType())),
        T.StructField("popularity", T.DoubleType()),
        T.StructField("vote_average", T.DoubleType()),
        T.StructField("vote_count", T.DoubleType()),
        T.StructField("adult", T.BooleanType()),
        T.StructField("backdrop_path", T.StringType()),
        T.StructField("poster_path", T.StringType()),
        T.StructField("video", T.BooleanType()),
    ]
)

# The stored, month-partitioned film table.
MOVIE = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("original_title", T.StringType()),
        T.StructField("original_language", T.StringType()),
        T.StructField("overview", T.StringType()),
        T.StructField("release_date", T.DateType()),
        T.StructField("genre_ids", T.ArrayType(T.IntegerType())),
        T.StructField("popularity", T.DoubleType()),
        T.StructField("vote_average", T.DoubleType()),
        T.StructField("vote_count", T.IntegerType()),
        T.StructField("adult", T.BooleanType()),
        T.StructField("backdrop_path", T.StringType()),
        T.StructField("poster_path", T.StringType()),
        T.StructField("video", T.BooleanType()),
        T.StructField("partition_month", T.DateType()),
        T.StructField("revenue", T.LongType()),
    ]
)
MOVIE_COLUMNS = [f.name for f in MOVIE.fields]

# Body of a discover page: records are kept as JSON text so that landing them
# keeps every field.
DISCOVER_PAGE = T.StructType(
    [
        T.StructField("page", T.DoubleType()),
        T.StructField("results", T.ArrayType(T.StringType())),
        T.StructField("total_pages", T.DoubleType()),
        T.StructField("total_results", T.DoubleType()),
    ]
)

# Body of a genre-list response. Ids may have a decimal point, like the numbers of records.
GENRE_LIST = T.StructType(
    [
        T.StructField(
            "genres",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.DoubleType()),
                        T.StructField("name", T.StringType()),
                    ]
                )
            ),
        )
    ]
)

# Body of a movie-detail response; only revenue is used.
MOVIE_DETAIL = T.StructType([T.StructField("revenue", T.DoubleType())])

# Body of an API error response.
API_ERROR = T.StructType([T.StructField("status_message", T.StringType())])

GENRES = T.StructType(
    [T.StructField("genre_id", T.IntegerType()), T.StructField("genre_name", T.StringType())]
)

MOVIES_CLEANED_COLUMNS = [
    "id", "title", "release_year", "popularity", "revenue", "vote_average", "vote_count", "genre_id",
]
MOVIES_ANALYSIS_COLUMNS = [
    "id", "title", "release_year", "genre_name", "popularity", "revenue", "vote_average", "vote_count",
]
TITLE_ANALYSIS_COLUMNS = [
    "id", "title", "release_year", "genres", "popularity", "revenue", "vote_average", "vote_count",
    "revenue_per_popularity_point",
]
GENRE_YEAR_STATISTICS_COLUMNS = [
    "genre_name", "release_year", "avg_popularity", "avg_revenue", "nb_films",
    "popularity_revenue_correlation",
]
