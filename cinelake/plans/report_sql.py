"""Reference SQL (DuckDB) for the jobs in :mod:`cinelake.plans.jobs`.

Dashboard constants read views of the analysis tables (``movies_analysis``,
``title_analysis``), refresh constants views named after the input tables. The
test suite runs them to check the Spark plans.
"""

from __future__ import annotations

from cinelake.operators import enrich as E
from cinelake.operators import ingest as I

# The report selection as SQL predicates: years 2019 to 2024 and three genres.
_YEARS = "release_year BETWEEN 2019 AND 2024"
_GENRE_LIST = "['Drama', 'Thriller', 'TV Movie']"

_BASE = f"""
titles AS (
    SELECT * FROM title_analysis WHERE revenue IS NOT NULL AND revenue > 0 AND popularity IS NOT NULL
),
genre_rows AS (
    SELECT * FROM movies_analysis WHERE revenue IS NOT NULL AND revenue > 0 AND popularity IS NOT NULL
),
filtered_titles AS (
    SELECT * FROM titles
    WHERE {_YEARS} AND list_has_any(string_split(coalesce(genres, ''), ', '), {_GENRE_LIST})
),
filtered_genre_rows AS (
    SELECT * FROM genre_rows WHERE {_YEARS} AND list_contains({_GENRE_LIST}, genre_name)
),
shared_titles AS (
    SELECT title FROM titles WHERE title IS NOT NULL GROUP BY title HAVING count(DISTINCT id) >= 3
),
genre_summary AS (
    SELECT genre_name, avg(revenue) AS revenu_moyen, avg(popularity) AS popularite_moyenne,
           count(DISTINCT id) AS nombre_films
    FROM filtered_genre_rows WHERE genre_name IS NOT NULL GROUP BY genre_name
)
"""


def _with(body: str) -> str:
    return f"WITH {_BASE}\n{body}"


def _guarded_corr(x: str, y: str) -> str:
    return f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"


def strength_sql(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 'not computable' WHEN {c} > 0.7 THEN 'strong' "
        f"WHEN {c} > 0.4 THEN 'moderate' WHEN {c} > 0.1 THEN 'weak' ELSE 'negligible' END"
    )


def _top(measure: str) -> str:
    return _with(
        f"""
SELECT CAST(row_number() OVER w AS INTEGER) AS rank, title, release_year, genres, popularity, revenue, vote_average
FROM filtered_titles
WINDOW w AS (ORDER BY {measure} DESC, id ASC NULLS LAST, release_year ASC NULLS LAST, title ASC NULLS LAST)
QUALIFY row_number() OVER w <= 10
"""
    )


DASHBOARD_LOAD_SQL = _with("SELECT * FROM titles")
DASHBOARD_GENRE_ROWS_SQL = _with("SELECT * FROM genre_rows")
YEAR_RANGE_FILTER_SQL = _with(f"SELECT * FROM titles WHERE {_YEARS}")
ANY_GENRE_FILTER_SQL = _with(
    f"SELECT * FROM titles WHERE list_has_any(string_split(coalesce(genres, ''), ', '), {_GENRE_LIST})"
)
GENRE_IN_FILTER_SQL = _with(f"SELECT * FROM genre_rows WHERE list_contains({_GENRE_LIST}, genre_name)")
TITLE_IN_FILTER_SQL = _with("SELECT * FROM titles WHERE title IN (SELECT title FROM shared_titles)")
TITLE_IN_FILTER_GENRE_ROWS_SQL = _with(
    "SELECT * FROM genre_rows WHERE title IN (SELECT title FROM shared_titles)"
)
FILTERED_TITLES_SQL = _with("SELECT * FROM filtered_titles")
FILTERED_GENRE_ROWS_SQL = _with("SELECT * FROM filtered_genre_rows")
SCATTER_POINTS_SQL = _with(
    "SELECT popularity, revenue, release_year, title, genres, vote_average, vote_count FROM filtered_titles"
)
YEAR_BOUNDS_SQL = _with(
    """
SELECT min(release_year) AS min_year, max(release_year) AS max_year,
       CAST(greatest(min(release_year), max(release_year) - 7) AS INTEGER) AS default_start,
       max(release_year) AS default_end
FROM titles
"""
)
GENRE_OPTIONS_SQL = _with(
    """
SELECT genre_name, CAST(row_number() OVER (ORDER BY genre_name) AS INTEGER) AS position
FROM (SELECT DISTINCT genre_name FROM genre_rows WHERE genre_name IS NOT NULL)
"""
)
TITLE_OPTIONS_SQL = _with(
    """
SELECT title, CAST(row_number() OVER (ORDER BY title) AS INTEGER) AS position
FROM (SELECT DISTINCT title FROM titles WHERE title IS NOT NULL)
"""
)
KPIS_SQL = _with(
    """
SELECT count(DISTINCT id) AS nb_films, avg(revenue) AS avg_revenue, avg(popularity) AS avg_popularity,
       avg(vote_average) AS avg_vote_average
FROM filtered_titles
"""
)
GLOBAL_CORRELATION_SQL = _with(
    f"""
SELECT correlation, {strength_sql('correlation')} AS strength
FROM (SELECT {_guarded_corr('popularity', 'revenue')} AS correlation FROM filtered_titles)
"""
)
GENRE_SUMMARY_SQL = _with("SELECT * FROM genre_summary")
GENRE_REVENUE_RANKING_SQL = _with(
    """
SELECT *, CAST(row_number() OVER (ORDER BY revenu_moyen DESC, genre_name) AS INTEGER) AS rank
FROM genre_summary
"""
)
GENRE_POPULARITY_RANKING_SQL = _with(
    """
SELECT *, CAST(row_number() OVER (ORDER BY popularite_moyenne DESC, genre_name) AS INTEGER) AS rank
FROM genre_summary
"""
)
GENRE_YEAR_TREND_SQL = _with(
    """
SELECT release_year, genre_name, avg(revenue) AS revenu_moyen, avg(popularity) AS popularite_moyenne,
       count(DISTINCT id) AS nombre_films
FROM filtered_genre_rows
WHERE release_year IS NOT NULL AND genre_name IS NOT NULL
GROUP BY release_year, genre_name
"""
)
CORRELATION_BY_GENRE_SQL = _with(
    f"""
SELECT genre_name, correlation,
       CAST(row_number() OVER (ORDER BY correlation DESC, genre_name) AS INTEGER) AS rank
FROM (
    SELECT genre_name, {_guarded_corr('popularity', 'revenue')} AS correlation
    FROM filtered_genre_rows WHERE genre_name IS NOT NULL GROUP BY genre_name
)
WHERE correlation IS NOT NULL
"""
)
TOP_BY_REVENUE_SQL = _top("revenue")
TOP_BY_POPULARITY_SQL = _top("popularity")
TITLE_DETAIL_SQL = _with(
    """
SELECT title, release_year, genres, revenue, popularity, revenue_per_popularity_point, vote_average, vote_count
FROM filtered_titles
"""
)
DEFAULT_VIEW_KPIS_SQL = _with(
    """
, bounds AS (
    SELECT greatest(min(release_year), max(release_year) - 7) AS lo, max(release_year) AS hi FROM titles
), options AS (
    SELECT list(DISTINCT genre_name) AS names FROM genre_rows WHERE genre_name IS NOT NULL
)
SELECT count(DISTINCT id) AS nb_films, avg(revenue) AS avg_revenue, avg(popularity) AS avg_popularity,
       avg(vote_average) AS avg_vote_average
FROM titles, bounds, options
WHERE release_year BETWEEN lo AND hi
  AND list_has_any(string_split(coalesce(genres, ''), ', '), names)
"""
)

# The refresh jobs: the film table after refreshing 2026-11 (monthly), and after
# reloading every month with a complete run and enriching all months (backfill).
_LOOKUP_UPDATES = f"""
outcomes AS ({E.REVENUE_LOOKUP_OUTCOMES_SQL}),
updates AS (
    SELECT o.movie_id AS id, o.request_month AS partition_month, o.revenue
    FROM outcomes o SEMI JOIN keys k ON o.movie_id = k.id AND o.request_month = k.partition_month
    WHERE o.outcome = 'found'
)
"""


def _enriched(source: str) -> str:
    return f"""
SELECT s.id, s.title, s.original_title, s.original_language, s.overview, s.release_date, s.genre_ids,
       s.popularity, s.vote_average, s.vote_count, s.adult, s.backdrop_path, s.poster_path, s.video,
       s.partition_month, CASE WHEN u.id IS NOT NULL THEN u.revenue ELSE s.revenue END AS revenue
FROM {source} s LEFT JOIN updates u ON s.id = u.id AND s.partition_month = u.partition_month
"""


MONTHLY_REFRESH_SQL = f"""
WITH fresh AS (SELECT * FROM ({I.NORMALIZED_RECORDS_SQL}) WHERE partition_month = DATE '2026-11-01'),
keys AS (SELECT DISTINCT id, partition_month FROM fresh WHERE id IS NOT NULL),
{_LOOKUP_UPDATES}
SELECT * FROM movie_history WHERE partition_month <> DATE '2026-11-01'
UNION ALL
{_enriched('fresh')}
"""

BACKFILLED_FILMS_SQL = f"""
WITH loaded AS ({I.LOAD_MONTH_PARTITIONS_SQL}),
keys AS (SELECT DISTINCT id, partition_month FROM loaded WHERE revenue IS NULL AND id IS NOT NULL),
{_LOOKUP_UPDATES},
refreshed AS ({_enriched('loaded')})
SELECT * FROM refreshed
"""
