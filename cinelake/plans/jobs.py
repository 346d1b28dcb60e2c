"""Jobs over a folder of input tables.

Each job takes a Spark session and the folder holding the input Parquet
tables, and returns a DataFrame, lazy unless the job stores tables. Jobs fix the parameters of the standard
reports (reference date, dashboard selection); the operators they call take
those as arguments for other uses.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators import analysis as A
from cinelake.operators import audit as AU
from cinelake.operators import dashboard as D
from cinelake.operators import enrich as E
from cinelake.operators import ingest as I
from cinelake.operators import revenue_model as M
from cinelake.operators.genres import load_genres as _load_genres
from cinelake.plans import standins as S
from cinelake.plans.refresh import Sources, backfill, choose_runs, enrich_stored, land, refresh_month, refresh_statistics, reload_runs
from cinelake.session import materialize
from cinelake.sources.csv_file import csv_records, write_csv_file
from cinelake.sources.tables import Tables
from cinelake.sources.warehouse import FILM, Warehouse, run_warehouse
from cinelake.streaming.file_feed import poll_new_files, read_cursor, start_after

# The dashboard selection of the standard report: 2019 to 2024, three genres,
# no titles.
REPORT_SELECTION = D.Selection(years=(2019, 2024), genres=("Drama", "Thriller", "TV Movie"))
# Titles carried by at least this many films form the shared-title selection.
SHARED_TITLE_MIN_IDS = 3


def _analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return A.analysis_rows(t.movie_history, _load_genres(t.genre_payloads), A.CATALOGUE_AS_OF)


def _titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.dashboard_titles(A.title_analysis(_analysis(spark, tables_dir)))


def _genre_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.dashboard_genre_rows(_analysis(spark, tables_dir))


# --- stored analytics tables -------------------------------------------------
#
# These jobs replace a table of ``wh``, by default a new warehouse in the shared
# work folder, and return it as stored.

def _stored(
    spark: SparkSession, wh: Warehouse | None, name: str, df: DataFrame,
    export_order: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    wh = wh or run_warehouse(spark, name)
    stored = wh.replace_table(name, df)
    if export_order:
        wh.export_csv(name, export_order(stored))
    return stored


def genres(spark: SparkSession, tables_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """The genre dimension from the latest successful genre-list payload."""
    return _stored(spark, wh, "genres", _load_genres(Tables(spark, tables_dir).genre_payloads))


def movies_cleaned(spark: SparkSession, tables_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Dated film rows with known popularity and positive revenue, one per genre id."""
    return _stored(spark, wh, "movies_cleaned", A.clean_movies(Tables(spark, tables_dir).movie_history))


def movies_analysis(spark: SparkSession, tables_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Cleaned rows named by genre, from eight years before the reference year on."""
    return _stored(spark, wh, "movies_analysis", _analysis(spark, tables_dir))


def movie_title_analysis(spark: SparkSession, tables_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """One row per film id, title and year with genre list, maxima and revenue per popularity point; also as CSV."""
    return _stored(spark, wh, "movie_title_analysis", A.title_analysis(_analysis(spark, tables_dir)), A.title_export_order)


def title_export_csv(spark: SparkSession, tables_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """The title analysis as one CSV file in export order; returns its records."""
    wh = wh or run_warehouse(spark, "title-export")
    order = [F.col("revenue").desc_nulls_last(), F.col("popularity").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in ("title", "id", "release_year")]]
    records = materialize(csv_records(A.title_analysis(_analysis(spark, tables_dir)), order))
    write_csv_file(records, wh.path("exports/movie_title_analysis.csv"))
    return records


def genre_year_statistics(spark: SparkSession, tables_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Per genre and year: mean popularity and revenue, distinct films, correlation; also as CSV."""
    stats = A.genre_year_statistics(_analysis(spark, tables_dir))
    return _stored(spark, wh, "genre_year_statistics", stats, A.statistics_export_order)


def genre_year_correlation_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every genre-year correlation with its strength label."""
    return A.genre_year_correlation_strength(A.genre_year_statistics(_analysis(spark, tables_dir)))


def approx_genre_year_film_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct films per genre and year (HyperLogLog++)."""
    return A.approx_genre_year_film_counts(_analysis(spark, tables_dir))


# --- stand-in catalogue over an order/line-item schema ----------------------

def _standin_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    cleaned = S.standin_cleaned(t.orders, t.lineitem, S.standin_since())
    return A.movies_for_analysis(cleaned, S.standin_genres(t.nation), S.STANDIN_AS_OF)


def standin_genre_year_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre-year statistics of the stand-in films (orders as films, nations as genres)."""
    return A.genre_year_statistics(_standin_analysis(spark, tables_dir))


def standin_movie_title_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title analysis of the stand-in films."""
    return A.title_analysis(_standin_analysis(spark, tables_dir))


# --- dashboard ----------------------------------------------------------------

def dashboard_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title rows the dashboard reads; stops when there are none."""
    return D.require_rows(_titles(spark, tables_dir), "title analysis rows")


def dashboard_genre_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre rows the dashboard reads."""
    return _genre_rows(spark, tables_dir)


def year_range_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title rows released in the report's year range."""
    return D.filter_years(_titles(spark, tables_dir), *REPORT_SELECTION.years)


def any_genre_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title rows carrying at least one of the report's genres."""
    return D.filter_titles_by_genres(_titles(spark, tables_dir), REPORT_SELECTION.genres)


def genre_in_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre rows of the report's genres."""
    return D.filter_rows_by_genres(_genre_rows(spark, tables_dir), REPORT_SELECTION.genres)


def title_in_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title rows of every title shared by several films."""
    titles = _titles(spark, tables_dir)
    return D.filter_by_titles(titles, D.titles_shared_by(titles, SHARED_TITLE_MIN_IDS))


def title_in_filter_genre_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre rows of every title shared by several films."""
    shared = D.titles_shared_by(_titles(spark, tables_dir), SHARED_TITLE_MIN_IDS)
    return D.filter_by_titles(_genre_rows(spark, tables_dir), shared)


def filtered_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title rows of the report selection."""
    return D.select_titles(_titles(spark, tables_dir), REPORT_SELECTION)


def filtered_genre_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre rows of the report selection."""
    return D.select_genre_rows(_genre_rows(spark, tables_dir), REPORT_SELECTION)


def scatter_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scatter-plot points of the report selection."""
    return D.scatter_points(filtered_titles(spark, tables_dir))


def year_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year slider domain and default eight-year window."""
    return D.year_bounds(_titles(spark, tables_dir))


def genre_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted genre choices."""
    return D.genre_options(_genre_rows(spark, tables_dir))


def title_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted title choices."""
    return D.title_options(_titles(spark, tables_dir))


def kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures of the report selection."""
    return D.kpis(filtered_titles(spark, tables_dir))


def global_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation and strength label of the report selection."""
    return D.global_correlation(filtered_titles(spark, tables_dir))


def genre_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-genre means and distinct films of the report selection."""
    return D.genre_summary(filtered_genre_rows(spark, tables_dir))


def genre_revenue_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genres ranked by mean revenue."""
    return D.genre_ranking(genre_summary(spark, tables_dir), "revenu_moyen")


def genre_popularity_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genres ranked by mean popularity."""
    return D.genre_ranking(genre_summary(spark, tables_dir), "popularite_moyenne")


def genre_year_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year and genre measures for the trend lines."""
    return D.genre_year_trend(filtered_genre_rows(spark, tables_dir))


def correlation_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-genre correlation, ranked."""
    return D.correlation_by_genre(filtered_genre_rows(spark, tables_dir))


def top_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten highest-revenue titles of the selection."""
    return D.top_titles(filtered_titles(spark, tables_dir), "revenue")


def top_by_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most popular titles of the selection."""
    return D.top_titles(filtered_titles(spark, tables_dir), "popularity")


def title_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-title detail table of the selection, by revenue."""
    return D.title_detail(filtered_titles(spark, tables_dir))


def default_view_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures of the dashboard's opening view."""
    analysis = _analysis(spark, tables_dir)
    titles = D.dashboard_titles(A.title_analysis(analysis))
    return D.default_view_kpis(titles, D.dashboard_genre_rows(analysis))


def dashboard_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every figure of one dashboard rerun for the report selection."""
    analysis = _analysis(spark, tables_dir)
    titles = D.dashboard_titles(A.title_analysis(analysis))
    return D.dashboard_page(titles, D.dashboard_genre_rows(analysis), REPORT_SELECTION)


# --- ingest and enrichment ------------------------------------------------------

# Cursor of the raw-file feed: the last file name already processed.
FEED_CURSOR = "movies_2025-12-01_2025-12-31.json"


def page_payload_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paging fields and result counts of every logged discover response."""
    return I.page_fields(Tables(spark, tables_dir).raw_pages)


def fetch_month_files(spark: SparkSession, tables_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Records of each month's latest complete fetch run, as JSON text; each month also lands as a JSON-lines folder."""
    chosen = choose_runs(Tables(spark, tables_dir).raw_pages)
    land(wh or run_warehouse(spark, "month-files"), chosen)
    return I.month_records(chosen.log, chosen.runs, chosen.pages)


def load_month_partitions(spark: SparkSession, tables_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """The stored film table after replacing every month that has a complete run."""
    wh = _film_warehouse(spark, tables_dir, "month-load", wh)
    chosen = choose_runs(Tables(spark, tables_dir).raw_pages)
    filled, empty = land(wh, chosen)
    wh.replace_months(I.normalize_records(wh.raw_records(filled + empty)), filled + empty)
    return wh.film_table()


def revenue_lookup_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of every logged revenue lookup per film and month."""
    return E.lookup_outcomes(Tables(spark, tables_dir).revenue_responses)


def fetch_run_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fetch run with its completeness and whether its month loads from it."""
    return I.run_status(Tables(spark, tables_dir).raw_pages)


def revenue_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored month: how much revenue is known, zero or still to look up."""
    return E.revenue_coverage(Tables(spark, tables_dir).movie_history)


def missing_revenue_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Film-months whose revenue is still unknown."""
    return E.missing_revenue_keys(Tables(spark, tables_dir).movie_history)


def add_movie_revenues(spark: SparkSession, tables_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """The stored film table after filling missing revenues from successful lookups."""
    wh = _film_warehouse(spark, tables_dir, "revenues", wh)
    enrich_stored(wh, Tables(spark, tables_dir).revenue_responses)
    return wh.film_table()


def load_audit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reloaded month: records retrieved, keys to fetch, lookups found."""
    t = Tables(spark, tables_dir)
    return AU.load_audit_counts(t.raw_pages, t.revenue_responses)


def refresh_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What reloading every month that has a complete run would change, film by film; no table changes."""
    t = Tables(spark, tables_dir)
    chosen = choose_runs(t.raw_pages)
    months = chosen.months()
    fresh = I.normalize_records(I.month_records(chosen.log, chosen.runs, chosen.pages))
    after = E.apply_revenue_updates(fresh, E.revenue_updates(fresh, t.revenue_responses, months))
    return AU.refresh_impact(t.movie_history.where(F.col("partition_month").isin(months)), after)


def month_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month in the data with its date range and raw file name."""
    t = Tables(spark, tables_dir)
    return I.month_ranges(t.movie_history, t.raw_pages)


def partition_from_filename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw monthly files of the landing folder and their months."""
    return I.raw_month_files(Tables(spark, tables_dir).landing_files)


def new_month_files(spark: SparkSession, tables_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Raw monthly files listed after the feed cursor, which then moves past them."""
    wh, listing = wh or run_warehouse(spark, "file-feed"), Tables(spark, tables_dir).landing_files
    start_after(wh, FEED_CURSOR)
    new = poll_new_files(wh, listing)
    return I.files_after_cursor(listing, read_cursor(wh)) if new is None else new


# --- refresh pipelines ------------------------------------------------------------

# The month the standard monthly refresh reloads.
REFRESH_MONTH = dt.date(2026, 11, 1)


def _film_warehouse(spark: SparkSession, tables_dir: str, label: str, wh: Warehouse | None = None) -> Warehouse:
    """``wh``, by default a new warehouse; without a film table it gets the folder's stored one."""
    wh = wh or run_warehouse(spark, label)
    if not wh.has_table(FILM):
        wh.import_film_table(Tables(spark, tables_dir).movie_history)
    return wh


def _seeded_warehouse(spark: SparkSession, tables_dir: str, label: str) -> tuple[Warehouse, Sources]:
    """A new warehouse holding the folder's stored film table, and the folder's logs."""
    t = Tables(spark, tables_dir)
    return _film_warehouse(spark, tables_dir, label), Sources(t.raw_pages, t.revenue_responses, t.genre_payloads)


def monthly_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the standard month end to end in a new warehouse; returns the refreshed film table."""
    wh, src = _seeded_warehouse(spark, tables_dir, "monthly-refresh")
    refresh_month(wh, src, REFRESH_MONTH)
    return wh.film_table()


def backfill_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh every month in a new warehouse; returns the rebuilt genre-year statistics."""
    wh, src = _seeded_warehouse(spark, tables_dir, "backfill-refresh")
    backfill(wh, src)
    return wh.read("genre_year_statistics")


def film_table_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh month after month, each as a new version of the film table; returns the figures of all versions."""
    wh, src = _seeded_warehouse(spark, tables_dir, "film-versions")
    chosen = choose_runs(src.raw_pages)
    for month in chosen.months():
        reload_runs(wh, chosen.of(month), src.revenue_responses)
    return AU.version_figures(wh.table(FILM))


def incremental_genre_year_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh month after month; returns the genre-year statistics after each refresh, merged from month summaries."""
    wh, src = _seeded_warehouse(spark, tables_dir, "month-summaries")
    refresh_statistics(wh, src.genre_payloads)
    chosen, after = choose_runs(src.raw_pages), []
    for month in chosen.months():
        reload_runs(wh, chosen.of(month), src.revenue_responses)
        after.append(refresh_statistics(wh, src.genre_payloads).select(F.lit(month).alias("refreshed_month"), "*"))
    none = wh.read("genre_year_statistics").select(F.lit(None).cast("date").alias("refreshed_month"), "*").limit(0)
    return reduce(DataFrame.unionByName, after, none)


def carry_over_revenues(spark: SparkSession, tables_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Refresh every month that has a complete run; films whose lookup gives no answer keep the revenue they had."""
    wh, t = _film_warehouse(spark, tables_dir, "kept-revenues", wh), Tables(spark, tables_dir)
    reload_runs(wh, choose_runs(t.raw_pages), t.revenue_responses, keep_revenues=True)
    return wh.film_table()


# --- revenue model ------------------------------------------------------------------


def estimate_film_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every film's reported revenue, and one estimated from its other data."""
    return M.estimate_revenues(Tables(spark, tables_dir).movie_history)


def popularity_effect_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much revenue rises with popularity in each genre, among films of the same year, and how certain that is."""
    return M.popularity_effects(_analysis(spark, tables_dir))
