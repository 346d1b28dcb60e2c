"""The refresh's storage: a folder of tables, raw record folders and CSV exports.

Layout under ``root``::

    movie/  movies_cleaned/  load_audit/          tables by month
    genres/  movies_analysis/  movie_title_analysis/  genre_year_statistics/
    raw/request_month=YYYY-MM-DD/                 one JSON-lines folder per month
    exports/<table>/                              UTF-8 CSV with a header, in export order

Tables are kept in versions (:mod:`cinelake.sources.versions`): a replaced month or table appears whole or not at all, and
what a reader holds stays readable. Raw folders and exports are overwritten in place. There is one writer per warehouse;
reruns are idempotent.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.schemas import MOVIE_COLUMNS
from cinelake.session import hadoop_path_exists, shared_work_dir
from cinelake.sources.versions import WRITE_OPTIONS, VersionedTable

FILM = "movie"
RAW = "raw"
EXPORTS = "exports"
MONTH = "partition_month"

# CSV as pandas writes it: header, no index, doubled quotes, empty text for NULL
# and for '', no trimming.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_RAW_SCHEMA = T.StructType(
    [T.StructField("value", T.StringType()), T.StructField("request_month", T.DateType())]
)


def _month_dir(base: str, column: str, month: dt.date) -> str:
    return f"{base}/{column}={month.isoformat()}"


class Warehouse:
    """Tables of one catalogue, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- paths ---------------------------------------------------------------

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return hadoop_path_exists(self.spark, self.path(name))

    # -- tables --------------------------------------------------------------

    def table(self, name: str, by: str | None = None) -> VersionedTable:
        """The versions of table ``name``; ``by`` is the column that writes partition it by."""
        return VersionedTable(self.spark, self.path(name), by)

    def has_table(self, name: str) -> bool:
        return self.table(name).version() is not None

    def read(self, name: str) -> DataFrame:
        """The latest version of a table, or all batches of a log."""
        return self.table(name).read() if self.has_table(name) else self.spark.read.parquet(self.path(name))

    def replace_table(self, name: str, df: DataFrame) -> DataFrame:
        """Replace table ``name`` whole and return it read back from storage."""
        self.table(name).replace(df)
        return self.read(name)

    def film_table(self) -> DataFrame:
        """The stored film table."""
        return self.read(FILM).select(*MOVIE_COLUMNS)

    def film_months(self, months: Iterable[dt.date]) -> DataFrame:
        """Rows of the given months; no others are read."""
        return self.table(FILM).read(values=months).select(*MOVIE_COLUMNS)

    def import_film_table(self, movies: DataFrame) -> None:
        """Create the film table from ``movies``, adding the revenue column when absent."""
        if "revenue" not in movies.columns:
            movies = movies.withColumn("revenue", F.lit(None).cast("long"))
        self.table(FILM, MONTH).replace(movies.select(*MOVIE_COLUMNS))

    def replace_months(self, rows: DataFrame, months: Iterable[dt.date], table: str = FILM, note: Mapping = {}) -> None:
        """Replace whole ``months`` of a table by month (the film table by default) in one step.

        A month without rows is cleared. ``rows`` may be read from the table itself.
        """
        self.table(table, MONTH).replace_parts(rows, months, note)

    def update_from_films(self, name: str, derive: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Bring table ``name``, which ``derive`` makes of film rows month by month, up to date and return it.

        Each version notes the film table's version that it was made of. So only months that have changed since are read
        and derived again, also after a crash or when the film table went back to an earlier version.
        """
        films, made = self.table(FILM), self.table(name, MONTH)
        latest, now = made.version(), films.version().number
        since = latest.note["films"] if latest else None
        changed = [dt.date.fromisoformat(m) for m in films.changed_since(since)]
        if changed or not latest:
            made.replace_parts(derive(self.film_months(changed)), changed, {"films": now})
        return made.read()

    # -- logs and exports ----------------------------------------------------

    def append_log(self, name: str, rows: DataFrame) -> DataFrame:
        """Add ``rows`` to the log ``name`` as a new batch, and return just these, read back."""
        path = f"{self.path(name)}/batch={uuid.uuid4().hex[:12]}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def export_csv(self, name: str, ordered: DataFrame) -> str:
        """Write ``ordered`` as CSV under ``exports/name``; part files follow the sort order."""
        out = f"{self.path(EXPORTS)}/{name}"
        ordered.write.options(**WRITE_OPTIONS).mode("overwrite").options(**CSV_OPTIONS).csv(out)
        return out

    # -- raw records ---------------------------------------------------------

    def land_raw_records(self, records: DataFrame, months: Iterable[dt.date], empty: Iterable[dt.date] = ()) -> None:
        """Write each month's record JSON text as one JSON-lines folder, replacing earlier ones.

        ``records`` has ``request_month`` and ``record``; the text is written as
        is (unescaped UTF-8, every field kept). Months in ``empty`` get an empty
        folder; months not listed are left alone.
        """
        months = list(months)
        if months:
            (
                records.where(F.col("request_month").isin(months))
                .select(F.col("record").alias("value"), "request_month")
                .hint("rebalance", "request_month")
                .write.options(**WRITE_OPTIONS).mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("request_month")
                .text(self.path(RAW))
            )
        for month in empty:
            self.spark.createDataFrame([], "value string").write.mode("overwrite").text(
                _month_dir(self.path(RAW), "request_month", month)
            )

    def raw_records(self, months: Iterable[dt.date]) -> DataFrame:
        """Landed records of ``months`` as ``request_month, record``.

        A month without a landed folder raises ``FileNotFoundError``.
        """
        months = list(months)
        for month in months:
            if not hadoop_path_exists(self.spark, _month_dir(self.path(RAW), "request_month", month)):
                raise FileNotFoundError(f"raw records of {month.isoformat()} not found")
        if not months:
            return self.spark.createDataFrame([], "request_month date, record string")
        df = (
            self.spark.read.schema(_RAW_SCHEMA)
            .option("basePath", self.path(RAW))
            .text(self.path(RAW))
            .where(F.col("request_month").isin(months))
        )
        return df.select("request_month", F.col("value").alias("record"))


def run_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """A new, empty warehouse folder for one run, under the shared work folder."""
    return Warehouse(spark, f"{shared_work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}")
