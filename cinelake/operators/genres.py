"""The genre dimension, built from logged genre-list responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.json import whole_number
from cinelake.schemas import GENRE_LIST

# Reference SQL (DuckDB, over a ``genre_payloads`` view): the genres of the
# latest successful payload.
GENRES_SQL = """
SELECT CAST(g.id AS INTEGER) AS genre_id, g.name AS genre_name
FROM (
    SELECT unnest(json_transform(body, '{"genres":[{"id":"INTEGER","name":"VARCHAR"}]}').genres) AS g
    FROM (
        SELECT body FROM genre_payloads WHERE status = 200
        ORDER BY fetched_at DESC, payload_id DESC LIMIT 1
    ) latest
) elements
"""


def load_genres(payloads: DataFrame) -> DataFrame:
    """One row per element of the latest successful genre list.

    The latest payload is the status-200 row with the greatest ``fetched_at``
    (ties: greater ``payload_id``); failed responses never count. Elements are
    kept as given, so a repeated id gives two rows, and an empty or absent list
    gives none. The pick is a global max over a struct, combined map-side, so
    no payload body is shuffled except the winning one per task.
    """
    latest = payloads.where(F.col("status") == 200).agg(
        F.max(F.struct("fetched_at", "payload_id", "body")).alias("latest")
    )
    parsed = latest.select(F.from_json("latest.body", GENRE_LIST).alias("payload"))
    elements = parsed.select(F.inline(F.coalesce("payload.genres", F.array().cast(GENRE_LIST["genres"].dataType))))
    return elements.select(whole_number(F.col("id"), "int").alias("genre_id"), F.col("name").alias("genre_name"))
