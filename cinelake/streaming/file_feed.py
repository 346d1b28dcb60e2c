"""Polling a landing folder listing for new monthly raw files, with a stored cursor.

The cursor is the greatest file name already processed. A poll returns every
raw monthly file listed after it, so months that land together all come, and
stores the greatest returned name as the next cursor. A file that lands later
but whose name sorts before the cursor is skipped. A poll with nothing new returns ``None`` and changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.operators.ingest import files_after_cursor
from cinelake.session import materialize
from cinelake.sources.warehouse import Warehouse

CURSOR_TABLE = "state/file_feed_cursor"


def read_cursor(wh: Warehouse) -> str | None:
    """The stored cursor, or ``None`` before the first poll."""
    if not wh.has_table(CURSOR_TABLE):
        return None
    row = wh.read(CURSOR_TABLE).first()
    return None if row is None else row["cursor"]


def start_after(wh: Warehouse, name: str) -> None:
    """Store ``name`` as the cursor, unless there is one already."""
    if read_cursor(wh) is None:
        wh.replace_table(CURSOR_TABLE, wh.spark.createDataFrame([(name,)], "cursor string"))


def poll_new_files(wh: Warehouse, listing: DataFrame) -> DataFrame | None:
    """New raw monthly files after the stored cursor, advancing the cursor; ``None`` when none."""
    new = materialize(files_after_cursor(listing, read_cursor(wh)))
    if new.isEmpty():
        return None
    greatest = new.agg(F.max("file_name").alias("cursor"))
    wh.replace_table(CURSOR_TABLE, greatest)
    return new
