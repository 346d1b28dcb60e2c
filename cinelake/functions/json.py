"""Reading values of JSON bodies that remote services return."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_number(value: Column, kind: str) -> Column:
    """A parsed number as ``kind`` (int or bigint): 5 and 5.0 are 5; fractions and numbers out of range are NULL."""
    return F.when(value % 1 == 0, value.try_cast(kind))


def is_json_object(body: str | Column) -> Column:
    """Whether ``body`` is one readable JSON object; never NULL."""
    return F.coalesce(F.get_json_object(body, "$").startswith("{"), F.lit(False))
