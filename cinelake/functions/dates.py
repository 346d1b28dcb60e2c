"""Date and file-name expressions for monthly partitions.

A month is identified by its first day. Its raw file is named
``movies_{first day}_{last day}.json`` with ISO dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = "yyyy-MM-dd"
RAW_FILE_PREFIX = "movies_"
RAW_FILE_SUFFIX = ".json"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_first_day(d: str | Column) -> Column:
    """First day of the month holding ``d``."""
    return F.trunc(_col(d), "month")


def month_range_start(month: str | Column) -> Column:
    """The month's first day as zero-padded ``yyyy-MM-dd`` text."""
    return F.date_format(month_first_day(month), ISO_DATE)


def month_range_end(month: str | Column) -> Column:
    """The month's last day (28 to 31, leap years included) as ``yyyy-MM-dd`` text."""
    return F.date_format(F.last_day(_col(month)), ISO_DATE)


def raw_file_name(month: str | Column) -> Column:
    """Name of the month's raw record file."""
    return F.concat(
        F.lit(RAW_FILE_PREFIX), month_range_start(month), F.lit("_"), month_range_end(month),
        F.lit(RAW_FILE_SUFFIX),
    )


def is_raw_file_name(name: str | Column) -> Column:
    """True for names starting with ``movies_`` and ending with ``.json``, case-sensitive."""
    n = _col(name)
    return n.startswith(RAW_FILE_PREFIX) & n.endswith(RAW_FILE_SUFFIX)


def month_from_file_name(name: str | Column) -> Column:
    """The date between the first and second ``_`` of a raw file name, NULL if it does not parse."""
    return F.try_to_date(F.split_part(_col(name), F.lit("_"), F.lit(2)), ISO_DATE)


def parse_iso_date_strict(text: str | Column, what: str = "release_date") -> Column:
    """Parse ``yyyy-MM-dd`` text; NULL or empty text gives NULL, anything else must parse.

    A non-empty value that is not a valid date raises an error, whatever the
    session's ANSI setting, so a malformed date fails the load instead of
    silently becoming NULL.
    """
    t = _col(text)
    parsed = F.try_to_date(t, ISO_DATE)
    bad = t.isNotNull() & (t != F.lit("")) & parsed.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit(f"invalid {what}: "), t))).otherwise(parsed).cast("date")
