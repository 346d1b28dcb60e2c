"""Column expressions shared by the operators."""

from cinelake.functions.dates import (
    month_first_day,
    month_from_file_name,
    month_range_end,
    month_range_start,
    parse_iso_date_strict,
    raw_file_name,
    is_raw_file_name,
)
from cinelake.functions.stats import (
    CORRELATION_THRESHOLDS,
    correlation_strength,
    pearson,
    revenue_per_popularity,
)

__all__ = [
    "CORRELATION_THRESHOLDS",
    "correlation_strength",
    "is_raw_file_name",
    "month_first_day",
    "month_from_file_name",
    "month_range_end",
    "month_range_start",
    "parse_iso_date_strict",
    "pearson",
    "raw_file_name",
    "revenue_per_popularity",
]
