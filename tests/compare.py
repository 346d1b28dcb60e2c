"""Helpers to compare Spark results with DuckDB reference SQL."""

from __future__ import annotations

import json
import math
import os
import re

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from cinelake.operators.genres import GENRES_SQL

ANALYSIS_TABLES = r"\b(movies_cleaned|movies_analysis|title_analysis|genre_year_statistics|standin_\w+)\b"

VIEW_TABLES = (
    "movie_history", "raw_pages", "revenue_responses", "genre_payloads", "landing_files",
    "orders", "lineitem", "nation",
)


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _close_enough(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close_enough(x, y, rel) for x, y in zip(a, b))
    return a == b


def _canonical_json(text):
    return None if text is None else json.dumps(json.loads(text), sort_keys=True, ensure_ascii=False)
