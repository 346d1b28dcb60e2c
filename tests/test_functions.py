"""Column expressions: correlation guards, strength labels, month ranges, file names, dates."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from cinelake.functions import (
    correlation_strength,
    is_raw_file_name,
    month_from_file_name,
    month_range_end,
    month_range_start,
    parse_iso_date_strict,
    pearson,
    raw_file_name,
)


def _corr(spark, pairs):
    df = spark.createDataFrame(pairs, "x double, y double")
    return df.agg(pearson("x", "y").alias("r")).first()["r"]


def test_pearson_degenerate_inputs_are_null(spark):
    assert _corr(spark, [(1.0, 2.0)]) is None
    assert _corr(spark, [(1.0, 2.0), (1.0, 3.0), (1.0, 4.0)]) is None
    assert _corr(spark, [(0.1, 2.0), (0.1, 3.0), (0.1, 5.0)]) is None
    assert _corr(spark, [(1.0, 5.0), (2.0, 5.0)]) is None
    assert _corr(spark, [(1.0, None), (2.0, 3.0), (None, 4.0)]) is None


def test_pearson_ignores_rows_with_a_missing_partner(spark):
    r = _corr(spark, [(1.0, 1.0), (2.0, 2.0), (3.0, 3.5), (100.0, None), (None, -50.0)])
    assert r == pytest.approx(np.corrcoef([1, 2, 3], [1, 2, 3.5])[0, 1])


def test_pearson_matches_numpy(spark):
    rng = random.Random(7)
    xs = [rng.uniform(0, 100) for _ in range(200)]
    ys = [x * 3 + rng.gauss(0, 40) for x in xs]
    assert _corr(spark, list(zip(xs, ys))) == pytest.approx(np.corrcoef(xs, ys)[0, 1], rel=1e-9)


def test_strength_labels_are_signed_and_strict(spark):
    values = [None, math.nan, 0.71, 0.7, 0.41, 0.4, 0.11, 0.1, 0.0, -0.9]
    df = spark.createDataFrame([(v,) for v in values], "c double")
    got = [r[0] for r in df.select(correlation_strength("c")).collect()]
    assert got == [
        "not computable", "not computable", "strong", "moderate", "moderate", "weak", "weak",
        "negligible", "negligible", "negligible",
    ]


def test_month_ranges_and_file_names(spark):
    months = [dt.date(2024, 2, 1), dt.date(2023, 2, 1), dt.date(2100, 2, 1), dt.date(2000, 2, 1), dt.date(2025, 12, 1)]
    df = spark.createDataFrame([(m,) for m in months], "m date")
    got = [tuple(r) for r in df.select(month_range_start("m"), month_range_end("m"), raw_file_name("m")).collect()]
    assert got == [
        ("2024-02-01", "2024-02-29", "movies_2024-02-01_2024-02-29.json"),
        ("2023-02-01", "2023-02-28", "movies_2023-02-01_2023-02-28.json"),
        ("2100-02-01", "2100-02-28", "movies_2100-02-01_2100-02-28.json"),
        ("2000-02-01", "2000-02-29", "movies_2000-02-01_2000-02-29.json"),
        ("2025-12-01", "2025-12-31", "movies_2025-12-01_2025-12-31.json"),
    ]


def test_raw_file_names_are_case_sensitive(spark):
    names = [
        "movies_2021-05-01_2021-05-31.json",
        "movies_2021-05-01_2021-05-31 (1).json",
        "Movies_2020-02-01_2020-02-29.json",
        "movies_2024-02-01_2024-02-29.JSON",
        "movies_2025-07-01_2025-07-31.json.bak",
        "movies_garbage.json",
        "README.md",
    ]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [tuple(r) for r in df.select("n", is_raw_file_name("n"), month_from_file_name("n")).collect()]
    assert got == [
        (names[0], True, dt.date(2021, 5, 1)),
        (names[1], True, dt.date(2021, 5, 1)),
        (names[2], False, dt.date(2020, 2, 1)),
        (names[3], False, dt.date(2024, 2, 1)),
        (names[4], False, dt.date(2025, 7, 1)),
        (names[5], True, None),
        (names[6], False, None),
    ]


def test_strict_dates(spark):
    ok = spark.createDataFrame([("2025-03-15",), ("",), (None,)], "d string")
    assert [r[0] for r in ok.select(parse_iso_date_strict("d")).collect()] == [dt.date(2025, 3, 15), None, None]
    for bad in ["2025-3-5", "2025", "2025-02-30", "15/03/2025"]:
        df = spark.createDataFrame([(bad,)], "d string")
        with pytest.raises(Exception, match="invalid release_date"):
            df.select(parse_iso_date_strict("d")).collect()


def test_month_sequence_spans_the_calendar(spark):
    from cinelake.operators.ingest import month_sequence

    rows = month_sequence(spark, dt.date(2023, 11, 15), dt.date(2024, 3, 2)).collect()
    assert [(r["partition_month"], r["range_end"]) for r in rows] == [
        (dt.date(2023, 11, 1), "2023-11-30"),
        (dt.date(2023, 12, 1), "2023-12-31"),
        (dt.date(2024, 1, 1), "2024-01-31"),
        (dt.date(2024, 2, 1), "2024-02-29"),
        (dt.date(2024, 3, 1), "2024-03-31"),
    ]
    assert rows[3]["file_name"] == "movies_2024-02-01_2024-02-29.json"
