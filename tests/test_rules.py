"""Hand-worked cases of the scalar rules: scaling, labels, AQI bands, weather points, calendar."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelindex.functions import aqi_band, band_label, round_half_up, scale_fixed, season, weather_penalty, week_of_year_monday


def _one_col(spark, values, expr, typ="double"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_scale_fixed_range_examples(spark):
    got = _one_col(spark, [50.0, 0.0, 100.0, 150.0, -10.0, None], lambda x: scale_fixed(x, 0.0, 100.0))
    assert got == [50.0, 0.0, 100.0, 100.0, 0.0, None]
    assert _one_col(spark, [20.0, 70.0], lambda x: scale_fixed(x, 20.0, 120.0)) == [0.0, 50.0]


def test_band_label_closed_and_strict(spark):
    closed = _one_col(spark, [20.0, 25.0, 26.0, 40.0, 60.0, 80.0, None, 50.0, 25.5], lambda x: band_label(x, True))
    assert closed == ["Low", "Low", "Moderate", "Moderate", "High", "Critical", "Unknown", "Moderate", "Moderate"]
    strict = _one_col(spark, [50.0, 25.5, 25.0, None], lambda x: band_label(x, False))
    assert strict == ["High", "Moderate", "Moderate", "Unknown"]


def test_aqi_band_edges(spark):
    got = _one_col(spark, [12.0, 12.01, 35.0, 55.0, 150.0, 150.01, None], aqi_band)
    assert got == [50.0, 100.0, 100.0, 150.0, 200.0, 300.0, None]


@pytest.mark.parametrize(
    "row,expected",
    [
        ((36.0, 11.0, 21.0, 86.0), 80.0),
        ((35.0, 10.0, 20.0, 85.0), 30.0),
        ((0.0, 0.0, 0.0, 0.0), 15.0),
        ((-1.0, 3.0, 0.0, 0.0), 40.0),
        ((None, None, None, None), 0.0),
    ],
)
def test_weather_penalty_points(spark, row, expected):
    df = spark.createDataFrame([row], "f double, r double, w double, h double")
    assert df.select(weather_penalty("f", "r", "w", "h")).first()[0] == expected


def test_round_half_up_on_ties(spark):
    got = _one_col(spark, [0.125, 2.675, -0.125, 63.333333, None], lambda x: round_half_up(x, 2))
    assert got == [0.13, 2.68, -0.12, 63.33, None]


def test_week_number_monday_first_and_season(spark):
    days = [dt.date(2024, 1, 1), dt.date(2024, 12, 30), dt.date(2025, 1, 1), dt.date(2025, 1, 6)]
    assert _one_col(spark, days, week_of_year_monday, "date") == [1, 53, 0, 1]
    months = [dt.date(2024, m, 1) for m in (12, 1, 3, 6, 9)]
    assert _one_col(spark, months, season, "date") == ["Winter", "Winter", "Spring", "Summer", "Autumn"]
