"""Column functions on small hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordersight.functions.calendar import calendar_columns
from ordersight.functions.durations import floor_days
from ordersight.functions.geodesic import geodesic_km
from ordersight.functions.labels import correlation_strength, quantity_bucket, repeat_label


def test_geodesic_reference_distances(spark):
    rows = [(0.0, 0.0, 0.0, 1.0, 111.319491), (-23.55, -46.63, -22.91, -43.17, 361.136627),
            (-23.55, -46.63, -3.12, -60.02, 2680.938806), (1.0, 1.0, 1.0, 1.0, 0.0),
            (-(37 + 57 / 60 + 3.72030 / 3600), 144 + 25 / 60 + 29.52440 / 3600,
             -(37 + 39 / 60 + 10.15610 / 3600), 143 + 55 / 60 + 35.38390 / 3600, 54.972271)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, want double")
    got = geodesic_km(df, "a", "b", "c", "d", "km").collect()
    for r in got:
        assert r["km"] == pytest.approx(r["want"], abs=1e-6)


def test_geodesic_null_coordinate(spark):
    df = spark.createDataFrame([(None, 1.0, 1.0, 1.0)], "a double, b double, c double, d double")
    assert geodesic_km(df, "a", "b", "c", "d", "km").first()["km"] is None


def test_floor_days_rounds_down_both_ways(spark):
    est = dt.datetime(2022, 5, 10)
    rows = [(est, est - dt.timedelta(hours=36)), (est, est + dt.timedelta(hours=36)), (est, None)]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(floor_days(F.col("a"), F.col("b"))).collect()]
    assert got == [-2, 1, None]


def test_weekday_is_monday_based(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 1, 8, 10),), (dt.datetime(2018, 1, 13, 23),)],
                               "ts timestamp_ntz")
    cols = calendar_columns(F.col("ts"))
    got = df.select(cols["day_of_week"], cols["is_weekend"]).collect()
    assert [tuple(r) for r in got] == [(0, 0), (5, 1)]


def test_repeat_label_boundary(spark):
    df = spark.createDataFrame([(182,), (183,), (None,), (0,)], "gap bigint")
    got = [r[0] for r in df.select(repeat_label(F.col("gap"), 183)).collect()]
    assert got == [1, 0, 0, 1]


def test_quantity_bucket_and_strength(spark):
    df = spark.createDataFrame([(1, 0.8), (3, -0.6), (None, 0.3), (1, None)], "n bigint, r double")
    got = df.select(quantity_bucket(F.col("n")), correlation_strength(F.col("r"))).collect()
    assert [tuple(r) for r in got] == [("1.0", "S"), (">1.0", "M"), (None, "W"), ("1.0", "")]
