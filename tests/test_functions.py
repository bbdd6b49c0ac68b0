"""Column expressions on small hand-built rows, including odd ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from crewlens.functions.dates import (boundary_diff, month_label, parse_slash_stamp,
                                      week_start)
from crewlens.functions.numbers import haversine, safe_sum, width_bucket
from crewlens.functions.text import url_host, url_parameter, url_path


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_boundary_diff_counts_crossed_boundaries(spark):
    a = dt.datetime(1999, 12, 31, 23, 59, 59, 999999)
    b = dt.datetime(2000, 1, 1)
    df = spark.createDataFrame([(a, b), (b, a), (a, a), (None, b)],
                               "a timestamp_ntz, b timestamp_ntz")
    for unit in ("minute", "hour", "day", "month", "quarter", "year"):
        got = [r[0] for r in df.select(boundary_diff(unit, "a", "b")).collect()]
        assert got == [1, -1, 0, None], unit
    # 1999-12-31 is a Friday: no Monday boundary until 2000-01-03.
    weeks = [r[0] for r in df.select(boundary_diff("week", "a", "b")).collect()]
    assert weeks == [0, 0, 0, None]


def test_boundary_diff_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = _one(spark, [(dt.datetime(2024, 3, 10, 1, 59), dt.datetime(2024, 3, 10, 3, 1))],
                   "a timestamp_ntz, b timestamp_ntz", boundary_diff("minute", "a", "b"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [62]


def test_week_start_saturday(spark):
    got = _one(spark, [(dt.date(2024, 1, 5),), (dt.date(2024, 1, 6),), (dt.date(2024, 1, 7),),
                       (None,)], "d date", week_start("d"))
    assert got == [dt.date(2023, 12, 30), dt.date(2024, 1, 6), dt.date(2024, 1, 6), None]


def test_parse_slash_stamp(spark):
    rows = [("2024/03/01 12:00:05",), ("2024/03/01 12:00:05.123",),
            ("2024/03/01 12:00:05.123456",), ("2024-03-01T12:00:05Z",), ("",), ("N/A",),
            ("0000/00/00 00:00:00",), ("2024/02/30 00:00:00",), (None,)]
    got = _one(spark, rows, "s string", parse_slash_stamp("s"))
    assert got[:3] == [dt.datetime(2024, 3, 1, 12, 0, 5), dt.datetime(2024, 3, 1, 12, 0, 5, 123000),
                       dt.datetime(2024, 3, 1, 12, 0, 5, 123456)]
    assert got[3:] == [None] * 6


def test_month_label(spark):
    assert _one(spark, [(dt.date(2024, 3, 9),)], "d date", month_label("d")) == ["Mar-2024"]


def test_width_bucket_edges(spark):
    rows = [(-0.01,), (0.0,), (49.99,), (50.0,), (499.99,), (500.0,), (10_000.0,), (None,)]
    got = _one(spark, rows, "x double", width_bucket("x", 0, 500, 10))
    assert got == [0, 1, 1, 2, 10, 11, 11, None]


def test_safe_sum_never_null(spark):
    got = _one(spark, [(1, None, 3), (None, None, None)], "a int, b int, c int",
               safe_sum("a", "b", "c"))
    assert got == [4, 0]


def test_haversine_known_distance(spark):
    got = _one(spark, [(48.864716, 2.349014, 52.520008, 13.404954)],
               "a double, b double, c double, d double", haversine("a", "b", "c", "d", "km"))
    assert abs(got[0] - 878) < 5
    miles = _one(spark, [(0.0, 0.0, 0.0, 1.0)], "a double, b double, c double, d double",
                 haversine("a", "b", "c", "d", "mi"))
    assert abs(miles[0] - 2 * 3961 * 0.00872653549) < 0.01


def test_url_string_cuts(spark):
    rows = [("https://www.example.com:8080/a/b?utm_source=x&uid=9",),
            ("android-app://com.example.app/path",),
            ("example.com",),
            ("example.com?utm_source=",),
            ("http://example.com/p?xutm_source=q&utm_campaign=spring%20sale",),
            (None,)]
    df = spark.createDataFrame(rows, "u string")
    got = df.select(url_host("u"), url_path("u"), url_parameter("u", "utm_source"),
                    url_parameter("u", "utm_campaign")).collect()
    assert tuple(got[0]) == ("www.example.com:8080", "a/b", "x", None)
    assert tuple(got[1])[:2] == ("com.example.app", "path")
    assert tuple(got[2])[:2] == ("example.com", "example.com")
    assert got[3][1] == "" and got[3][2] is None
    assert got[4][2] == "q" and got[4][3] == "spring%20sale"
    assert tuple(got[5]) == (None, None, None, None)


def test_expressions_stay_in_jvm(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1), "2024/01/01 00:00:00")],
                               "t timestamp_ntz, s string")
    plan = df.select(boundary_diff("hour", "t", F.col("t")), parse_slash_stamp("s"),
                     week_start("t"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_minus_months_clamps_the_day():
    import crewlens.functions.dates as d

    assert d.minus_months(dt.datetime(2024, 5, 31, 6), 3) == dt.datetime(2024, 2, 29, 6)
    assert d.minus_months("2025-01-01 00:00:00", 3) == dt.datetime(2024, 10, 1)
    assert d.minus_months(dt.date(2024, 3, 15), 14) == dt.datetime(2023, 1, 15)


def test_timestamp_literals_are_zone_free(spark):
    import crewlens.functions.dates as d

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = spark.range(1).select(d.ts_literal(dt.datetime(2024, 3, 10, 2, 30)).alias("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got["t"] == dt.datetime(2024, 3, 10, 2, 30)
