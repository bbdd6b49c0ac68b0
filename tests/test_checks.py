"""Every data-quality check on a passing and a failing input built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from crewlens.operators import checks


def _fails(df) -> int:
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]["failures"]


def test_not_null(spark):
    df = spark.createDataFrame([(1, None), (2, "x")], "a int, b string")
    got = {r["column_name"]: r["failures"] for r in checks.not_null(df, "t", ["a", "b"]).collect()}
    assert got == {"a": 0, "b": 1}


def test_unique_and_combination(spark):
    ok = spark.createDataFrame([(1, "a"), (2, "a"), (None, None), (None, None)], "id int, s string")
    assert _fails(checks.unique(ok, "t", "id")) == 0
    bad = spark.createDataFrame([(1,), (1,), (2,), (2,), (3,)], "id int")
    assert _fails(checks.unique(bad, "t", "id")) == 2
    assert _fails(checks.unique_combination(ok, "t", ["id", "s"])) == 1


def test_accepted_and_not_accepted_values(spark):
    df = spark.createDataFrame([("A",), ("a",), (None,), ("B",), ("NONE",), ("NONE",)], "s string")
    assert _fails(checks.accepted_values(df, "t", "s", ["A", "B", "NONE"])) == 1
    assert _fails(checks.accepted_values(df, "t", "s", ["A", "a", "B", "NONE"])) == 0
    assert _fails(checks.not_accepted_values(df, "t", "s", ["NONE"])) == 1
    assert _fails(checks.not_accepted_values(df, "t", "s", ["Z"])) == 0


def test_accepted_range(spark):
    df = spark.createDataFrame([(0,), (100,), (None,), (101,), (-1,)], "x int")
    assert _fails(checks.accepted_range(df, "t", "x", 0, 100)) == 2
    assert _fails(checks.accepted_range(df, "t", "x", lo=0, inclusive=False)) == 2
    assert _fails(checks.accepted_range(df, "t", "x")) == 0


def test_expression_is_true(spark):
    df = spark.createDataFrame([(1, 2, "PAID"), (3, 2, "PAID"), (None, 2, "PAID"), (5, 1, "X")],
                               "a int, b int, s string")
    assert _fails(checks.expression_is_true(df, "t", "r", F.col("b") >= F.col("a"))) == 2
    assert _fails(checks.expression_is_true(df, "t", "r", F.col("b") >= F.col("a"),
                                            where=F.col("s") == "PAID")) == 1


def test_profile_checks(spark):
    empty = spark.createDataFrame([(None,), (None,)], "s string")
    one = spark.createDataFrame([("x",), ("x",), (None,)], "s string")
    two = spark.createDataFrame([("x",), ("y",)], "s string")
    assert _fails(checks.at_least_one(empty, "t", "s")) == 1
    assert _fails(checks.at_least_one(one, "t", "s")) == 0
    assert _fails(checks.not_constant(one, "t", "s")) == 1
    assert _fails(checks.not_constant(two, "t", "s")) == 0
    assert _fails(checks.not_constant(empty, "t", "s")) == 0
    assert _fails(checks.not_null_proportion(one, "t", "s", 0.9)) == 1
    assert _fails(checks.not_null_proportion(two, "t", "s", 0.9)) == 0
    nothing = spark.createDataFrame([], "s string")
    assert _fails(checks.not_null_proportion(nothing, "t", "s", 0.9)) == 0


def test_recency(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 12, 31),)], "d timestamp_ntz")
    run = dt.datetime(2025, 1, 1)
    assert _fails(checks.recency(df, "t", "d", run, dt.timedelta(days=2))) == 0
    assert _fails(checks.recency(df, "t", "d", run + dt.timedelta(days=5),
                                 dt.timedelta(days=2))) == 1
    assert _fails(checks.recency(df.where("false"), "t", "d", run, dt.timedelta(days=2))) == 0


def test_rowcount_checks(spark):
    a, b = spark.range(3), spark.range(5)
    assert _fails(checks.equal_rowcount(a, b, "t", "c")) == 2
    assert _fails(checks.equal_rowcount(a, a, "t", "c")) == 0
    assert _fails(checks.fewer_rows_than(a, b, "t", "c")) == 0
    assert _fails(checks.fewer_rows_than(a, a, "t", "c")) == 1
    assert _fails(checks.fewer_rows_than(b, a, "t", "c")) == 3


def test_relationships(spark):
    child = spark.createDataFrame([(1,), (2,), (None,), (9,)], "pid int")
    parent = spark.createDataFrame([(1,), (2,)], "id int")
    assert _fails(checks.relationships(child, "c", "pid", parent, "id")) == 1


def test_sequential_and_exclusive_ranges(spark):
    d = dt.date
    rows = [(1, d(2024, 1, 1), d(2024, 1, 7)), (1, d(2024, 1, 8), d(2024, 1, 14)),
            (1, d(2024, 1, 22), d(2024, 1, 28)), (2, d(2024, 1, 1), d(2024, 1, 9)),
            (2, d(2024, 1, 8), d(2024, 1, 14)), (3, None, d(2024, 1, 1))]
    df = spark.createDataFrame(rows, "u int, s date, e date")
    assert _fails(checks.sequential_values(df, "t", "s", 1, "week", ["u"])) == 1
    assert _fails(checks.exclusive_ranges(df, "t", "s", "s", "e", ["u"])) == 2
    good = df.where("u = 1")
    assert _fails(checks.exclusive_ranges(good, "t", "s", "s", "e", ["u"])) == 0


def test_equality_and_cardinality(spark):
    a = spark.createDataFrame([(1,), (2,), (2,)], "v int")
    b = spark.createDataFrame([(1,), (2,)], "v int")
    assert _fails(checks.equality(a, b, "t")) == 0
    assert _fails(checks.cardinality_equality(a, "v", b, "v", "t")) == 2
    c = spark.createDataFrame([(3,)], "v int")
    assert _fails(checks.equality(a, c, "t")) == 3


def test_expected_event_counts_counts_missing_kind_as_zero(spark):
    d = dt.datetime
    events = spark.createDataFrame([(1, "rtc", d(2024, 2, 1)), (1, "rtc", d(2024, 3, 1)),
                                    (2, "user_revoked", d(2024, 2, 1))],
                                   "user_id int, action string, at timestamp_ntz")
    expected = spark.createDataFrame([(1, d(2024, 1, 1), d(2024, 12, 31), 2, 0),
                                      (2, d(2024, 1, 1), d(2024, 12, 31), 0, 2)],
                                     "user_id int, start_date timestamp_ntz, end_date timestamp_ntz,"
                                     " rtc int, user_revoked int")
    out = checks.expected_event_counts(events, expected, "user_id", "action", "at",
                                       ["rtc", "user_revoked"])
    assert [r["user_id"] for r in out.collect()] == [2]
