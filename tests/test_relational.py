"""NOT IN, case-insensitive joins, ordered list aggregation and conversions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from crewlens.functions.convert import array_text, json_field, period_end, safe_cast
from crewlens.operators.relational import join_case_insensitive, listagg, not_in


def test_not_in_follows_sql_null_rules(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    clean = spark.createDataFrame([(2,)], "k int")
    with_null = spark.createDataFrame([(2,), (None,)], "k int")
    assert [r[0] for r in not_in(left, clean, "k").collect()] == [1]
    assert not_in(left, with_null, "k").count() == 0


def test_join_case_insensitive(spark):
    users = spark.createDataFrame([(1, "us"), (2, " De"), (3, None)], "id int, country string")
    countries = spark.createDataFrame([("US", "United States"), ("DE", "Germany")],
                                      "code string, name string")
    got = sorted((r["id"], r["name"]) for r in
                 join_case_insensitive(users, countries, "country", "code").collect())
    assert got == [(1, "United States"), (2, "Germany")]


def test_listagg_order_limit_distinct(spark):
    df = spark.createDataFrame([(1, "b", 2), (1, "a", 3), (1, "c", 1), (1, "a", 4)],
                               "g int, s string, o int")
    row = df.groupBy("g").agg(listagg("s", ", ", order_by="o").alias("all"),
                              listagg("s", "|", order_by="o", limit=2).alias("first2"),
                              listagg("s", ",", distinct=True).alias("dist")).first()
    assert (row["all"], row["first2"], row["dist"]) == ("c, b, a, a", "c|b", "a,b,c")


def test_conversions(spark):
    df = spark.createDataFrame([("12", dt.date(2024, 2, 10), '[{"quizId": "7"}]'),
                                ("x", dt.date(2024, 11, 3), "oops")],
                               "s string, d date, j string")
    rows = df.select(safe_cast("s", "int"), period_end("d", "month"), period_end("d", "quarter"),
                     json_field("j", 0, "quizId"), array_text(F.array(F.lit(1), F.lit(2)))).collect()
    assert tuple(rows[0]) == (12, dt.date(2024, 2, 29), dt.date(2024, 3, 31), "7", "[1,2]")
    assert tuple(rows[1])[:4] == (None, dt.date(2024, 11, 30), dt.date(2024, 12, 31), None)
