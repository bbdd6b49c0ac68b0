"""Table operators against brute-force Python versions on rows the tests build."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from crewlens.operators import tables
from crewlens.operators.compare import differing_leaves, hash_tree, table_differences
from crewlens.operators.tables import (blank_to_null, date_spine, date_spine_between,
                                       deduplicate, lag_within, or_join, pivot, previous_row,
                                       select_except, series, top_values, union_tables, unpivot,
                                       with_current)


def test_deduplicate_keeps_rows_with_nulls(spark):
    df = spark.createDataFrame([(1, 1, None), (1, 2, "b"), (2, 1, "c"), (None, 5, None)],
                               "user_id int, version int, payload string")
    got = {tuple(r) for r in deduplicate(df, ["user_id"], [F.col("version").desc()]).collect()}
    assert got == {(1, 2, "b"), (2, 1, "c"), (None, 5, None)}


def test_union_tables_by_name_first_type_wins(spark):
    a = spark.createDataFrame([(1, "x")], "id bigint, name string")
    b = spark.createDataFrame([("2", 7)], "id string, favorite_number int")
    out = union_tables([a, b], source_column="src", source_names=["a", "b"])
    assert out.columns == ["src", "id", "name", "favorite_number"]
    assert dict(out.dtypes)["id"] == "bigint"
    assert sorted(tuple(r) for r in out.collect()) == [("a", 1, "x", None), ("b", 2, None, 7)]
    with pytest.raises(ValueError):
        union_tables([a, b], include=["id"], exclude=["name"])


def test_pivot_counts_with_zero_cells(spark):
    df = spark.createDataFrame([("S", "red"), ("S", "blue"), ("M", "red"), ("M", None)],
                               "size string, color string")
    got = {r["size"]: (r["red"], r["blue"]) for r in
           pivot(df, ["size"], "color", ["red", "blue"]).collect()}
    assert got == {"S": (1, 1), "M": (1, 0)}


def test_unpivot_keeps_nulls(spark):
    df = spark.createDataFrame([(1, dt.date(2024, 1, 1), None, "a")],
                               "customer_id int, created_at date, name string, value string")
    out = unpivot(df, keep=["CUSTOMER_ID"], remove=["created_at"])
    rows = sorted(tuple(r) for r in out.collect())
    assert rows == [(1, "name", None), (1, "value", "a")]


def test_select_except_and_blank_to_null(spark):
    df = spark.createDataFrame([("", " ", "x")], "Email string, note string, keep string")
    out = blank_to_null(select_except(df, ["email"]))
    assert out.columns == ["note", "keep"]
    assert tuple(out.first()) == (" ", "x")
    assert blank_to_null(df).first()[0] is None


def test_series_and_spines(spark):
    assert [r[0] for r in series(spark, 3).collect()] == [1, 2, 3]
    with pytest.raises(ValueError):
        series(spark, 0)
    days = date_spine(spark, "day", dt.date(2024, 1, 30), dt.date(2024, 2, 2)).collect()
    assert [r[0] for r in days] == [dt.date(2024, 1, 30), dt.date(2024, 1, 31), dt.date(2024, 2, 1)]
    months = date_spine(spark, "month", dt.date(2024, 1, 1), dt.date(2024, 4, 1)).collect()
    assert len(months) == 3
    bounds = spark.createDataFrame([(dt.datetime(2024, 1, 1, 5), dt.datetime(2024, 1, 3))],
                                   "lo timestamp_ntz, hi timestamp_ntz")
    assert date_spine_between(bounds, "lo", "hi").count() == 3


def test_top_values(spark):
    df = spark.createDataFrame([("a",), ("b",), ("b",), ("c",), ("c",)], "v string")
    assert [r[0] for r in top_values(df, "v", 2).collect()] == ["b", "c"]
    assert [tuple(r) for r in top_values(df, "v", 9).collect()] == [("b", 2), ("c", 2), ("a", 1)]
    assert top_values(df, "v", 3, "v = 'x'").count() == 0


@pytest.mark.parametrize("groups", [3, 50, 1 << 16])
@pytest.mark.parametrize("spread", [1.0, 0.01])
def test_top_values_are_exact(spark, monkeypatch, groups, spread):
    """Frequent values among many rare ones, and values that are all about as frequent."""
    monkeypatch.setattr(tables, "VALUE_GROUPS", groups)
    rng = random.Random(7)
    values = [int(rng.paretovariate(spread) if spread == 1.0 else rng.randrange(300)) for _ in range(2000)] + [None] * 40
    expected = sorted(Counter(values).items(), key=lambda x: (-x[1], x[0] is None, x[0] or 0))
    df = spark.createDataFrame([(v,) for v in values], "v long")
    for n in (1, 10, 5000):
        assert [tuple(r) for r in top_values(df, "v", n).collect()] == expected[:n]


def test_top_values_leave_rare_values_out(spark):
    """Only the groups of hashes that can hold a top value are counted by value."""
    df = spark.range(20000).selectExpr("if(id % 4 = 0, id % 5, id) as v")
    top = top_values(df, "v", 5)
    assert sorted(r["v"] for r in top.collect()) == [0, 1, 2, 3, 4]
    assert "LeftSemi" in top._jdf.queryExecution().executedPlan().toString()


def _random_events(rng, n_keys=6, n=400, hot_share=0.4):
    rows = []
    base = dt.datetime(2024, 1, 1)
    for i in range(n):
        key = 1 if rng.random() < hot_share else rng.randint(2, n_keys)
        ts = base + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 20))
        rows.append((key, i, ts, rng.randint(0, 9)))
    return rows


def test_lag_within_equals_plain_lag(spark):
    rng = random.Random(7)
    rows = _random_events(rng)
    df = spark.createDataFrame(rows, "k int, id int, ts timestamp_ntz, v int")
    got = {r["id"]: (r["prev_v"], r["prev_id"]) for r in
           lag_within(df, ["k"], ["ts", "id"], ["v", "id"], F.to_date("ts")).collect()}
    nxt = {r["id"]: r["next_v"] for r in
           lag_within(df, ["k"], ["ts", "id"], ["v"], F.to_date("ts"), prefix="next_",
                      direction="next").collect()}
    by_key = {}
    for k, i, ts, v in rows:
        by_key.setdefault(k, []).append((ts, i, v))
    for k, items in by_key.items():
        items.sort()
        for j, (ts, i, v) in enumerate(items):
            prev = items[j - 1] if j else None
            assert got[i] == ((prev[2], prev[1]) if prev else (None, None))
            after = items[j + 1] if j + 1 < len(items) else None
            assert nxt[i] == (after[2] if after else None)


def test_previous_row_equals_whole_table_lag(spark):
    rng = random.Random(3)
    rows = _random_events(rng, n=200)
    rows += [(1, 1000 + k, rows[0][2], k) for k in range(300)]  # one very busy moment
    df = spark.createDataFrame(rows, "k int, id int, ts timestamp_ntz, v int")
    got = {r["id"]: (r["prev_v"], r["prev_ts"]) for r in previous_row(spark, df, ["ts", "id"], ["v", "ts"]).collect()}
    ordered = sorted(rows, key=lambda r: (r[2], r[1]))
    for j, (_, i, _, _) in enumerate(ordered):
        assert got[i] == ((ordered[j - 1][3], ordered[j - 1][2]) if j else (None, None))


def test_with_current_finds_the_latest_mark(spark):
    rng = random.Random(4)
    start = dt.datetime(2024, 1, 1)
    marks = sorted({(rng.choice([1, 1, 2]), start + dt.timedelta(hours=rng.randint(0, 900))) for _ in range(60)})
    events = [(rng.choice([1, 1, 2, 3]), start + dt.timedelta(hours=rng.randint(0, 900)), n) for n in range(400)]
    found = with_current(spark.createDataFrame(events, "k int, at timestamp_ntz, n int"),
                         spark.createDataFrame([(*m, i) for i, m in enumerate(marks)], "k int, at timestamp_ntz, mark int"),
                         "k", "at", "mark")
    assert found.columns == ["k", "at", "n", "mark"]
    got = {r["n"]: r["mark"] for r in found.collect()}
    assert got == {n: max([i for i, m in enumerate(marks) if m[0] == k and m[1] <= at], default=None) for k, at, n in events}


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_table_differences_finds_planted_rows(spark):
    rows = [(k, k % 7 or None, f"v{k % 50}") for k in range(5000)]
    source = spark.createDataFrame(rows, "id int, a int, b string")
    assert table_differences(spark, source, source.orderBy(F.rand(1)), "id", ["a", "b"]).count() == 0
    changed = [*rows[:100], (100, None, "v0"), *rows[102:], rows[300], (None, 1, "x"), (400, None, None)]
    copy = spark.createDataFrame(changed, "id int, a int, b string")
    leaves = differing_leaves(hash_tree(source, "id", ["a", "b"]), hash_tree(copy, "id", ["a", "b"]))
    assert leaves.count() == 5
    got = {r["id"]: (r["outcome"], r["copy_rows"], r["changed_columns"]) for r in
           table_differences(spark, source, copy, "id", ["a", "b"]).collect()}
    assert got == {100: ("changed", 1, "a"), 101: ("missing", 0, None), 300: ("repeated", 2, None),
                   None: ("extra", 1, None), 400: ("repeated", 2, None)}


def test_or_join_matches_brute_force(spark):
    left = [(1, "a", "x"), (2, "b", None), (3, None, "z"), (4, "q", "q")]
    right = [(10, "a", "x"), (11, "b", "z"), (12, None, None)]
    lf = spark.createDataFrame(left, "lid int, ka string, kb string")
    rf = spark.createDataFrame(right, "rid int, ra string, rb string")
    got = sorted((r["lid"], r["rid"]) for r in
                 or_join(lf, rf, ("ka", "ra"), ("kb", "rb"), "lid", how="left").collect())
    want = []
    for lid, ka, kb in left:
        hits = [rid for rid, ra, rb in right
                if (ka is not None and ka == ra) or (kb is not None and kb == rb)]
        want += [(lid, rid) for rid in hits] or [(lid, None)]
    assert got == sorted(want, key=lambda t: (t[0], t[1] is None, t[1]))


def test_project_activity_table_scope_matches_whole_table_order(spark):
    from crewlens.plans.recruiting import project_activity

    rng = random.Random(9)
    rows = []
    for i in range(120):
        start = dt.date(2024, 1, 1) + dt.timedelta(days=7 * rng.randint(0, 40))
        rows.append((rng.randint(1, 6), rng.randint(1, 5), 1, "PAID", start,
                     dt.datetime.combine(start, dt.time(9))))
    lines = spark.createDataFrame(rows, "user_id bigint, project_id bigint, locale_id bigint, "
                                        "invoice_status string, invoice_start_date date, "
                                        "requested_at timestamp_ntz")
    got = {(r["user_id"], r["project_id"]): (r["last_project"], r["last_project_invoice"])
           for r in project_activity(lines, scope="table").collect()}
    last = {}
    for u, p, _, _, start, _ in rows:
        last[(u, p)] = max(last.get((u, p), start), start)
    order = sorted(last, key=lambda k: (last[k], k[0], k[1]))
    for j, key in enumerate(order):
        prev = order[j - 1] if j else None
        assert got[key] == ((prev[1], last[prev]) if prev else (None, None))
