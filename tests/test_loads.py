"""Incremental loads: upserts, appends, versioned and keyed tables, backfills."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from crewlens.plans.incremental import weekly_backfill
from crewlens.sources.loads import (VersionedTable, append_into, append_new, merge_into, read_loads, upsert,
                                    upsert_load, upsert_since, write_load)
from crewlens.sources.tables import read_matching

D = dt.datetime


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_replaces_keys_and_keeps_others(spark):
    old = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "id int, v string")
    new = spark.createDataFrame([(2, "B"), (3, "c"), (None, "m")], "id int, v string")
    got = [tuple(r) for r in upsert(old, new, ["id"]).collect()]
    assert sorted(got, key=str) == sorted([(1, "a"), (2, "B"), (3, "c"), (None, "n"), (None, "m")],
                                          key=str)


def test_append_new_is_strict_and_loads_all_into_empty(spark):
    target = spark.createDataFrame([(1, D(2024, 1, 2))], "id int, t timestamp_ntz")
    batch = spark.createDataFrame([(2, D(2024, 1, 1)), (3, D(2024, 1, 2)), (4, D(2024, 1, 3))],
                                  "id int, t timestamp_ntz")
    assert [r[0] for r in append_new(target, batch, "t").collect()] == [4]
    assert append_new(target.where("false"), batch, "t").count() == 3


def test_upsert_since_takes_rows_at_or_after_latest(spark):
    target = spark.createDataFrame([(1, "a", D(2024, 1, 2))], "id int, v string, t timestamp_ntz")
    batch = spark.createDataFrame([(1, "x", D(2024, 1, 1)), (2, "y", D(2024, 1, 2))],
                                  "id int, v string, t timestamp_ntz")
    assert _rows(upsert_since(target, batch, ["id"], "t")) == [(1, "a", D(2024, 1, 2)),
                                                               (2, "y", D(2024, 1, 2))]


def test_versioned_table_merge_is_idempotent(spark):
    root = tempfile.mkdtemp() + "/t"
    table = VersionedTable(spark, root)
    batch = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    first = _rows(merge_into(table, batch, ["id"]))
    second = _rows(merge_into(table, batch, ["id"]))
    assert first == second == [(1, "a"), (2, "b")]
    assert sorted(os.listdir(root)) == ["v000001", "v000002"]


def _files(root):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(root) for f in names}


def test_load_leaves_existing_files_alone(spark):
    root = tempfile.mkdtemp() + "/t"
    assert read_loads(spark, root, ["id"]) is None
    upsert_load(spark, root, spark.range(100).selectExpr("id", "'a' AS v"), ["id"])
    before = {f: t for f, t in _files(root).items() if "part-" in f}
    batch = spark.createDataFrame([(5, "z"), (200, "n")], "id bigint, v string")
    got = dict(map(tuple, upsert_load(spark, root, batch, ["id"]).collect()))
    assert len(got) == 101 and got[5] == "z" and got[200] == "n" and got[6] == "a"
    after = _files(root)
    assert before.items() <= after.items()


def test_loads_match_null_keys(spark):
    schema = "a int, b string, n int"
    root = tempfile.mkdtemp() + "/t"
    want = {}
    for n in range(6):
        rows = [(None, "x", n), (n % 2, None, n), (n, "y", n)]
        want.update({r[:2]: r[2] for r in rows})
        upsert_load(spark, root, spark.createDataFrame(rows, schema), ["a", "b"])
    assert sorted(map(tuple, read_loads(spark, root, ["a", "b"]).collect()), key=str) == sorted([(*k, n) for k, n in want.items()], key=str)


def test_load_that_stops_halfway_changes_nothing(spark):
    root = tempfile.mkdtemp() + "/t"
    schema = "id int, t timestamp_ntz"
    upsert_load(spark, root, spark.createDataFrame([(1, D(2024, 1, 1)), (2, D(2024, 1, 1))], schema), ["id"], since="t")
    newer = spark.createDataFrame([(1, D(2024, 1, 5)), (2, D(2024, 1, 3))], schema)
    broken = newer.withColumn("t", F.when(F.col("id") == 2, F.raise_error(F.lit("stop")).cast("timestamp_ntz"))
                              .otherwise(F.col("t")))
    with pytest.raises(Exception, match="stop"):
        upsert_load(spark, root, broken, ["id"])
    assert _rows(read_loads(spark, root, ["id"])) == [(1, D(2024, 1, 1)), (2, D(2024, 1, 1))]
    assert _rows(upsert_load(spark, root, newer, ["id"], since="t")) == [(1, D(2024, 1, 5)), (2, D(2024, 1, 3))]


def test_append_into_twice_adds_nothing(spark):
    path = tempfile.mkdtemp() + "/t"
    batch = spark.createDataFrame([(1, D(2024, 1, 1)), (2, D(2024, 1, 2))], "id int, t timestamp_ntz")
    append_into(spark, path, batch, "t")
    assert append_into(spark, path, batch, "t").count() == 2


def test_weekly_backfill_resumes_after_stop(spark):
    rows = [(i, D(2024, 1, 1) + dt.timedelta(hours=13 * i)) for i in range(60)]
    rows.append((999, D(2024, 1, 1)))  # a tie at the first instant
    src = spark.createDataFrame(rows, "id int, date_created timestamp_ntz")
    start, stop = D(2024, 1, 1) - dt.timedelta(microseconds=1), D(2024, 3, 1)
    stopped = tempfile.mkdtemp() + "/t"
    assert weekly_backfill(spark, src, stopped, start=start, stop=stop, max_slices=2) == 2
    weekly_backfill(spark, src, stopped, start=start, stop=stop)
    full = tempfile.mkdtemp() + "/t"
    weekly_backfill(spark, src, full, start=start, stop=stop)
    want = sorted(r[0] for r in rows)
    for path in (stopped, full):
        got = spark.read.parquet(path)
        assert "week" in got.columns
        assert sorted(r[0] for r in got.select("id").collect()) == want


def test_read_matching_unions_shards(spark):
    folder = tempfile.mkdtemp()
    spark.createDataFrame([(1, "a")], "id int, x string").write.parquet(f"{folder}/log_2023.parquet")
    spark.createDataFrame([(2, 5)], "id int, y int").write.parquet(f"{folder}/LOG_2024.parquet")
    spark.createDataFrame([(3,)], "id int").write.parquet(f"{folder}/other.parquet")
    out = read_matching(spark, folder, "log_%", source_column="shard")
    # shards are read in name order (upper case first), so LOG_2024's columns come first
    assert out.columns == ["shard", "id", "y", "x"]
    assert _rows(out.select("shard", "id")) == [("LOG_2024", 2), ("log_2023", 1)]
    assert read_matching(spark, folder, "log%", exclude="%2024").count() == 1


def test_null_safe_upsert_matches_null_key_parts(spark):
    old = spark.createDataFrame([(None, "r", 1), (1, None, 2)], "u int, r string, n int")
    new = spark.createDataFrame([(None, "r", 5), (1, None, 6)], "u int, r string, n int")
    got = sorted((r["n"] for r in upsert(old, new, ["u", "r"], null_safe=True).collect()))
    assert got == [5, 6]
    assert upsert(old, new, ["u", "r"]).count() == 4


def test_summaries_read_the_line_table_of_their_own_folder(spark, data_root):
    from crewlens.plans import invoicing

    small, odd = os.path.join(data_root, "sf0.001"), os.path.join(data_root, "odd")
    first = invoicing.invoice_lines_job(spark, small)
    assert invoicing.published_lines(spark, small).inputFiles() == first.inputFiles()
    second = invoicing.invoice_lines_job(spark, small)
    assert invoicing.published_lines(spark, small).inputFiles() == second.inputFiles()
    assert second.inputFiles() != first.inputFiles() and second.count() == first.count()
    other = invoicing.published_lines(spark, odd)
    assert other.count() == sum(
        spark.read.parquet(f"{odd}/{name}.parquet").count() for name in ("invoice_items", "special_items"))


def test_summaries_read_the_lifecycle_table_of_their_own_folder(spark, data_root):
    from crewlens.plans import funnel

    small, odd = os.path.join(data_root, "sf0.001"), os.path.join(data_root, "odd")
    first = funnel.contributor_lifecycle_job(spark, small)
    assert funnel.published_lifecycle(spark, small).inputFiles() == first.inputFiles()
    assert funnel.published_lifecycle(spark, odd).inputFiles() != first.inputFiles()


def test_replica_with_missing_rows_is_not_published(spark):
    from crewlens.plans.incremental import RowCountMismatch, replicate_keyed

    root = tempfile.mkdtemp() + "/replica"
    replicate_keyed(spark, spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string"), root)
    # A full load without id 1: the replica keeps that row, so the counts differ.
    with pytest.raises(RowCountMismatch):
        replicate_keyed(spark, spark.createDataFrame([(2, "c")], "id int, v string"), root)
    current = read_loads(spark, root, ["row_key"])
    assert sorted((r["id"], r["v"]) for r in current.collect()) == [(1, "a"), (2, "b")]


def test_reload_changes_nothing_and_readers_keep_their_rows(spark):
    root = tempfile.mkdtemp() + "/t"
    first = upsert_load(spark, root, spark.range(50).selectExpr("id", "'a' AS v"), ["id"])
    assert _rows(upsert_load(spark, root, spark.range(50).selectExpr("id", "'a' AS v"), ["id"])) == _rows(first)
    upsert_load(spark, root, spark.createDataFrame([(3, "z")], "id bigint, v string"), ["id"])
    assert (3, "a") in _rows(first) and (3, "z") in _rows(read_loads(spark, root, ["id"]))


def test_ip_quality_reload_is_idempotent_and_changes_only_batch_ids(spark, data_root):
    from crewlens.plans import fraud
    from crewlens.sources.tables import Tables

    raw = Tables(spark, os.path.join(data_root, "sf0.001")).ip_quality
    root = tempfile.mkdtemp() + "/history"
    first = {r["id"]: tuple(r) for r in fraud.ingest_ip_quality(spark, raw, root).collect()}
    second = {r["id"]: tuple(r) for r in fraud.ingest_ip_quality(spark, raw, root).collect()}
    assert first == second
    one = raw.orderBy("id").limit(1).withColumn("created_at", F.lit("2099/01/01 00:00:00")) \
        .withColumn("fraud_score", F.lit(77))
    changed_id = one.first()["id"]
    third = {r["id"]: tuple(r) for r in fraud.ingest_ip_quality(spark, one, root).collect()}
    assert set(third) == set(first)
    assert [i for i in first if first[i] != third[i]] == [changed_id]
    assert third[changed_id][9] == 77


def test_loads_accept_empty_first_batch(spark):
    root = tempfile.mkdtemp() + "/t"
    empty = upsert_load(spark, root, spark.createDataFrame([], "id bigint, v string"), ["id"])
    assert empty.count() == 0 and empty.columns == ["id", "v"]
    assert upsert_load(spark, root, spark.createDataFrame([(1, "a")], "id bigint, v string"), ["id"]).count() == 1


def test_a_repeated_load_replaces_itself(spark):
    root = tempfile.mkdtemp() + "/t"
    write_load(spark.createDataFrame([(1, "a"), (2, "a")], "id int, v string"), root, 0)
    for value in ("half", "b"):
        write_load(spark.createDataFrame([(2, value)], "id int, v string"), root, 1)
    assert _rows(read_loads(spark, root, ["id"])) == [(1, "a"), (2, "b")]


def test_write_clustered_spreads_a_hot_key(spark):
    from crewlens.sources.loads import write_clustered

    rows = [(dt.date(2024, 1, 1), i % 50, i) for i in range(3000)]   # one hot day
    rows += [(dt.date(2024, 1, 2 + i % 20), i % 7, i) for i in range(300)]
    df = spark.createDataFrame(rows, "d date, project_id int, n int")
    path = tempfile.mkdtemp() + "/t"
    write_clustered(df, path, ["d"], ["project_id"], partitions=8)
    back = spark.read.parquet(path)
    assert back.count() == 3300
    files = [f for f in os.listdir(path) if f.endswith(".parquet")]
    hot_files = (back.where("d = DATE'2024-01-01'").select(F.input_file_name())
                 .distinct().count())
    assert len(files) > 1 and hot_files > 1


def test_reference_dimensions_are_stored_as_tables(spark, data_root, tmp_path):
    from crewlens.plans.dimensions import reference_dimensions_job
    from crewlens.sources.loads import TableSet

    root = str(tmp_path / "dimensions")
    counts = {r["dimension"]: r["count"] for r in reference_dimensions_job(
        spark, os.path.join(data_root, "sf0.001"), target_root=root).groupBy("dimension").count().collect()}
    assert len(counts) == 4
    assert {name: TableSet(spark, root).read(name).count() for name in counts} == counts


def test_last_access_outlives_the_log(spark, tmp_path):
    from crewlens.plans.roster import last_table_access_job

    schema = "id int, user_id int, type string, date_created timestamp_ntz"
    logs = [[(1, 1, "LOGIN", D(2024, 1, 1)), (2, 1, "LOGIN", D(2024, 1, 3)), (3, 2, "LOGOUT", D(2024, 1, 2))],
            [(4, 1, "LOGIN", D(2024, 2, 1)), (5, None, "LOGIN", D(2024, 2, 2))]]
    for n, rows in enumerate(logs):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{n}/activity_log.parquet")
        found = last_table_access_job(spark, f"{tmp_path}/{n}", str(tmp_path / "history"))
    assert {r["access_key"]: r["last_access"] for r in found.collect()} == {"LOGIN-1": D(2024, 2, 1), "LOGOUT-2": D(2024, 1, 2)}
