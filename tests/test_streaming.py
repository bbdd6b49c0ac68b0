"""Streaming jobs over a landing folder the test fills file by file, out of
order and with late rows; results must equal the batch answer, and a restart
from the checkpoint must neither lose nor double-count rows.  All rows here are
made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import random
import tempfile

import pytest

from crewlens.session import checkpoint_root
from crewlens.streaming.account_status import account_status_stream_job, current_status, start_account_status_stream
from crewlens.streaming.ip_quality import ip_history, start_ip_quality_stream
from crewlens.streaming.logins import (hourly_report, login_stream_hourly_job, per_user_hour_counts,
                                        start_login_stream)
from crewlens.streaming.takeover import account_takeover_alerts_job, current_alerts, start_takeover_stream
from crewlens.sources.loads import read_loads
from crewlens.plans.fraud import latest_delivery, parse_ip_quality

D = dt.datetime


def _land(spark, rows, schema, folder, pieces):
    """Write ``rows`` as several files into ``folder``; return the file folders."""
    chunk = (len(rows) + pieces - 1) // pieces
    paths = []
    for i in range(pieces):
        part = rows[i * chunk:(i + 1) * chunk]
        path = f"{folder}/part_{i:03d}"
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stream(spark, folder, schema):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


ACTIVITY = "id bigint, user_id bigint, type string, login_result string, ip_address string, date_created timestamp_ntz"


def test_login_stream_matches_batch_and_survives_restart(spark):
    rng = random.Random(11)
    rows = []
    for i in range(300):
        t = D(2024, 5, 1) + dt.timedelta(minutes=rng.randint(0, 60 * 30))
        user = rng.choice([1, 2, 3, None])
        rows.append((i, user, rng.choice(["LOGIN", "LOGIN", "LOGOUT"]),
                     rng.choice(["SUCCESS", "FAILURE", None]), "10.0.0.1", t))
    rng.shuffle(rows)  # arrival order differs from event time: late rows
    work = tempfile.mkdtemp()
    landing = f"{work}/landing"
    _land(spark, rows[:200], ACTIVITY, landing, 4)
    q = start_login_stream(spark, _stream(spark, landing, ACTIVITY), f"{work}/state", f"{work}/ck")
    q.awaitTermination()
    _land(spark, rows[200:], ACTIVITY, f"{landing}/late", 2)
    for _ in range(2):
        q = start_login_stream(spark, _stream(spark, landing, ACTIVITY), f"{work}/state",
                               f"{work}/ck")
        q.awaitTermination()
    state = read_loads(spark, f"{work}/state", ["hour", "login_result", "user_id"])
    batch = spark.createDataFrame(rows, ACTIVITY)
    assert _rows(hourly_report(state)) == _rows(hourly_report(per_user_hour_counts(batch)))


def _failed_runs(rows, least=3):
    """Runs of failed attempts by going through each user's attempts in order."""
    out, run = [], []

    def close(succeeded_at):
        if len(run) >= least:
            out.append((run[0][1], run[0][0], run[0][5], run[-1][5], len(run),
                        len({r[4].strip() for r in run if r[4]}), succeeded_at))
        run.clear()

    kept = [r for r in rows if r[2] == "LOGIN" and r[1] is not None and r[3] is not None]
    for row in sorted(kept, key=lambda r: (r[1], r[5], r[0])):
        if run and run[-1][1] != row[1]:
            close(None)
        if row[3] == "SUCCESS":
            close(row[5])
        else:
            run.append(row)
    close(None)
    return sorted(out, key=str)


def test_takeover_alerts_follow_late_rows_and_survive_restart(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice([1, 1, 1, 2, 3, None]), rng.choice(["LOGIN"] * 5 + ["LOGOUT"]),
             rng.choice(["FAILURE"] * 6 + ["SUCCESS", "success", None]), rng.choice(["10.0.0.1", "10.0.0.1 ", "10.0.0.2", None]),
             D(2024, 5, 1) + dt.timedelta(hours=rng.randint(0, 24 * 20))) for i in range(240)]
    work = tempfile.mkdtemp()
    for n, part in enumerate((rows[:120], rows[120:200], rows[200:])):
        _land(spark, part, ACTIVITY, f"{work}/landing/{n}", 1)
        start_takeover_stream(spark, _stream(spark, f"{work}/landing", ACTIVITY), work, f"{work}/ck").awaitTermination()
        seen = rows[:(120, 200, 240)[n]]
        assert _rows(current_alerts(spark, work)) == _failed_runs(seen)
    assert len(_failed_runs(rows)) > 5


STATUS = "id bigint, user_id bigint, type string, date_created timestamp_ntz"


def test_account_status_stream_applies_late_rows_by_event_time(spark):
    rows = [(1, 1, "REGISTERED", D(2024, 1, 1)), (2, 1, "ACTIVE", D(2024, 1, 5)),
            (3, 2, "ACTIVE", D(2024, 1, 2)),
            # arrives later but happened earlier: must not replace ACTIVE
            (4, 1, "ON_HOLD", D(2024, 1, 3)),
            (5, 2, "TERMINATED", D(2024, 2, 1)), (6, 2, "TERMINATED", D(2024, 2, 1))]
    work = tempfile.mkdtemp()
    _land(spark, rows, STATUS, f"{work}/landing", 3)
    for _ in range(2):
        q = start_account_status_stream(spark, _stream(spark, f"{work}/landing", STATUS),
                                        f"{work}/table", f"{work}/ck")
        q.awaitTermination()
    got = _rows(read_loads(spark, f"{work}/table", ["user_id"])
                .select("user_id", "status", "since", "changes"))
    assert got == [(1, "ACTIVE", D(2024, 1, 5), 3), (2, "TERMINATED", D(2024, 2, 1), 3)]
    batch = _rows(current_status(spark.createDataFrame(rows, STATUS)))
    assert got == batch


IPQ = ("id bigint, login_id bigint, user_id bigint, ip_address string, country_code string, "
       "created_at string, login_at string, latitude double, longitude double, fraud_score int, "
       "vpn boolean, active_vpn boolean, tor boolean, proxy boolean, bot_status boolean")


def test_ip_quality_stream_keeps_latest_delivery_whatever_the_order(spark):
    def row(i, created, score):
        return (i, 100 + i, 7, "10.0.0.1", "US", created, "2024/01/01 00:00:00", 1.0, 2.0,
                score, False, False, False, False, None)

    rows = [row(1, "2024/01/02 00:00:00", 90), row(2, "2024/01/01 00:00:00", 10),
            row(1, "2024/01/01 00:00:00", 50),        # older delivery arriving later
            row(2, "N/A", 99), row(3, "2024-01-01T00:00:00Z", 5)]
    work = tempfile.mkdtemp()
    _land(spark, rows, IPQ, f"{work}/landing", 5)
    for _ in range(2):
        q = start_ip_quality_stream(spark, _stream(spark, f"{work}/landing", IPQ),
                                    f"{work}/history", f"{work}/ck")
        q.awaitTermination()
    got = {r["id"]: r["fraud_score"] for r in
           ip_history(spark, f"{work}/history").collect()}
    assert got == {1: 90, 2: 10, 3: 5}
    batch = {r["id"]: r["fraud_score"] for r in
             latest_delivery(parse_ip_quality(spark.createDataFrame(rows, IPQ))).collect()}
    assert got == batch


def test_stream_table_reads_folder_and_single_file_tables(spark):
    from crewlens.streaming.sources import stream_table

    base = tempfile.mkdtemp()
    rows = [(1, 1, "ACTIVE", D(2024, 1, 1)), (2, 1, "ON_HOLD", D(2024, 1, 2))]
    spark.createDataFrame(rows, STATUS).coalesce(1).write.parquet(f"{base}/status_changes.parquet")
    single = tempfile.mkdtemp()
    import shutil

    part = glob.glob(f"{base}/status_changes.parquet/part-*.parquet")[0]
    shutil.copy(part, f"{single}/status_changes.parquet")
    for folder in (base, single):
        got = []
        q = (stream_table(spark, folder, "status_changes", 1).writeStream
             .foreachBatch(lambda df, _: got.extend(r["id"] for r in df.collect()))
             .option("checkpointLocation", tempfile.mkdtemp() + "/ck")
             .trigger(availableNow=True).start())
        q.awaitTermination()
        assert sorted(got) == [1, 2], folder


@pytest.mark.parametrize("job, table", [
    (account_takeover_alerts_job, "activity_log"),
    (login_stream_hourly_job, "activity_log"),
    (account_status_stream_job, "status_changes"),
])
def test_many_small_files_do_not_take_many_micro_batches(spark, job, table):
    schema = STATUS if table == "status_changes" else ACTIVITY
    rows = [(i, 1, "ACTIVE", D(2024, 1, 1)) if table == "status_changes" else
            (i, 1, "LOGIN", "FAILURE", "10.0.0.1", D(2024, 1, 1)) for i in range(6)]
    base = tempfile.mkdtemp()
    spark.createDataFrame(rows, schema).repartition(6, "id").write.option("maxRecordsPerFile", 1).parquet(
        f"{base}/{table}.parquet")
    commits = f"{checkpoint_root(spark)}/crewlens/*/checkpoint/commits/[0-9]*"
    before = set(glob.glob(commits))
    assert job(spark, base).count() == 1
    assert len(set(glob.glob(commits)) - before) == 1
