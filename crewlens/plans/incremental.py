"""Incremental loads of operational tables: keyed replicas, high-water appends,
upserts since the last update, week-by-week backfills and sharded reads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.functions.dates import as_datetime, ts_literal, week_start
from crewlens.functions.keys import surrogate_key
from crewlens.operators import checks
from crewlens.plans.common import DEFAULT_AS_OF
from crewlens.session import new_work_dir
from crewlens.sources.loads import append_into, backfill_by_period, resume_point, upsert_load
from crewlens.sources.tables import Tables, read_matching

ACTIVITY_COLUMNS = ["id", "user_id", "type", "login_result", "ip_address", "date_created"]


class RowCountMismatch(RuntimeError):
    """A replica's row count differs from its staged source after a full load."""


def keyed_batch(staged: DataFrame, key_cols: list[str], as_of=DEFAULT_AS_OF,
                stamp_offset: dt.timedelta = dt.timedelta(days=10)) -> DataFrame:
    """Staged rows with a surrogate ``row_key`` of the key columns and a load stamp."""
    stamp = as_datetime(as_of) - stamp_offset
    return staged.select(surrogate_key(*key_cols).alias("row_key"), *staged.columns,
                         ts_literal(stamp).alias("loaded_at"))


def replicate_keyed(spark: SparkSession, staged: DataFrame, replica_root: str,
                    key_cols: list[str] | None = None, as_of=DEFAULT_AS_OF,
                    full_load: bool = True) -> DataFrame:
    """Upsert a staged table into its keyed replica.

    After a full load the replica must hold exactly as many rows as the staged
    table; otherwise the load fails and readers keep the previous replica.
    """
    key_cols = key_cols or ["id"]
    batch = keyed_batch(staged, key_cols, as_of)

    def same_rowcount(replica: DataFrame) -> None:
        gap = checks.equal_rowcount(replica, staged, "replica", "staged").first()["failures"]
        if gap:
            raise RowCountMismatch(f"replica and staged row counts differ by {gap}")

    return upsert_load(spark, replica_root, batch, ["row_key"], check=same_rowcount if full_load else None)


def upsert_since_into(spark: SparkSession, batch: DataFrame, target_root: str, keys: list[str],
                      ts: str) -> DataFrame:
    """Merge batch rows updated at or after the target's latest ``ts`` by key."""
    return upsert_load(spark, target_root, batch, keys, since=ts)


def weekly_backfill(spark: SparkSession, source: DataFrame, target: str, ts: str = "date_created",
                    start=None, stop=None, max_slices: int | None = None) -> int:
    """Append ``source`` rows to ``target`` one week slice ``(lo, lo + 7 days]`` at a
    time, partitioned by week, resuming from the target's latest ``ts``.

    The source is read once and stored by day, and every slice reads only its days.
    """
    if start is None or stop is None:
        bounds = source.agg(F.min(ts).alias("lo"), F.max(ts).alias("hi")).first()
        if bounds["lo"] is None:
            return 0
        start = start if start is not None else bounds["lo"] - dt.timedelta(microseconds=1)
        stop = stop if stop is not None else bounds["hi"] + dt.timedelta(microseconds=1)

    days = new_work_dir(spark, "backfill_days")
    (source.where((F.col(ts) > ts_literal(resume_point(spark, target, ts, start))) & (F.col(ts) <= ts_literal(stop)))
     .withColumn("_day", F.to_date(ts)).hint("rebalance", "_day").write.partitionBy("_day").parquet(days))
    stored = spark.read.schema(source.withColumn("_day", F.to_date(ts)).schema).parquet(days)

    def slice_rows(lo, hi):
        rows = stored.where(F.col("_day").between(F.lit(lo.date()), F.lit(hi.date()))
                            & (F.col(ts) > ts_literal(lo)) & (F.col(ts) <= ts_literal(hi)))
        return rows.drop("_day").withColumn("week", week_start(ts, "monday"))

    return backfill_by_period(spark, slice_rows, target, ts, start, stop, "week",
                              partition_column="week", max_slices=max_slices)


# --- entry points --------------------------------------------------------------------


def replicate_keyed_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                        staged_name: str = "memberships",
                        key_cols: list[str] | None = None) -> DataFrame:
    staged = Tables(spark, tables_dir)[staged_name]
    return replicate_keyed(spark, staged, new_work_dir(spark, f"replica_{staged_name}"),
                           key_cols, as_of)


def upsert_memberships_since_job(spark: SparkSession, tables_dir: str,
                                 first_cut=dt.datetime(2024, 7, 1)) -> DataFrame:
    """Load memberships updated before ``first_cut``, then the full table on top."""
    cols = ["id", "user_id", "project_id", "locale_id", "status", "date_updated"]
    source = Tables(spark, tables_dir).memberships.select(*cols)
    root = new_work_dir(spark, "memberships_copy")
    upsert_since_into(spark, source.where(F.col("date_updated") < ts_literal(first_cut)), root,
                      ["id"], "date_updated")
    return upsert_since_into(spark, source, root, ["id"], "date_updated")


def append_new_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the activity log into an empty target twice; the second load adds nothing."""
    source = Tables(spark, tables_dir).activity_log.select(*ACTIVITY_COLUMNS)
    target = new_work_dir(spark, "activity_append")
    append_into(spark, target, source, "date_created")
    return append_into(spark, target, source, "date_created").select(*ACTIVITY_COLUMNS)


def backfill_activity_by_week_job(spark: SparkSession, tables_dir: str,
                                  stop_after: int | None = None) -> DataFrame:
    """Backfill the activity log week by week; with ``stop_after``, stop after so many
    slices and resume from the target's latest timestamp, as a restarted run does."""
    source = Tables(spark, tables_dir).activity_log.select(*ACTIVITY_COLUMNS)
    target = new_work_dir(spark, "activity_backfill")
    bounds = source.agg(F.min("date_created").alias("lo"),
                        F.max("date_created").alias("hi")).first()
    start = bounds["lo"] - dt.timedelta(microseconds=1)
    stop = bounds["hi"] + dt.timedelta(microseconds=1)
    if stop_after is not None:
        weekly_backfill(spark, source, target, start=start, stop=stop, max_slices=stop_after)
    weekly_backfill(spark, source, target, start=start, stop=stop)
    return spark.read.parquet(target).select(*ACTIVITY_COLUMNS)


def read_matching_shards_job(spark: SparkSession, tables_dir: str,
                             pattern: str = "activity_log%", exclude=None) -> DataFrame:
    return read_matching(spark, tables_dir, pattern, exclude, source_column="shard")




# --- DuckDB statements of the same results, for tests -------------------------------

ACTIVITY_ROWS_SQL = "SELECT id, user_id, type, login_result, ip_address, date_created FROM activity_log"
APPEND_NEW_ACTIVITY_SQL = ACTIVITY_ROWS_SQL
BACKFILL_ACTIVITY_BY_WEEK_SQL = ACTIVITY_ROWS_SQL
READ_MATCHING_SHARDS_SQL = ("SELECT 'activity_log' AS shard, id, user_id, type, login_result, "
                            "ip_address, date_created FROM activity_log")
UPSERT_MEMBERSHIPS_SINCE_SQL = ("SELECT id, user_id, project_id, locale_id, status, date_updated "
                                "FROM memberships")
REPLICATE_KEYED_SQL = ("SELECT md5(COALESCE(CAST(id AS VARCHAR), '')) AS row_key, *, "
                       "TIMESTAMP '2024-12-22 00:00:00' AS loaded_at FROM memberships")
