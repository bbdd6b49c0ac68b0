"""Streaming hourly login counts per result, tolerant of late and unordered rows.

A stored table keeps one running count per (hour, result, user); each micro-batch
adds its logins to the counts of its keys, and the report sums that table.  No row
is ever dropped for lateness.  The counts are nearly as many as the logins, too many
to hold in the executors' memory between micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.session import new_work_dir
from crewlens.sources.loads import load_numbers, read_loads, write_load
from crewlens.streaming.sources import stream_backlog

KEYS = ["hour", "login_result", "user_id"]


def hour_of(c) -> "F.Column":
    """Wall-clock hour of a ``timestamp_ntz`` (no time-zone conversion)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.make_timestamp_ntz(F.year(col), F.month(col), F.dayofmonth(col), F.hour(col),
                                F.lit(0), F.lit(0))


def per_user_hour_counts(activity: DataFrame) -> DataFrame:
    """Logins per (hour, result, user); works on a stream or a table."""
    return (activity.where(F.col("type") == "LOGIN")
            .select(hour_of("date_created").alias("hour"), "login_result", "user_id")
            .groupBy(*KEYS).agg(F.count(F.lit(1)).alias("logins")))


def hourly_report(per_user: DataFrame) -> DataFrame:
    """Final report from per-user counts: logins and distinct non-NULL users."""
    return per_user.groupBy("hour", "login_result").agg(
        F.sum("logins").cast("long").alias("logins"),
        F.count("user_id").alias("users"))


def start_login_stream(spark: SparkSession, stream: DataFrame, state_root: str,
                       checkpoint: str, available_now: bool = True):
    """Start the stream; every micro-batch adds its logins to the stored counts of its keys."""
    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        counts = per_user_hour_counts(batch).select(*KEYS, "logins", F.lit(None).cast("int").alias("load"))
        if any(load < batch_id for load in load_numbers(spark, state_root)):
            # A batch that is repeated after a stop must not count what it wrote before.
            stored = spark.read.parquet(state_root).where(F.col("load") < batch_id).select(*KEYS, "logins", "load")
            before = F.max_by("logins", "load")
            counts = (counts.unionByName(stored).groupBy(*KEYS)
                      .agg(F.sum(F.when(F.col("load").isNull(), F.col("logins"))).alias("new"), before.alias("before"))
                      .where("new is not null")
                      .withColumn("logins", F.col("new") + F.coalesce("before", F.lit(0))))
        write_load(counts.select(*KEYS, "logins").hint("rebalance"), state_root, batch_id)

    writer = stream.writeStream.foreachBatch(upsert_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def login_stream_hourly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the stream over the activity log until it has caught up and return
    the hourly report; a later run with the same folders resumes from the
    checkpoint."""
    work = new_work_dir(spark, "login_stream_hourly")
    q = start_login_stream(spark, stream_backlog(spark, tables_dir, "activity_log"),
                           f"{work}/state", f"{work}/checkpoint")
    q.awaitTermination()
    state = read_loads(spark, f"{work}/state", KEYS)
    if state is None:
        state = spark.createDataFrame([], "hour timestamp_ntz, login_result string, "
                                          "user_id bigint, logins bigint")
    return hourly_report(state)


LOGIN_STREAM_HOURLY_SQL = """
SELECT date_trunc('hour', date_created) AS hour, login_result, COUNT(*) AS logins,
       COUNT(DISTINCT user_id) AS users
FROM activity_log WHERE type = 'LOGIN' GROUP BY 1, 2
"""
