"""Streaming alerts on accounts whose logins fail several times in a row.

Rows may arrive weeks late and split, join or lengthen runs that were reported
before.  Every micro-batch therefore adds its attempts to a stored log and works out
the alerts of its own users anew; they replace what was known of these users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crewlens.session import new_work_dir
from crewlens.sources.loads import newest_load, read_loads, write_load
from crewlens.streaming.sources import stream_backlog


def login_attempts(activity: DataFrame) -> DataFrame:
    """Logins of known users with a known result."""
    return (activity.where((F.col("type") == "LOGIN") & F.col("user_id").isNotNull()
                           & F.col("login_result").isNotNull())
            .select("id", "user_id", "date_created", "login_result", F.trim("ip_address").alias("ip")))


def takeover_alerts(attempts: DataFrame, min_failures: int = 3) -> DataFrame:
    """One row per unbroken run of at least ``min_failures`` failed attempts of a user.

    A run lies between two successes, which are looked up within the day first and
    then in a summary with one row per user and day, so a very busy account
    is spread over many tasks.
    """
    success = F.when(F.col("login_result") == "SUCCESS", F.struct("date_created", "id"))
    rows = attempts.withColumn("day", F.to_date("date_created")).withColumn("success", success)
    by_day = Window.partitionBy("user_id")
    past, future = (by_day.orderBy(o).rowsBetween(Window.unboundedPreceding, -1)
                    for o in (F.col("day"), F.col("day").desc()))
    days = (rows.groupBy("user_id", "day").agg(F.min("success").alias("first"), F.max("success").alias("last"))
            .select("user_id", "day", F.last("last", True).over(past).alias("day_before"),
                    F.last("first", True).over(future).alias("day_after")))
    within = Window.partitionBy("user_id", "day")
    runs = (rows.withColumn("before", F.last("success", True).over(within.orderBy("date_created", "id")))
            .withColumn("after", F.last("success", True).over(
                within.orderBy(F.col("date_created").desc(), F.col("id").desc())))
            .where("success is null").join(days, ["user_id", "day"])
            .groupBy("user_id", F.coalesce("before", "day_before").alias("since"))
            .agg(F.min(F.struct("date_created", "id")).alias("first"), F.max("date_created").alias("last_failure_at"),
                 F.count(F.lit(1)).alias("failures"), F.count_distinct("ip").alias("ip_addresses"),
                 F.min(F.coalesce("after", "day_after")).alias("next")))
    return runs.where(F.col("failures") >= min_failures).select(
        "user_id", F.col("first.id").alias("first_attempt_id"), F.col("first.date_created").alias("started_at"),
        "last_failure_at", "failures", "ip_addresses", F.col("next.date_created").alias("succeeded_at"))


ALERTS = ("user_id bigint, first_attempt_id bigint, started_at timestamp_ntz, last_failure_at timestamp_ntz, "
          "failures bigint, ip_addresses bigint, succeeded_at timestamp_ntz")
#: Parts of the log of attempts; a micro-batch reads only those of its users.
USER_PARTS = 256


def current_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts as of the last finished micro-batch."""
    alerts = read_loads(spark, f"{root}/alerts", ["user_id"])
    return spark.createDataFrame([], ALERTS) if alerts is None else alerts.where("first_attempt_id is not null")


def start_takeover_stream(spark: SparkSession, stream: DataFrame, root: str, checkpoint: str,
                          min_failures: int = 3, available_now: bool = True):
    """Start the stream; it keeps the log of attempts and the alerts below ``root``."""
    def update(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("part", F.pmod(F.xxhash64("user_id"), F.lit(USER_PARTS)).cast("int")).persist()
        try:
            parts = [row["part"] for row in batch.select("part").distinct().collect()]
            if not parts:
                return
            write_load(batch.hint("rebalance", "part"), f"{root}/attempts", batch_id, part_by=("part",))
            users = batch.select("user_id").distinct()
            log = spark.read.parquet(f"{root}/attempts").where(F.col("part").isin(parts))
            known = newest_load(log.join(users, "user_id", "left_semi"), ["id"]).drop("part", "load")
            # A user without alerts keeps an empty row, which replaces earlier alerts.
            write_load(users.join(takeover_alerts(known, min_failures), "user_id", "left"), f"{root}/alerts", batch_id)
        finally:
            batch.unpersist()

    writer = login_attempts(stream).writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def account_takeover_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "takeover_alerts")
    start_takeover_stream(spark, stream_backlog(spark, tables_dir, "activity_log"), work,
                          f"{work}/checkpoint").awaitTermination()
    return current_alerts(spark, work)


ACCOUNT_TAKEOVER_ALERTS_SQL = """
WITH attempts AS (
  SELECT id, user_id, date_created, login_result, trim(ip_address) AS ip,
         COUNT(*) FILTER (WHERE login_result = 'SUCCESS') OVER (PARTITION BY user_id ORDER BY date_created, id) AS n
  FROM activity_log WHERE type = 'LOGIN' AND user_id IS NOT NULL AND login_result IS NOT NULL
), runs AS (
  SELECT user_id, n, arg_min(id, (date_created, id)) AS first_attempt_id, MIN(date_created) AS started_at,
         MAX(date_created) AS last_failure_at, COUNT(*) AS failures, COUNT(DISTINCT ip) AS ip_addresses
  FROM attempts WHERE login_result <> 'SUCCESS' GROUP BY user_id, n HAVING COUNT(*) >= 3
)
SELECT r.user_id, first_attempt_id, started_at, last_failure_at, failures, ip_addresses,
       s.date_created AS succeeded_at
FROM runs r LEFT JOIN attempts s ON s.user_id = r.user_id AND s.n = r.n + 1 AND s.login_result = 'SUCCESS'
"""
