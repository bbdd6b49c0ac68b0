"""Streaming current account status per contributor from the status log.

A streaming aggregation keeps, per user in Spark's checkpointed state store,
the latest transition by (date_created, id) and the number of transitions, so
a late row changes the status only if it is the latest by event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.session import new_work_dir
from crewlens.sources.loads import read_loads, write_load
from crewlens.streaming.sources import stream_backlog


def current_status(status_log: DataFrame) -> DataFrame:
    """Per user: latest type by (date_created, id), its time, and the row count."""
    tie = F.coalesce(F.col("type"), F.lit(""))
    latest = F.max_by(F.struct("type", "date_created"), F.struct("date_created", "id", tie))
    return (status_log.groupBy("user_id")
            .agg(latest.alias("w"), F.count(F.lit(1)).alias("changes"))
            .select("user_id", F.col("w.type").alias("status"),
                    F.col("w.date_created").alias("since"), "changes"))


def start_account_status_stream(spark: SparkSession, stream: DataFrame, table_root: str,
                                checkpoint: str, available_now: bool = True):
    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        write_load(batch.hint("rebalance"), table_root, batch_id)

    writer = (current_status(stream).writeStream.outputMode("update")
              .foreachBatch(upsert_batch).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def account_status_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "account_status_stream")
    q = start_account_status_stream(spark, stream_backlog(spark, tables_dir, "status_changes"),
                                    f"{work}/table", f"{work}/checkpoint")
    q.awaitTermination()
    found = read_loads(spark, f"{work}/table", ["user_id"])
    if found is None:
        found = spark.createDataFrame([], "user_id bigint, status string, since timestamp_ntz, changes bigint")
    return found.select("user_id", "status", "since", "changes")


ACCOUNT_STATUS_STREAM_SQL = """
SELECT user_id, arg_max_null(type, (date_created, id, COALESCE(type, ''))) AS status, MAX(date_created) AS since,
       COUNT(*) AS changes
FROM status_changes GROUP BY user_id
"""
