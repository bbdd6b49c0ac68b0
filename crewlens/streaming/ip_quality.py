"""Streaming upsert of the IP reputation feed into its history table.

Each micro-batch is parsed, reduced to one row per delivery id and added to the
history, where the row with the later parsed ``created_at`` counts whatever the
arrival order.  Replaying a batch after a failure yields the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crewlens.plans.fraud import latest_delivery, parse_ip_quality
from crewlens.session import new_work_dir
from crewlens.sources.loads import read_loads, write_load
from crewlens.sources.tables import read_table
from crewlens.streaming.sources import stream_backlog

STREAM_COLUMNS = ["id", "login_id", "user_id", "created_at", "login_at", "fraud_score", "vpn",
                  "bot_status"]


def ip_history(spark: SparkSession, history_root: str) -> DataFrame | None:
    """The history: per id, the latest delivery among all loads; None before the first."""
    return read_loads(spark, history_root, ["id"], latest=latest_delivery)


def start_ip_quality_stream(spark: SparkSession, stream: DataFrame, history_root: str,
                            checkpoint: str, available_now: bool = True):
    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        write_load(latest_delivery(parse_ip_quality(batch)), history_root, batch_id)

    writer = (stream.writeStream.foreachBatch(merge_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def ip_quality_stream_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "ip_quality_stream")
    q = start_ip_quality_stream(spark, stream_backlog(spark, tables_dir, "ip_quality"),
                                f"{work}/history", f"{work}/checkpoint")
    q.awaitTermination()
    history = ip_history(spark, f"{work}/history")
    if history is None:  # the feed holds no rows
        history = parse_ip_quality(read_table(spark, tables_dir, "ip_quality")).limit(0)
    return history.select(*STREAM_COLUMNS)


def _oracle() -> str:
    from crewlens.plans.fraud import IP_CURRENT_SQL

    return ("SELECT id, login_id, user_id, created_at, login_at, fraud_score, vpn, bot_status "
            f"FROM ({IP_CURRENT_SQL})")


IP_QUALITY_STREAM_UPSERT_SQL = _oracle()
