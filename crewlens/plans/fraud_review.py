"""The ranked worklist of open accounts with fraud signals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crewlens.functions.dates import as_datetime
from crewlens.plans.common import DEFAULT_AS_OF, MALICIOUS, scratch_table
from crewlens.plans.fraud import (ENRICHED_LOGINS_SQL, IMPOSSIBLE_TRAVEL_SQL, IP_RISK_SQL,
                                  SHARED_IP_PAIRS_SQL, current_ip_quality, enriched_logins,
                                  impossible_travel, ip_risk)
from crewlens.plans.invoicing import INVOICE_EXPOSURE_SQL, invoice_exposure
from crewlens.sources.tables import Tables

FLAGS = ("ip_country_mismatch", "high_risk_country", "half_ips_malicious", "impossible_travel",
         "revoked_for_fraud")


def malicious_ip_users(logins: DataFrame, activity: DataFrame, contributors: DataFrame) -> DataFrame:
    """Contributors at least half of whose recent IPs were also used by another
    account that was closed for fraud.

    Each IP is reduced to the number of such accounts and one of them, so no
    pairs of users are formed, however many share an IP.
    """
    closed = contributors.where(F.col("termination_reason") == MALICIOUS).select(
        F.col("id").alias("user_id"))
    per_ip = (activity.where(F.col("ip_address").isNotNull()).select("user_id", "ip_address")
              .join(closed, on="user_id", how="left_semi").distinct()
              .groupBy("ip_address").agg(F.count(F.lit(1)).alias("closed_users"),
                                         F.min("user_id").alias("closed_user")))
    shared = F.coalesce((F.col("closed_users") > 1) | (F.col("closed_user") != F.col("user_id")),
                        F.lit(False))
    return (logins.select("user_id", "ip_address").distinct()
            .join(per_ip, on="ip_address", how="left")
            .groupBy("user_id").agg(F.count_if(shared).alias("bad"), F.count(F.lit(1)).alias("ips"))
            .where(F.col("bad") * 2 >= F.col("ips")).select("user_id"))


def flagged_accounts(contributors: DataFrame, logins: DataFrame, activity: DataFrame,
                     travel: DataFrame, memberships: DataFrame, exposure: DataFrame,
                     as_of=DEFAULT_AS_OF, days: int = 45) -> DataFrame:
    """Open accounts with at least one fraud flag, and their invoice amounts of the last days."""
    risk = ip_risk(logins, contributors, as_of).groupBy("user_id").agg(
        F.bool_or(F.col("country_mismatch") == "Country Mismatch").alias("ip_country_mismatch"),
        F.bool_or(F.col("fail") != "").alias("high_risk_country"))

    def flag(users: DataFrame, name: str) -> DataFrame:
        return users.select("user_id").distinct().withColumn(name, F.lit(True))

    since = as_datetime(as_of).date() - dt.timedelta(days=days)
    money = exposure.where(F.col("invoice_date") >= F.lit(since)).groupBy("user_id").agg(
        F.sum("amount").alias("amount"))
    out = contributors.where(F.col("status") != "TERMINATED").select(F.col("id").alias("user_id"))
    for side in (risk,
                 flag(malicious_ip_users(logins, activity, contributors), "half_ips_malicious"),
                 flag(travel, "impossible_travel"),
                 flag(memberships.where(F.col("revoked_reason") == "FRAUD"), "revoked_for_fraud"),
                 money):
        out = out.join(side, on="user_id", how="left")
    flags = [F.coalesce(name, F.lit(False)).alias(name) for name in FLAGS]
    out = out.select("user_id", *flags,
                     F.coalesce("amount", F.lit(0)).cast("decimal(28,2)").alias("amount_45_days"))
    total = sum((F.col(name).cast("int") for name in FLAGS[1:]), F.col(FLAGS[0]).cast("int"))
    return out.withColumn("num_flags", total).where(F.col("num_flags") > 0)


def with_position(spark: SparkSession, df: DataFrame, order: list) -> DataFrame:
    """Number all rows 1, 2, 3... in ``order`` without sorting them in one task.

    Rows are range-partitioned and written with their partition's number; each
    partition is then numbered by itself, after the rows of those before it.
    """
    parts = scratch_table(spark, df.repartitionByRange(*order)
                          .withColumn("part", F.spark_partition_id()), "positions")
    # One row per partition: the unpartitioned window sees a few rows only.
    before = F.coalesce(F.sum("rows").over(Window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    starts = parts.groupBy("part").agg(F.count(F.lit(1)).alias("rows")).select(
        "part", before.alias("before"))
    within = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return parts.withColumn("within", within).join(starts, on="part").select(
        (F.col("before") + F.col("within")).cast("long").alias("position"), *df.columns)


def fraud_review_queue_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Flagged accounts ranked by flags, then money at stake, then user id."""
    t = Tables(spark, tables_dir)
    current = scratch_table(spark, current_ip_quality(spark, tables_dir, as_of), "current_ip_quality")
    logins = scratch_table(spark, enriched_logins(t.activity_log, current, as_of), "enriched_logins")
    flagged = flagged_accounts(t.contributors, logins, t.activity_log, impossible_travel(current),
                               t.memberships, invoice_exposure(t.invoices, t.contributors), as_of)
    order = [F.col("num_flags").desc(), F.col("amount_45_days").desc(), F.col("user_id")]
    return with_position(spark, flagged, order).select(
        "position", "user_id", "num_flags", *FLAGS, "amount_45_days")


# --- DuckDB statement of the same result, for tests ----------------------------------

FRAUD_REVIEW_QUEUE_SQL = f"""
WITH risk AS ({IP_RISK_SQL}), logins AS ({ENRICHED_LOGINS_SQL}), pairs AS ({SHARED_IP_PAIRS_SQL}),
travel AS ({IMPOSSIBLE_TRAVEL_SQL}), exposure AS ({INVOICE_EXPOSURE_SQL}),
ips AS (SELECT DISTINCT user_id, ip_address FROM logins),
half AS (
  SELECT user_id FROM ips GROUP BY user_id
  HAVING 2 * COUNT(*) FILTER ((user_id, ip_address) IN (
    SELECT (user_id, ip_address) FROM pairs WHERE matched_status = 'TERMINATED')) >= COUNT(*)
), f AS (
  SELECT id AS user_id,
    id IN (SELECT user_id FROM risk WHERE country_mismatch = 'Country Mismatch') AS ip_country_mismatch,
    id IN (SELECT user_id FROM risk WHERE fail <> '') AS high_risk_country,
    id IN (SELECT user_id FROM half) AS half_ips_malicious,
    id IN (SELECT user_id FROM travel) AS impossible_travel,
    id IN (SELECT user_id FROM memberships WHERE revoked_reason = 'FRAUD' AND user_id IS NOT NULL)
      AS revoked_for_fraud,
    COALESCE((SELECT SUM(amount) FROM exposure e WHERE e.user_id = c.id
              AND e.invoice_date >= DATE '2025-01-01' - 45), 0) AS amount_45_days
  FROM contributors c WHERE status <> 'TERMINATED'
), n AS (
  SELECT *, ip_country_mismatch::INT + high_risk_country::INT + half_ips_malicious::INT
            + impossible_travel::INT + revoked_for_fraud::INT AS num_flags FROM f
)
SELECT row_number() OVER (ORDER BY num_flags DESC, amount_45_days DESC, user_id) AS position, user_id,
       num_flags, ip_country_mismatch, high_risk_country, half_ips_malicious, impossible_travel,
       revoked_for_fraud, amount_45_days
FROM n WHERE num_flags > 0
"""
