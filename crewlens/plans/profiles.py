"""The 360-degree contributor profile: one wide row per contributor.

Every satellite (logins, IP reputation, IP review roll-up, invoices,
memberships) is first reduced to one row per contributor and then left-joined
on the contributor id, so no join can multiply rows and all of them share the
same hash partitioning by id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.functions.dates import as_datetime, minus_months, ts_literal
from crewlens.plans.common import DEFAULT_AS_OF, MALICIOUS, scratch_table
from crewlens.plans.fraud import current_ip_quality, enriched_logins, ip_risk
from crewlens.plans.funnel import normalized_country
from crewlens.session import new_work_dir
from crewlens.sources.loads import write_clustered
from crewlens.sources.tables import Tables


def user_profiles(contributors: DataFrame, activity: DataFrame, logins: DataFrame,
                  ip_current: DataFrame, invoices: DataFrame, memberships: DataFrame,
                  rates: DataFrame, as_of=DEFAULT_AS_OF, days: int = 45) -> DataFrame:
    """One row per contributor with demographics, last login, recent logins and
    IPs, IP reputation and review roll-up, recent paid amounts, memberships and
    the pay rate added last.

    ``logins`` are the enriched logins of the last ``days`` days.
    """
    run = as_datetime(as_of)
    since_login = minus_months(run, 6)
    since_days = dt.datetime.combine(run.date() - dt.timedelta(days=days), dt.time())

    recent = logins.groupBy("user_id").agg(
        F.count(F.lit(1)).alias(f"activity_{days}d"),
        F.count_distinct("ip_address").alias(f"distinct_ips_{days}d"),
        F.count_distinct(F.when(F.col("ip_country_code") != "", F.col("ip_country_code")))
        .alias(f"ip_countries_{days}d"))
    last_login = (activity.where((F.col("type") == "LOGIN") & F.col("user_id").isNotNull()
                                 & (F.col("date_created") >= ts_literal(since_login)))
                  .groupBy("user_id").agg(F.max("date_created").alias("last_login")))
    risk = ip_risk(logins, contributors, run).groupBy("user_id").agg(
        F.count_if(F.col("fail") != "").alias("ip_fail_combinations"),
        F.count_if(F.col("review") != "").alias("ip_review_combinations"),
        F.bool_or("recent_bot").alias("recent_bot"))
    reputation = ip_current.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.max("fraud_score").alias("max_fraud_score"),
        F.avg("fraud_score").alias("mean_fraud_score"),
        F.count_if(F.col("vpn")).alias("vpn_logins"),
        F.count_if(F.col("proxy")).alias("proxy_logins"))
    paid = invoices.where((F.col("status") == "PAID")
                          & (F.col("date_created") >= ts_literal(since_days))).groupBy("user_id").agg(
        F.count(F.lit(1)).alias(f"paid_invoices_{days}d"),
        F.sum("amount_paid").cast("decimal(28,2)").alias(f"paid_amount_{days}d"))
    mships = memberships.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("memberships"),
        F.count_if(F.col("status") == "ACTIVE").alias("active_memberships"),
        F.max("date_updated").alias("last_membership_update"))
    pay = rates.where(F.col("effective_rate").isNotNull()).groupBy("user_id").agg(
        F.max_by("effective_rate", F.struct("id", "effective_rate")).alias("pay_rate"))
    base = contributors.select(
        F.col("id").alias("user_id"), "status", normalized_country("country").alias("country"),
        "tenant_id", "campaign_id", "primary_locale",
        F.substring("primary_locale", 1, 3).alias("language"),
        F.substring("primary_locale", 5, 3).alias("dialect"),
        (F.col("termination_reason") == MALICIOUS).alias("terminated_malicious"),
        "first_hired_date", "date_created", "date_updated")
    out = base
    for side in (last_login, recent, risk, reputation, paid, mships, pay):
        out = out.join(side, on="user_id", how="left")
    zero_fill = [f"activity_{days}d", f"distinct_ips_{days}d", f"ip_countries_{days}d",
                 "ip_fail_combinations", "ip_review_combinations", "vpn_logins", "proxy_logins",
                 f"paid_invoices_{days}d", "memberships", "active_memberships"]
    return out.fillna(0, subset=zero_fill).withColumn(
        "recent_bot", F.coalesce(F.col("recent_bot"), F.lit(False)))


def user_profiles_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Build the profiles and write them distributed by creation date, sorted by id."""
    t = Tables(spark, tables_dir)
    # Both are read by several parts of the profile: parse and join them once.
    current = scratch_table(spark, current_ip_quality(spark, tables_dir, as_of), "current_ip_quality")
    logins = scratch_table(spark, enriched_logins(t.activity_log, current, as_of), "enriched_logins")
    profiles = user_profiles(t.contributors, t.activity_log, logins, current, t.invoices,
                             t.memberships, t.rates, as_of)
    path = new_work_dir(spark, "user_profiles")
    write_clustered(profiles, path, ["date_created"], ["date_created", "user_id"])
    return spark.read.parquet(path)


def _profiles_sql() -> str:
    from crewlens.plans.fraud import ENRICHED_LOGINS_SQL, IP_CURRENT_SQL, IP_RISK_SQL

    return f"""
WITH logins AS ({ENRICHED_LOGINS_SQL}), risk AS ({IP_RISK_SQL}), cur AS ({IP_CURRENT_SQL}),
recent AS (
  SELECT user_id, COUNT(*) AS activity_45d, COUNT(DISTINCT ip_address) AS distinct_ips_45d,
         COUNT(DISTINCT CASE WHEN ip_country_code <> '' THEN ip_country_code END) AS ip_countries_45d
  FROM logins GROUP BY 1
), ll AS (
  SELECT user_id, MAX(date_created) AS last_login FROM activity_log
  WHERE type = 'LOGIN' AND user_id IS NOT NULL AND date_created >= TIMESTAMP '2024-07-01 00:00:00' GROUP BY 1
), rk AS (
  SELECT user_id, COUNT(*) FILTER (WHERE fail <> '') AS ip_fail_combinations,
         COUNT(*) FILTER (WHERE review <> '') AS ip_review_combinations, bool_or(recent_bot) AS recent_bot
  FROM risk GROUP BY 1
), rep AS (
  SELECT user_id, MAX(fraud_score) AS max_fraud_score, AVG(fraud_score) AS mean_fraud_score,
         COUNT(*) FILTER (WHERE vpn) AS vpn_logins, COUNT(*) FILTER (WHERE proxy) AS proxy_logins
  FROM cur WHERE user_id IS NOT NULL GROUP BY 1
), paid AS (
  SELECT user_id, COUNT(*) AS paid_invoices_45d, CAST(SUM(amount_paid) AS DECIMAL(28,2)) AS paid_amount_45d
  FROM invoices WHERE status = 'PAID' AND date_created >= TIMESTAMP '2024-11-17 00:00:00' GROUP BY 1
), ms AS (
  SELECT user_id, COUNT(*) AS memberships, COUNT(*) FILTER (WHERE status = 'ACTIVE') AS active_memberships,
         MAX(date_updated) AS last_membership_update
  FROM memberships GROUP BY 1
), pay AS (
  SELECT user_id, arg_max(effective_rate, (id, effective_rate)) AS pay_rate
  FROM rates WHERE effective_rate IS NOT NULL GROUP BY 1
)
SELECT c.id AS user_id, c.status,
       CASE WHEN regexp_full_match(upper(trim(c.country)), '[A-Z]{{2}}') THEN upper(trim(c.country)) END AS country,
       c.tenant_id, c.campaign_id, c.primary_locale, substring(c.primary_locale, 1, 3) AS language,
       substring(c.primary_locale, 5, 3) AS dialect,
       c.termination_reason = 'MALICIOUSNESS' AS terminated_malicious, c.first_hired_date,
       c.date_created, c.date_updated, ll.last_login,
       COALESCE(recent.activity_45d, 0) AS activity_45d, COALESCE(recent.distinct_ips_45d, 0) AS distinct_ips_45d,
       COALESCE(recent.ip_countries_45d, 0) AS ip_countries_45d,
       COALESCE(rk.ip_fail_combinations, 0) AS ip_fail_combinations,
       COALESCE(rk.ip_review_combinations, 0) AS ip_review_combinations,
       COALESCE(rk.recent_bot, FALSE) AS recent_bot, rep.max_fraud_score, rep.mean_fraud_score,
       COALESCE(rep.vpn_logins, 0) AS vpn_logins, COALESCE(rep.proxy_logins, 0) AS proxy_logins,
       COALESCE(paid.paid_invoices_45d, 0) AS paid_invoices_45d, paid.paid_amount_45d,
       COALESCE(ms.memberships, 0) AS memberships, COALESCE(ms.active_memberships, 0) AS active_memberships,
       ms.last_membership_update, pay.pay_rate
FROM contributors c LEFT JOIN ll ON ll.user_id = c.id LEFT JOIN recent ON recent.user_id = c.id
LEFT JOIN rk ON rk.user_id = c.id LEFT JOIN rep ON rep.user_id = c.id
LEFT JOIN paid ON paid.user_id = c.id LEFT JOIN ms ON ms.user_id = c.id
LEFT JOIN pay ON pay.user_id = c.id
"""


USER_PROFILES_SQL = _profiles_sql()
