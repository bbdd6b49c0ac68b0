"""Customer work rosters and contributor languages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.plans.common import DEFAULT_AS_OF
from crewlens.plans.invoicing import weekly_work_hours
from crewlens.plans.recruiting import reachable_users
from crewlens.session import new_work_dir
from crewlens.sources.loads import upsert_load
from crewlens.sources.tables import Tables

# Membership statuses of people who have not worked on the project yet.
ROSTER_EXCLUDED = ("REJECTED", "QUALIFYING", "APPLICATION_RECEIVED")


def work_identity(email, user_id) -> F.Column:
    """A contributor's external identity: the e-mail, trimmed and lower-cased;
    an account without an e-mail is an identity of its own."""
    e = F.lower(F.trim(F.col(email) if isinstance(email, str) else email))
    own = F.concat(F.lit("user:"), (F.col(user_id) if isinstance(user_id, str) else user_id)
                   .cast("string"))
    return F.when(e.isNull() | (e == ""), own).otherwise(e)


def work_roster(weekly_hours: DataFrame, memberships: DataFrame, contributors: DataFrame,
                projects: DataFrame, customers: DataFrame) -> DataFrame:
    """Hours in each contributor and project's latest Saturday-based week, with
    total hours over all weeks per external identity, for the listed ``customers``
    (customer_id).

    Memberships in excluded statuses leave the roster; identities are matched
    by normalised e-mail, so one person's several accounts roll up together.
    """
    proj = projects.select(F.col("id").alias("project_id"), "customer_id",
                           F.col("name").alias("project_name")).join(
        customers.select("customer_id"), on="customer_id", how="left_semi")
    on_roster = (memberships.where(~F.col("status").isin(*ROSTER_EXCLUDED))
                 .select("user_id", "project_id").distinct())
    people = contributors.select(F.col("id").alias("user_id"),
                                 work_identity("email", "id").alias("identity"))
    hours = (weekly_hours.join(on_roster, on=["user_id", "project_id"], how="left_semi")
             .join(proj, on="project_id", how="inner")
             .join(people, on="user_id", how="left")
             .withColumn("identity", F.coalesce(
                 F.col("identity"), F.concat(F.lit("user:"), F.col("user_id").cast("string")))))
    totals = hours.groupBy("identity").agg(F.sum("hours").alias("identity_total_hours"))
    latest = hours.where(F.col("is_latest")).drop("is_latest")
    return latest.join(totals, on="identity", how="left").select(
        "user_id", "identity", "project_id", "project_name", "customer_id", "week_start",
        F.col("hours").alias("latest_week_hours"), "identity_total_hours")


def user_languages(contributors: DataFrame, locales: DataFrame, activity: DataFrame,
                   as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct locale and fluency rows of reachable contributors.

    A contributor's languages are the locales matching the primary locale code
    (like ``eng_USA``); its fluency is recorded as 'primary'.
    """
    reach = reachable_users(contributors, activity, as_of).select("user_id")
    codes = contributors.select(F.col("id").alias("user_id"),
                                F.col("primary_locale").alias("code_3"))
    loc = locales.where(F.col("code_3").isNotNull()).select(
        F.col("id").alias("locale_id"), "code_3", "language", "language_3", "country")
    return (codes.join(reach, on="user_id", how="left_semi")
            .join(loc, on="code_3", how="inner")
            .select("user_id", "locale_id", "language", "country",
                    F.lit("primary").alias("spoken_fluency"),
                    F.lit("primary").alias("written_fluency")).distinct())


def last_table_access(access_log: DataFrame, table_col: str, account_col: str, ts_col: str) -> DataFrame:
    """Latest access per (table, account), keyed by ``table-account``."""
    return (access_log.where(F.col(table_col).isNotNull() & F.col(account_col).isNotNull())
            .groupBy(F.col(table_col).alias("table_name"), F.col(account_col).alias("account"))
            .agg(F.max(ts_col).alias("last_access"))
            .withColumn("access_key", F.concat_ws("-", F.col("table_name").cast("string"),
                                                  F.col("account").cast("string"))))


# --- entry points --------------------------------------------------------------------


def work_roster_job(spark: SparkSession, tables_dir: str, customer_ids=None) -> DataFrame:
    """The roster of the customers named, or of all with an enabled project."""
    t = Tables(spark, tables_dir)
    listed = (F.col("customer_id").isin(*customer_ids) if customer_ids
              else F.col("status") == "ENABLED")
    return work_roster(weekly_work_hours(t.invoice_items, t.rates), t.memberships, t.contributors,
                       t.projects, t.projects.where(listed))


def user_languages_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return user_languages(t.contributors, t.locales, t.activity_log, as_of)


def last_table_access_job(spark: SparkSession, tables_dir: str, history_root: str | None = None) -> DataFrame:
    """Upsert the latest accesses into the history at ``history_root`` and return the history.

    The activity log is read as the access log, its action types as tables and its users as
    accounts.  Accesses that a later log no longer holds stay.  Without ``history_root`` the
    history begins in a fresh folder under the checkpoint root.
    """
    latest = last_table_access(Tables(spark, tables_dir).activity_log, "type", "user_id", "date_created")
    return upsert_load(spark, history_root or new_work_dir(spark, "table_access"), latest, ["access_key"])


# --- DuckDB statements of the same results, for tests -------------------------------

LAST_TABLE_ACCESS_SQL = """
SELECT type AS table_name, user_id AS account, MAX(date_created) AS last_access,
       type || '-' || CAST(user_id AS VARCHAR) AS access_key
FROM activity_log WHERE type IS NOT NULL AND user_id IS NOT NULL GROUP BY type, user_id
"""

USER_LANGUAGES_SQL = """
WITH reach AS (
  SELECT c.id AS user_id FROM contributors c
  JOIN (SELECT user_id FROM activity_log WHERE type = 'LOGIN' AND user_id IS NOT NULL
          AND date_created >= TIMESTAMP '2024-07-01 00:00:00' GROUP BY user_id) l ON l.user_id = c.id
  WHERE c.status IN ('ACTIVE','CONTRACT_PENDING','IN_ACTIVATION_QUEUE','PAYONEER_SETUP',
    'EXPRESS_QUALIFYING','EXPRESS_ACTIVE','SCREENED','REGISTERED','APPLICATION_RECEIVED','ON_HOLD','STAGED')
)
SELECT DISTINCT c.id AS user_id, l.id AS locale_id, l.language, l.country,
       'primary' AS spoken_fluency, 'primary' AS written_fluency
FROM contributors c JOIN locales l ON l.code_3 = c.primary_locale
WHERE c.id IN (SELECT user_id FROM reach) AND l.code_3 IS NOT NULL
"""

WORK_ROSTER_SQL = """
WITH s AS (
  SELECT r.user_id, r.project_id,
         CAST(i.start_date AS DATE) - CAST(((dayofweek(i.start_date) + 1) % 7) AS INTEGER) AS week_start,
         date_diff('minute', i.start_date, i.end_date) AS minutes
  FROM invoice_items i JOIN rates r ON i.user_project_rate_id = r.id
  WHERE i.start_date IS NOT NULL AND i.end_date IS NOT NULL
), w AS (
  SELECT user_id, project_id, week_start, CAST(SUM(minutes) / 60.0 AS DECIMAL(24,6)) AS hours
  FROM s GROUP BY ALL
), wl AS (
  SELECT *, week_start = MAX(week_start) OVER (PARTITION BY user_id, project_id) AS is_latest FROM w
), h AS (
  SELECT wl.*, p.customer_id, p.name AS project_name,
         CASE WHEN c.email IS NULL OR lower(trim(c.email)) = '' THEN 'user:' || CAST(wl.user_id AS VARCHAR)
              ELSE lower(trim(c.email)) END AS identity
  FROM wl JOIN projects p ON p.id = wl.project_id LEFT JOIN contributors c ON c.id = wl.user_id
  WHERE (wl.user_id, wl.project_id) IN (SELECT user_id, project_id FROM memberships
                                        WHERE status NOT IN ('REJECTED', 'QUALIFYING', 'APPLICATION_RECEIVED'))
    AND p.customer_id IN (SELECT customer_id FROM projects WHERE status = 'ENABLED')
), t AS (SELECT identity, SUM(hours) AS identity_total_hours FROM h GROUP BY identity)
SELECT h.user_id, h.identity, h.project_id, h.project_name, h.customer_id, h.week_start,
       h.hours AS latest_week_hours, t.identity_total_hours
FROM h LEFT JOIN t ON t.identity = h.identity WHERE h.is_latest
"""
