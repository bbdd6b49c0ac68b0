"""Activation events: when a contributor becomes, or stops being, ready to
contribute (RTC) on a project, and the daily and monthly ready balances.

Readiness is an as-of state: at time t a contributor is ready on a project
when the latest account transition at or before t is a working status and the
latest membership transition at or before t is ACTIVE.  Both status logs are
merged into one timeline per (user, project) and every flip of that state is
an event.  Unlisted statuses (unknown, NULL, or with stray blanks) are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crewlens.plans.common import WORKING_STATUSES
from crewlens.sources.tables import Tables

# Account statuses that carry meaning for readiness; the working ones turn it on.
ACCOUNT_LOG_STATUSES = (
    "ON_HOLD", "ABANDONED", "REACTIVATION_REQUESTED", "CONTRACT_PENDING", "EXPIRED", "ARCHIVED",
    "EXPRESS_TO_BE_CONVERTED", "IN_ACTIVATION_QUEUE", "PARTNER", "REGISTERED", "SUSPENDED",
    "TERMINATED", "EXPRESS_QUALIFYING", "PAYONEER_SETUP", "SCREENED", "APPLICATION_RECEIVED",
    "INTERNAL", "REJECTED", "STAGED", "ACTIVE", "EXPRESS_ACTIVE",
)
# Membership statuses that carry meaning for readiness; ACTIVE turns it on.
PROJECT_LOG_STATUSES = (
    "REVOKED", "ABANDONED", "EXAM_FAILED", "PRESCREENING", "QUALIFYING", "APPLICATION_RECEIVED",
    "NEED_REVIEW", "BLOCKED", "EXAM_SCHEDULED", "EXAM_STARTED", "REGISTERED", "REJECTED",
    "STAGED", "QUALIFYING_ON_HOLD", "REGISTERED_ON_HOLD", "ACTIVE",
)
GAIN = "rtc"
LOSS_KINDS = ("user_revoked", "project_revoked", "project_rejected")
EVENT_KINDS = (GAIN, *LOSS_KINDS)


def activation_events(status_changes: DataFrame, access_changes: DataFrame,
                      memberships: DataFrame) -> DataFrame:
    """One row per change of readiness: (user_id, project_id, locale_id, event_at,
    action, status, source_id).

    Account transitions are copied to every project the contributor was ever
    ACTIVE on; the locale is that of the contributor's latest membership on the
    project.  Ties at one instant apply account rows first, then by id.
    """
    proj = (access_changes.where(F.col("status").isin(*PROJECT_LOG_STATUSES))
            .select("user_id", "project_id", F.col("date_created").alias("event_at"),
                    F.col("id").alias("source_id"), "status",
                    F.lit(1).alias("source_rank"),
                    F.lit(None).cast("boolean").alias("acct_on"),
                    (F.col("status") == "ACTIVE").alias("proj_on")))
    activated = (access_changes.where(F.col("status") == "ACTIVE")
                 .select("user_id", "project_id").distinct())
    acct = (status_changes.where(F.col("type").isin(*ACCOUNT_LOG_STATUSES))
            .select("user_id", F.col("date_created").alias("event_at"),
                    F.col("id").alias("source_id"), F.col("type").alias("status"),
                    F.lit(0).alias("source_rank"),
                    F.col("type").isin(*WORKING_STATUSES).alias("acct_on"),
                    F.lit(None).cast("boolean").alias("proj_on"))
            .join(activated, on="user_id", how="inner"))
    timeline = proj.unionByName(acct)
    order = [F.col("event_at"), F.col("source_rank"), F.col("source_id")]
    w = Window.partitionBy("user_id", "project_id").orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = (timeline
             .withColumn("acct_state", F.last("acct_on", ignorenulls=True).over(upto))
             .withColumn("proj_state", F.last("proj_on", ignorenulls=True).over(upto))
             .withColumn("ready", F.coalesce(F.col("acct_state") & F.col("proj_state"),
                                             F.lit(False)))
             .withColumn("was_ready", F.coalesce(F.lag("ready").over(w), F.lit(False))))
    flips = state.where(F.col("ready") != F.col("was_ready"))
    action = (F.when(F.col("ready"), F.lit(GAIN))
              .when(F.col("source_rank") == 0, F.lit("user_revoked"))
              .when(F.col("status") == "REVOKED", F.lit("project_revoked"))
              .otherwise(F.lit("project_rejected")))
    locale = (memberships.groupBy("user_id", "project_id")
              .agg(F.max_by("locale_id", F.struct("date_created", "id")).alias("locale_id")))
    return (flips.select("user_id", "project_id", "event_at", action.alias("action"), "status",
                         "source_id")
            .join(locale, on=["user_id", "project_id"], how="left")
            .select("user_id", "project_id", "locale_id", "event_at", "action", "status",
                    "source_id"))


def _balance(events: DataFrame, keys: list[str], period: F.Column, name: str) -> DataFrame:
    gains = F.count_if(F.col("action") == GAIN)
    losses = F.count_if(F.col("action").isin(*LOSS_KINDS))
    per = events.withColumn(name, period).groupBy(*keys, name).agg(
        gains.alias("gains"), losses.alias("losses"))
    per = per.withColumn("net", F.col("gains") - F.col("losses"))
    running = Window.partitionBy(*keys).orderBy(name).rowsBetween(Window.unboundedPreceding,
                                                                  Window.currentRow)
    return per.withColumn("ready_total", F.sum("net").over(running))


def daily_ready_balance(events: DataFrame) -> DataFrame:
    """Per project, locale and day with events: gains, losses, net and running total.

    The running total is a window per (project, locale); NULL locale is a group.
    """
    return _balance(events, ["project_id", "locale_id"], F.to_date("event_at"), "day")


def monthly_ready_balance(events: DataFrame) -> DataFrame:
    """Per project and month with events: gains, losses, net and running total."""
    return _balance(events, ["project_id"], F.trunc(F.to_date("event_at"), "month"), "month")


def event_counts(events: DataFrame, user_col: str = "user_id") -> DataFrame:
    """Per user and action kind: number of events (for comparison with expectations)."""
    return events.groupBy(user_col).pivot("action", list(EVENT_KINDS)).count().fillna(0)


# --- entry points --------------------------------------------------------------------


def activation_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return activation_events(t.status_changes, t.access_changes, t.memberships)


def daily_ready_balance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_ready_balance(activation_events_job(spark, tables_dir))


def monthly_ready_balance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_ready_balance(activation_events_job(spark, tables_dir))


# --- DuckDB statements of the same results, for tests -------------------------------

def _in(values) -> str:
    return "(" + ", ".join(f"'{v}'" for v in values) + ")"


ACTIVATION_EVENTS_SQL = f"""
WITH proj AS (
  SELECT user_id, project_id, date_created AS event_at, id AS source_id, status, 1 AS source_rank,
         CAST(NULL AS BOOLEAN) AS acct_on, status = 'ACTIVE' AS proj_on
  FROM access_changes WHERE status IN {_in(PROJECT_LOG_STATUSES)}
), act AS (SELECT DISTINCT user_id, project_id FROM access_changes WHERE status = 'ACTIVE'),
acct AS (
  SELECT s.user_id, a.project_id, s.date_created, s.id, s.type, 0,
         s.type IN ('ACTIVE', 'EXPRESS_ACTIVE'), CAST(NULL AS BOOLEAN)
  FROM status_changes s JOIN act a ON a.user_id = s.user_id
  WHERE s.type IN {_in(ACCOUNT_LOG_STATUSES)}
), tl AS (SELECT * FROM proj UNION ALL SELECT * FROM acct),
st AS (
  SELECT *, COALESCE(last_value(acct_on IGNORE NULLS) OVER w AND last_value(proj_on IGNORE NULLS) OVER w, FALSE) AS ready
  FROM tl WINDOW w AS (PARTITION BY user_id, project_id ORDER BY event_at, source_rank, source_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), fl AS (
  SELECT *, COALESCE(lag(ready) OVER (PARTITION BY user_id, project_id ORDER BY event_at, source_rank, source_id), FALSE) AS was_ready
  FROM st
), loc AS (
  SELECT user_id, project_id, arg_max_null(locale_id, (date_created, id)) AS locale_id FROM memberships GROUP BY ALL
)
SELECT f.user_id, f.project_id, loc.locale_id, f.event_at,
  CASE WHEN ready THEN 'rtc' WHEN source_rank = 0 THEN 'user_revoked'
       WHEN status = 'REVOKED' THEN 'project_revoked' ELSE 'project_rejected' END AS action,
  f.status, f.source_id
FROM fl f LEFT JOIN loc ON loc.user_id = f.user_id AND loc.project_id = f.project_id
WHERE ready <> was_ready
"""

DAILY_READY_BALANCE_SQL = f"""
WITH e AS ({ACTIVATION_EVENTS_SQL}),
d AS (SELECT project_id, locale_id, CAST(event_at AS DATE) AS day,
        COUNT(*) FILTER (WHERE action = 'rtc') AS gains,
        COUNT(*) FILTER (WHERE action <> 'rtc') AS losses FROM e GROUP BY ALL)
SELECT *, gains - losses AS net,
  SUM(gains - losses) OVER (PARTITION BY project_id, locale_id ORDER BY day) AS ready_total FROM d
"""

MONTHLY_READY_BALANCE_SQL = f"""
WITH e AS ({ACTIVATION_EVENTS_SQL}),
d AS (SELECT project_id, CAST(date_trunc('month', event_at) AS DATE) AS month,
        COUNT(*) FILTER (WHERE action = 'rtc') AS gains,
        COUNT(*) FILTER (WHERE action <> 'rtc') AS losses FROM e GROUP BY ALL)
SELECT *, gains - losses AS net,
  SUM(gains - losses) OVER (PARTITION BY project_id ORDER BY month) AS ready_total FROM d
"""
