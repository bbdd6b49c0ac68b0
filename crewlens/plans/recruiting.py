"""Recruiting: enabled and reachable memberships, talent pool, ready counts,
membership histories, drop-outs and status timelines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crewlens.functions.dates import as_datetime, minus_months, ts_literal
from crewlens.operators.tables import previous_row, unpivot
from crewlens.plans.common import DEFAULT_AS_OF, EXIT_STATUSES, REACHABLE_STATUSES
from crewlens.plans.invoicing import published_lines
from crewlens.sources.tables import Tables

# Membership statuses reported as columns, in funnel order.
PIVOT_STATUSES = ("REGISTERED", "APPLICATION_RECEIVED", "QUALIFYING", "EXAM_FAILED", "ACTIVE",
                  "REVOKED", "REJECTED", "ABANDONED")
# Stage date columns of a membership, turned into rows.
STAGE_DATE_COLUMNS = ("application_date", "screened_date", "rejected_date", "active_date",
                      "revoked_date", "date_created")


def enabled_memberships(memberships: DataFrame, projects: DataFrame) -> DataFrame:
    """Memberships on projects with status ENABLED, with project name and type."""
    enabled = projects.where(F.col("status") == "ENABLED").select(
        F.col("id").alias("project_id"), F.col("name").alias("project_name"),
        F.col("type").alias("project_type"))
    return memberships.join(enabled, on="project_id", how="inner").select(
        F.col("id").alias("membership_id"), "user_id", "project_id", "locale_id", "status",
        "project_name", "project_type")


def last_logins(activity: DataFrame, since) -> DataFrame:
    """Each user's latest LOGIN at or after ``since``."""
    return (activity.where((F.col("type") == "LOGIN") & (F.col("date_created") >= ts_literal(since))
                           & F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.max("date_created").alias("last_login")))


def reachable_users(contributors: DataFrame, activity: DataFrame, as_of=DEFAULT_AS_OF,
                    months: int = 6) -> DataFrame:
    """Contributors with a live status and a login in the last ``months`` months."""
    since = minus_months(as_of, months)
    live = contributors.where(F.col("status").isin(*REACHABLE_STATUSES)).select(
        F.col("id").alias("user_id"), F.col("status").alias("user_status"),
        F.col("date_updated").alias("last_user_update"))
    return live.join(last_logins(activity, since), on="user_id", how="inner")


def reachable_memberships(memberships: DataFrame, projects: DataFrame, contributors: DataFrame,
                          activity: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Enabled-project memberships of reachable contributors."""
    enabled = enabled_memberships(memberships, projects)
    updates = memberships.select(F.col("id").alias("membership_id"),
                                 F.col("date_updated").alias("last_project_update"))
    return (enabled.join(reachable_users(contributors, activity, as_of), on="user_id")
            .join(updates, on="membership_id", how="left")
            .select("membership_id", "user_id", "project_id", "locale_id", "status",
                    "project_name", "project_type", "last_login", "user_status",
                    "last_user_update", "last_project_update"))


def talent_pool(memberships: DataFrame, projects: DataFrame, contributors: DataFrame,
                activity: DataFrame, lines: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Reachable contributors with each enabled-project membership and their
    paid and open request counts and mean paid amount over three months.

    Request statistics are reduced to one row per (user, project, locale)
    before they meet the memberships, so the join never fans out.
    """
    cutoff_day = minus_months(as_of, 3).date()
    cutoff = dt.datetime(cutoff_day.year, cutoff_day.month, cutoff_day.day)
    enabled_ids = projects.where(F.col("status") == "ENABLED").select(
        F.col("id").alias("project_id"))
    requests = (lines.where(F.col("requested_at") > ts_literal(cutoff))
                .join(enabled_ids, on="project_id", how="left_semi")
                .groupBy("project_id", "user_country", "user_id", "locale_id",
                         "invoice_start_date", "requested_at", "invoice_status", "rate_type")
                .agg(F.sum("amount_paid").alias("amount")))
    paid = F.col("invoice_status") == "PAID"
    stats = requests.groupBy("user_id", "project_id", "locale_id").agg(
        F.count_if(paid).alias("paid_requests"),
        F.count_if(F.col("invoice_status").isNotNull() & (F.col("invoice_status") != "REJECTED"))
        .alias("open_requests"),
        F.avg(F.when(paid, F.col("amount"))).cast("decimal(38,6)").alias("avg_paid_amount"))
    users = reachable_users(contributors, activity, as_of).select("user_id", "last_login")
    mships = enabled_memberships(memberships, projects).select(
        "user_id", "membership_id", "project_id", "locale_id",
        F.col("status").alias("membership_status"))
    rows = users.join(mships, on="user_id", how="left")
    joined = rows.join(stats, on=["user_id", "project_id", "locale_id"], how="left")
    return joined.select(
        "user_id", "membership_id", "project_id", "locale_id", "membership_status", "last_login",
        F.coalesce(F.col("paid_requests"), F.lit(0)).cast("long").alias("paid_requests"),
        F.coalesce(F.col("open_requests"), F.lit(0)).cast("long").alias("open_requests"),
        "avg_paid_amount")


def current_ready_counts(memberships: DataFrame, contributors: DataFrame,
                         lines: DataFrame) -> DataFrame:
    """Per project, locale and country: contributors ready now (membership and
    account ACTIVE) and how many of them have any invoice line there."""
    users = contributors.where(F.col("status") == "ACTIVE").select(
        F.col("id").alias("user_id"), "country")
    ready = memberships.where(F.col("status") == "ACTIVE").select(
        "user_id", "project_id", "locale_id").join(users, on="user_id", how="inner")
    invoiced = (lines.where(F.col("locale_id").isNotNull())
                .select("user_id", "project_id", "locale_id").distinct()
                .withColumn("has_line", F.lit(True)))
    flagged = ready.join(invoiced, on=["user_id", "project_id", "locale_id"], how="left")
    return flagged.groupBy("project_id", "locale_id", "country").agg(
        F.count_distinct("user_id").alias("ready_users"),
        F.count_distinct(F.when(F.col("has_line"), F.col("user_id"))).alias("invoiced_users"))


def membership_history(memberships: DataFrame, access_changes: DataFrame,
                       lines: DataFrame) -> DataFrame:
    """Each membership with its first and last invoiced period on the project and
    its latest revocation event."""
    periods = lines.groupBy("user_id", "project_id").agg(
        F.min("invoice_start_date").alias("first_invoice_period"),
        F.max("invoice_start_date").alias("last_invoice_period"))
    revoked = (access_changes.where(F.col("status") == "REVOKED")
               .groupBy("user_id", "project_id")
               .agg(F.max("date_created").alias("latest_revoked_at")))
    return (memberships.select(F.col("id").alias("membership_id"), "user_id", "project_id",
                               "locale_id", "status")
            .join(periods, on=["user_id", "project_id"], how="left")
            .join(revoked, on=["user_id", "project_id"], how="left")
            .select("membership_id", "user_id", "project_id", "locale_id", "status",
                    "first_invoice_period", "last_invoice_period", "latest_revoked_at"))


def _with_memberships(events: DataFrame, memberships: DataFrame) -> DataFrame:
    m = memberships.select("user_id", "project_id", F.col("id").alias("membership_id"),
                           "revoked_date", F.col("date_created").alias("registration_date"),
                           "active_date", "revoked_reason")
    return events.join(m, on=["user_id", "project_id"], how="left")


def _exit_events(access_changes: DataFrame, project_id: int) -> DataFrame:
    return access_changes.where((F.col("project_id") == project_id)
                                & F.col("status").isin(*EXIT_STATUSES)).select(
        F.col("id").alias("status_change_id"), "user_id", "project_id", "status",
        F.col("reason").alias("status_change_reason"),
        F.col("date_created").alias("status_changed_at"))


_DROPOUT_COLUMNS = ["status_change_id", "membership_id", "user_id", "project_id", "status",
                    "status_change_reason", "status_changed_at", "revoked_date",
                    "registration_date", "active_date", "revoked_reason"]


def dropouts_before_active(access_changes: DataFrame, memberships: DataFrame,
                           project_id: int = 1) -> DataFrame:
    """Exit events on a project of contributors never ACTIVE there, with memberships."""
    active = access_changes.where((F.col("project_id") == project_id)
                                  & (F.col("status") == "ACTIVE")).select("user_id")
    events = _exit_events(access_changes, project_id).join(active, on="user_id",
                                                           how="left_anti")
    return _with_memberships(events, memberships).select(*_DROPOUT_COLUMNS)


def dropouts_after_active(access_changes: DataFrame, memberships: DataFrame, lines: DataFrame,
                          project_id: int = 1) -> DataFrame:
    """Exit events on a project after the contributor's last ACTIVE event there,
    flagged (true or NULL, never false) when the contributor was paid on it."""
    last_active = (access_changes.where((F.col("project_id") == project_id)
                                        & (F.col("status") == "ACTIVE"))
                   .groupBy("user_id").agg(F.max("date_created").alias("last_active_at")))
    paid = (lines.where((F.col("project_id") == project_id)
                        & (F.col("invoice_status") == "PAID") & F.col("user_id").isNotNull())
            .select("user_id").distinct().withColumn("invoiced", F.lit(True)))
    events = (_exit_events(access_changes, project_id)
              .join(last_active, on="user_id", how="inner")
              .where(F.col("status_changed_at") > F.col("last_active_at"))
              .join(paid, on="user_id", how="left"))
    return _with_memberships(events, memberships).select(*_DROPOUT_COLUMNS, "invoiced",
                                                         "last_active_at")


def latest_membership_status(access_changes: DataFrame) -> DataFrame:
    """Current status of each contributor on each project from the status log.

    One aggregate per (user, project) with ``max_by``: partial aggregation
    happens map-side, so a pair with very many log rows costs no more than a
    count.  Ties on time go to the larger id.
    """
    order = F.struct("date_created", "id")
    winner = F.max_by(F.struct("status", "reason", "date_created", "id"), order)
    return (access_changes.groupBy("user_id", "project_id")
            .agg(winner.alias("w"), F.count(F.lit(1)).alias("changes"))
            .select("user_id", "project_id", F.col("w.status").alias("status"),
                    F.col("w.reason").alias("reason"), F.col("w.date_created").alias("changed_at"),
                    F.col("w.id").alias("change_id"), "changes"))


def account_status_spells(status_changes: DataFrame) -> DataFrame:
    """Each account status with its start, the previous status and the whole
    seconds until the next change (NULL for the latest)."""
    own = Window.partitionBy("user_id").orderBy("date_created", "id")
    following = F.lead("date_created").over(own)
    return status_changes.select(
        "id", "user_id", "type", "date_created", F.lag("type").over(own).alias("previous_type"),
        following.alias("next_change_at"),
        F.timestamp_diff("SECOND", F.col("date_created"), following).cast("long").alias("seconds_in_status"))


def membership_status_pivot(memberships: DataFrame, statuses=PIVOT_STATUSES) -> DataFrame:
    """Per project, memberships in each status as columns (exact match), plus total."""
    return memberships.groupBy("project_id").agg(
        *[F.count_if(F.col("status") == s).alias(s.lower()) for s in statuses], F.count(F.lit(1)).alias("total"))


def membership_dates_long(memberships: DataFrame) -> DataFrame:
    """Each membership's stage dates as rows of stage name and date, NULLs kept."""
    wide = memberships.select(F.col("id").alias("membership_id"), "user_id", "project_id",
                              *STAGE_DATE_COLUMNS)
    return unpivot(wide, keep=["membership_id", "user_id", "project_id"],
                   cast_to="timestamp_ntz", field_name="stage", value_name="stage_date")


def project_activity(lines: DataFrame, scope: str = "user") -> DataFrame:
    """Per contributor, project and locale: first and last paid request and last
    paid period, plus the project invoiced on before this one.

    "Before" orders projects by their latest invoice period (then project id).
    With ``scope='user'`` the previous project is the contributor's own; with
    ``scope='table'`` it is the previous (contributor, project) row of the
    whole table, found without a single-partition window (``previous_row``).
    """
    paid = F.col("invoice_status") == "PAID"
    per_locale = lines.groupBy("user_id", "project_id", "locale_id").agg(
        F.min(F.when(paid, F.col("requested_at"))).alias("first_invoiced_date"),
        F.max(F.when(paid, F.col("requested_at"))).alias("max_invoiced_date"),
        F.max(F.when(paid, F.col("invoice_start_date"))).alias("last_invoice"))
    per_project = (lines.where(F.col("user_id").isNotNull() & F.col("project_id").isNotNull())
                   .groupBy("user_id", "project_id")
                   .agg(F.max("invoice_start_date").alias("last_start")))
    if scope == "table":
        ordered = per_project.where(F.col("last_start").isNotNull())
        prev = previous_row(lines.sparkSession, ordered, ["last_start", "user_id", "project_id"],
                            ["project_id", "last_start"]).select(
            "user_id", "project_id", F.col("prev_project_id").alias("last_project"),
            F.col("prev_last_start").alias("last_project_invoice"))
    else:
        w = Window.partitionBy("user_id").orderBy(F.col("last_start").asc_nulls_last(),
                                                  F.col("project_id"))
        prev = per_project.select(
            "user_id", "project_id",
            F.lag("project_id").over(w).alias("last_project"),
            F.lag("last_start").over(w).alias("last_project_invoice"))
    return per_locale.join(prev, on=["user_id", "project_id"], how="left").select(
        "user_id", "project_id", "locale_id", "first_invoiced_date", "max_invoiced_date",
        "last_invoice", "last_project", "last_project_invoice")


# --- entry points --------------------------------------------------------------------


def enabled_memberships_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return enabled_memberships(t.memberships, t.projects)


def reachable_memberships_job(spark: SparkSession, tables_dir: str,
                              as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reachable_memberships(t.memberships, t.projects, t.contributors, t.activity_log,
                                 as_datetime(as_of))


def talent_pool_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return talent_pool(t.memberships, t.projects, t.contributors, t.activity_log,
                       published_lines(spark, tables_dir), as_of)


def current_ready_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return current_ready_counts(t.memberships, t.contributors, published_lines(spark, tables_dir))


def membership_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return membership_history(t.memberships, t.access_changes, published_lines(spark, tables_dir))


def dropouts_before_active_job(spark: SparkSession, tables_dir: str,
                               project_id: int = 1) -> DataFrame:
    t = Tables(spark, tables_dir)
    return dropouts_before_active(t.access_changes, t.memberships, project_id)


def dropouts_after_active_job(spark: SparkSession, tables_dir: str,
                              project_id: int = 1) -> DataFrame:
    t = Tables(spark, tables_dir)
    return dropouts_after_active(t.access_changes, t.memberships,
                                 published_lines(spark, tables_dir), project_id)


def latest_membership_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_membership_status(Tables(spark, tables_dir).access_changes)


def account_status_spells_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return account_status_spells(Tables(spark, tables_dir).status_changes)


def membership_status_pivot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return membership_status_pivot(Tables(spark, tables_dir).memberships)


def membership_dates_long_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return membership_dates_long(Tables(spark, tables_dir).memberships)


def project_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return project_activity(published_lines(spark, tables_dir))


# --- DuckDB statements of the same results, for tests -------------------------------

ENABLED_MEMBERSHIPS_SQL = """
SELECT m.id AS membership_id, m.user_id, m.project_id, m.locale_id, m.status,
       p.name AS project_name, p.type AS project_type
FROM memberships m JOIN projects p ON p.id = m.project_id WHERE p.status = 'ENABLED'
"""

REACHABLE_SQL = """
SELECT c.id AS user_id, c.status AS user_status, c.date_updated AS last_user_update, l.last_login
FROM contributors c JOIN (
  SELECT user_id, MAX(date_created) AS last_login FROM activity_log
  WHERE type = 'LOGIN' AND date_created >= TIMESTAMP '2024-07-01 00:00:00' GROUP BY user_id) l
  ON l.user_id = c.id
WHERE c.status IN ('ACTIVE','CONTRACT_PENDING','IN_ACTIVATION_QUEUE','PAYONEER_SETUP',
  'EXPRESS_QUALIFYING','EXPRESS_ACTIVE','SCREENED','REGISTERED','APPLICATION_RECEIVED','ON_HOLD','STAGED')
"""

REACHABLE_MEMBERSHIPS_SQL = f"""
SELECT e.*, r.last_login, r.user_status, r.last_user_update, m.date_updated AS last_project_update
FROM ({ENABLED_MEMBERSHIPS_SQL}) e JOIN ({REACHABLE_SQL}) r ON r.user_id = e.user_id
JOIN memberships m ON m.id = e.membership_id
"""

_LINES = "WITH invoice_lines AS ({lines})\n"

TALENT_POOL_SQL = """
, req AS (
  SELECT project_id, user_country, user_id, locale_id, invoice_start_date, requested_at,
         invoice_status, rate_type, SUM(amount_paid) AS amount
  FROM invoice_lines
  WHERE requested_at > TIMESTAMP '2024-10-01 00:00:00'
    AND project_id IN (SELECT id FROM projects WHERE status = 'ENABLED')
  GROUP BY ALL
), st AS (
  SELECT user_id, project_id, locale_id,
         COUNT(*) FILTER (WHERE invoice_status = 'PAID') AS paid_requests,
         COUNT(*) FILTER (WHERE invoice_status IS NOT NULL AND invoice_status <> 'REJECTED') AS open_requests,
         CAST(AVG(amount) FILTER (WHERE invoice_status = 'PAID') AS DECIMAL(38,6)) AS avg_paid_amount
  FROM req GROUP BY ALL
), r AS ({reach}), e AS ({enabled})
SELECT r.user_id, e.membership_id, e.project_id, e.locale_id, e.status AS membership_status,
       r.last_login, COALESCE(st.paid_requests, 0) AS paid_requests,
       COALESCE(st.open_requests, 0) AS open_requests, st.avg_paid_amount
FROM r LEFT JOIN e ON e.user_id = r.user_id
LEFT JOIN st ON st.user_id = r.user_id AND st.project_id = e.project_id AND st.locale_id = e.locale_id
"""

CURRENT_READY_COUNTS_SQL = """
, ready AS (
  SELECT m.user_id, m.project_id, m.locale_id, c.country FROM memberships m
  JOIN contributors c ON c.id = m.user_id WHERE m.status = 'ACTIVE' AND c.status = 'ACTIVE'
), inv AS (SELECT DISTINCT user_id, project_id, locale_id FROM invoice_lines)
SELECT r.project_id, r.locale_id, r.country, COUNT(DISTINCT r.user_id) AS ready_users,
       COUNT(DISTINCT CASE WHEN i.user_id IS NOT NULL THEN r.user_id END) AS invoiced_users
FROM ready r LEFT JOIN inv i ON i.user_id = r.user_id AND i.project_id = r.project_id
  AND i.locale_id = r.locale_id
GROUP BY ALL
"""

MEMBERSHIP_HISTORY_SQL = """
SELECT m.id AS membership_id, m.user_id, m.project_id, m.locale_id, m.status,
  (SELECT MIN(invoice_start_date) FROM invoice_lines l WHERE l.user_id = m.user_id AND l.project_id = m.project_id) AS first_invoice_period,
  (SELECT MAX(invoice_start_date) FROM invoice_lines l WHERE l.user_id = m.user_id AND l.project_id = m.project_id) AS last_invoice_period,
  (SELECT MAX(date_created) FROM access_changes a WHERE a.user_id = m.user_id AND a.project_id = m.project_id AND a.status = 'REVOKED') AS latest_revoked_at
FROM memberships m
"""

_EXITS = "('REVOKED','REJECTED','BLOCKED','ABANDONED','EXAM_FAILED')"

DROPOUTS_BEFORE_ACTIVE_SQL = f"""
SELECT a.id AS status_change_id, m.id AS membership_id, a.user_id, a.project_id, a.status,
       a.reason AS status_change_reason, a.date_created AS status_changed_at, m.revoked_date,
       m.date_created AS registration_date, m.active_date, m.revoked_reason
FROM access_changes a LEFT JOIN memberships m ON m.user_id = a.user_id AND m.project_id = a.project_id
WHERE a.project_id = 1 AND a.status IN {_EXITS}
  AND a.user_id NOT IN (SELECT user_id FROM access_changes WHERE project_id = 1 AND status = 'ACTIVE')
"""

DROPOUTS_AFTER_ACTIVE_SQL = f"""
, la AS (SELECT user_id, MAX(date_created) AS last_active_at FROM access_changes
         WHERE project_id = 1 AND status = 'ACTIVE' GROUP BY user_id),
paid AS (SELECT DISTINCT user_id FROM invoice_lines WHERE project_id = 1 AND invoice_status = 'PAID')
SELECT a.id AS status_change_id, m.id AS membership_id, a.user_id, a.project_id, a.status,
       a.reason AS status_change_reason, a.date_created AS status_changed_at, m.revoked_date,
       m.date_created AS registration_date, m.active_date, m.revoked_reason,
       CASE WHEN p.user_id IS NOT NULL THEN TRUE END AS invoiced, la.last_active_at
FROM access_changes a JOIN la ON la.user_id = a.user_id
LEFT JOIN paid p ON p.user_id = a.user_id
LEFT JOIN memberships m ON m.user_id = a.user_id AND m.project_id = a.project_id
WHERE a.project_id = 1 AND a.status IN {_EXITS} AND a.date_created > la.last_active_at
"""

LATEST_MEMBERSHIP_STATUS_SQL = """
SELECT user_id, project_id, status, reason, date_created AS changed_at, id AS change_id, changes
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, project_id ORDER BY date_created DESC, id DESC) rn,
             COUNT(*) OVER (PARTITION BY user_id, project_id) AS changes FROM access_changes)
WHERE rn = 1
"""

ACCOUNT_STATUS_SPELLS_SQL = """
SELECT id, user_id, type, date_created, lag(type) OVER w AS previous_type,
       lead(date_created) OVER w AS next_change_at,
       (epoch_us(lead(date_created) OVER w) - epoch_us(date_created)) // 1000000 AS seconds_in_status
FROM status_changes WINDOW w AS (PARTITION BY user_id ORDER BY date_created, id)
"""

MEMBERSHIP_STATUS_PIVOT_SQL = """
SELECT project_id,
  COUNT(*) FILTER (WHERE status = 'REGISTERED') AS registered,
  COUNT(*) FILTER (WHERE status = 'APPLICATION_RECEIVED') AS application_received,
  COUNT(*) FILTER (WHERE status = 'QUALIFYING') AS qualifying,
  COUNT(*) FILTER (WHERE status = 'EXAM_FAILED') AS exam_failed,
  COUNT(*) FILTER (WHERE status = 'ACTIVE') AS active,
  COUNT(*) FILTER (WHERE status = 'REVOKED') AS revoked,
  COUNT(*) FILTER (WHERE status = 'REJECTED') AS rejected,
  COUNT(*) FILTER (WHERE status = 'ABANDONED') AS abandoned,
  COUNT(*) AS total
FROM memberships GROUP BY project_id
"""

MEMBERSHIP_DATES_LONG_SQL = """
SELECT id AS membership_id, user_id, project_id, stage, stage_date FROM (
  SELECT id, user_id, project_id, 'application_date' AS stage, application_date AS stage_date FROM memberships
  UNION ALL SELECT id, user_id, project_id, 'screened_date', screened_date FROM memberships
  UNION ALL SELECT id, user_id, project_id, 'rejected_date', rejected_date FROM memberships
  UNION ALL SELECT id, user_id, project_id, 'active_date', active_date FROM memberships
  UNION ALL SELECT id, user_id, project_id, 'revoked_date', revoked_date FROM memberships
  UNION ALL SELECT id, user_id, project_id, 'date_created', date_created FROM memberships)
"""

PROJECT_ACTIVITY_SQL = """
, pl AS (
  SELECT user_id, project_id, locale_id,
         MIN(requested_at) FILTER (WHERE invoice_status = 'PAID') AS first_invoiced_date,
         MAX(requested_at) FILTER (WHERE invoice_status = 'PAID') AS max_invoiced_date,
         MAX(invoice_start_date) FILTER (WHERE invoice_status = 'PAID') AS last_invoice
  FROM invoice_lines GROUP BY ALL
), pp AS (
  SELECT user_id, project_id, lag(project_id) OVER w AS last_project,
         lag(last_start) OVER w AS last_project_invoice
  FROM (SELECT user_id, project_id, MAX(invoice_start_date) AS last_start FROM invoice_lines
        WHERE user_id IS NOT NULL AND project_id IS NOT NULL GROUP BY ALL)
  WINDOW w AS (PARTITION BY user_id ORDER BY last_start ASC NULLS LAST, project_id)
)
SELECT pl.*, pp.last_project, pp.last_project_invoice
FROM pl LEFT JOIN pp ON pp.user_id = pl.user_id AND pp.project_id = pl.project_id
"""


def with_lines(body: str) -> str:
    """Prefix a statement that reads ``invoice_lines`` with the line-table statement."""
    from crewlens.plans.invoicing import INVOICE_LINES_SQL

    return _LINES.format(lines=INVOICE_LINES_SQL) + body


TALENT_POOL_SQL = with_lines(TALENT_POOL_SQL.format(reach=REACHABLE_SQL,
                                                    enabled=ENABLED_MEMBERSHIPS_SQL))
CURRENT_READY_COUNTS_SQL = with_lines(CURRENT_READY_COUNTS_SQL)
MEMBERSHIP_HISTORY_SQL = with_lines(MEMBERSHIP_HISTORY_SQL)
DROPOUTS_AFTER_ACTIVE_SQL = with_lines(DROPOUTS_AFTER_ACTIVE_SQL)
PROJECT_ACTIVITY_SQL = with_lines(PROJECT_ACTIVITY_SQL)
