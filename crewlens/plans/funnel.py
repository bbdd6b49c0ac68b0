"""Recruiting funnel: per-membership lifecycle and current-stage snapshot, and
the per-project summaries built on them.

Stages are rules over the membership status and the contributor's account
status, kept as data so a business change edits a list, not a query.  All
flags are computed on the membership row itself, so joins never multiply rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.functions.dates import boundary_diff, ts_literal
from crewlens.plans.common import DEFAULT_AS_OF, STAFF_STATUSES, WORKING_STATUSES
from crewlens.plans.invoicing import LINE_SOURCES, published_lines, shared_table
from crewlens.sources.loads import VersionedTable, write_clustered
from crewlens.sources.tables import Tables

# Tables that the lifecycle is built from.
LIFECYCLE_SOURCES = (*LINE_SOURCES, "memberships", "access_changes", "activity_log")

# Account status groups.
WORKING = WORKING_STATUSES
PENDING = ("CONTRACT_PENDING", "EXPRESS_QUALIFYING", "IN_ACTIVATION_QUEUE", "PAYONEER_SETUP",
           "REJECTED")
FORMER = ("REACTIVATION_REQUESTED", "EXPIRED", "SUSPENDED", "TERMINATED", "ARCHIVED")
# Account statuses accepted by the first funnel stages.
FUNNEL_USERS = WORKING + PENDING + FORMER + ("ABANDONED", "EXPRESS_TO_BE_CONVERTED", "STAGED")

# Membership status sets: each stage reached includes the later ones.
SCREENED_SET = ("QUALIFYING", "QUALIFYING_ON_HOLD", "EXAM_SCHEDULED", "EXAM_STARTED",
                "NEED_REVIEW", "EXAM_FAILED", "ABANDONED", "ACTIVE", "REVOKED")
APPLIED_SET = SCREENED_SET + ("APPLICATION_RECEIVED", "PRESCREENING_IP", "STAGED", "BLOCKED",
                              "REJECTED")
REGISTERED_SET = APPLIED_SET + ("REGISTERED", "REGISTERED_ON_HOLD")
# Membership statuses meaning "is now at" each stage.
NOW_REGISTERED = ("REGISTERED", "REGISTERED_ON_HOLD")
NOW_APPLIED = ("APPLICATION_RECEIVED", "PRESCREENING_IP", "STAGED")
NOW_SCREENED = ("QUALIFYING", "QUALIFYING_ON_HOLD", "EXAM_SCHEDULED", "EXAM_STARTED",
                "NEED_REVIEW")
# Log statuses dating the applied and screened stages.
APPLIED_EVENTS = ("APPLICATION_RECEIVED",)
SCREENED_EVENTS = ("QUALIFYING", "QUALIFYING_ON_HOLD")

STAGES = ("registered", "applied", "screened", "qualified", "ready_to_contribute")


@dataclass(frozen=True)
class StageRule:
    """A stage reached when the membership and account statuses are in the sets."""

    name: str
    membership: tuple
    users: tuple
    active_revoked: bool = False

    def flag(self) -> Column:
        m, u = F.col("membership_status"), F.col("user_status")
        hit = m.isin(*self.membership)
        if self.active_revoked:
            hit = hit | ((m == "REVOKED") & F.col("m_active_date").isNotNull())
        return F.when(hit & u.isin(*self.users), 1).otherwise(0)


LIFECYCLE_RULES = (
    StageRule("registered", REGISTERED_SET, FUNNEL_USERS + ("ON_HOLD",)),
    StageRule("applied", APPLIED_SET, FUNNEL_USERS),
    StageRule("screened", SCREENED_SET, FUNNEL_USERS),
    StageRule("qualified", ("ACTIVE",), FUNNEL_USERS, active_revoked=True),
    StageRule("ready_to_contribute", ("ACTIVE",), WORKING + FORMER, active_revoked=True),
)
SNAPSHOT_RULES = (
    StageRule("registered", NOW_REGISTERED, WORKING + PENDING + ("ON_HOLD",)),
    StageRule("applied", NOW_APPLIED, WORKING + PENDING),
    StageRule("screened", NOW_SCREENED, WORKING + PENDING),
    StageRule("qualified", ("ACTIVE",), PENDING),
    StageRule("ready_to_contribute", ("ACTIVE",), WORKING),
)


def normalized_country(c) -> Column:
    """Upper-case two-letter country code, NULL when missing or malformed."""
    col = F.upper(F.trim(F.col(c) if isinstance(c, str) else c))
    return F.when(col.rlike("^[A-Z]{2}$"), col)


def _membership_base(memberships: DataFrame, contributors: DataFrame) -> DataFrame:
    users = contributors.where(~F.col("status").isin(*STAFF_STATUSES)).select(
        F.col("id").alias("user_id"), F.col("status").alias("user_status"),
        normalized_country("country").alias("country"))
    return (memberships.select(
        F.col("id").alias("membership_id"), "user_id", "project_id", "locale_id",
        F.col("status").alias("membership_status"), F.col("date_created").alias("registered_at"),
        F.col("date_updated").alias("membership_updated_at"), "application_date",
        "screened_date", F.col("active_date").alias("m_active_date"))
        .join(users, on="user_id", how="inner")
        .where(F.col("country").isNotNull()))


def _log_dates(access_changes: DataFrame) -> DataFrame:
    """Latest applied, screened and ACTIVE event per (user, project), one pass."""
    s = F.col("status")
    return access_changes.groupBy("user_id", "project_id").agg(
        F.max(F.when(s.isin(*APPLIED_EVENTS), F.col("date_created"))).alias("log_applied"),
        F.max(F.when(s.isin(*SCREENED_EVENTS), F.col("date_created"))).alias("log_screened"),
        F.max(F.when(s == "ACTIVE", F.col("date_created"))).alias("log_active"))


def _last_activity(activity: DataFrame) -> DataFrame:
    """Per user: the latest successful login and the latest action of any kind."""
    login = (F.col("type") == "LOGIN") & (F.col("login_result") == "SUCCESS")
    return activity.where("user_id is not null").groupBy("user_id").agg(
        F.max(F.when(login, F.col("date_created"))).alias("last_login_at"),
        F.max("date_created").alias("last_active_at"))


def contributor_lifecycle(memberships: DataFrame, contributors: DataFrame,
                          access_changes: DataFrame, activity: DataFrame, lines: DataFrame,
                          as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per non-staff membership with a known country: cumulative 0/1 stage flags,
    stage dates, first and last paid invoice, and days since the contributor's last
    action of any kind (``days_inactive``), last login and the membership's update.

    Applied and screened dates prefer the membership's columns, then the log's
    latest matching event; the active date prefers the log; the qualified date
    falls back to the membership's creation; paid dates match on locale too.
    """
    base = _membership_base(memberships, contributors)
    paid = (lines.where(F.col("invoice_status") == "PAID")
            .groupBy("user_id", "project_id", "locale_id")
            .agg(F.min("requested_at").alias("first_paid_at"),
                 F.max("requested_at").alias("last_paid_at")))
    paid_any = (lines.where(F.col("invoice_status") == "PAID").select("user_id", "project_id")
                .distinct().withColumn("paid_on_project", F.lit(1)))
    run = ts_literal(as_of)
    rows = (base.join(_log_dates(access_changes), on=["user_id", "project_id"], how="left")
            .join(paid, on=["user_id", "project_id", "locale_id"], how="left")
            .join(paid_any, on=["user_id", "project_id"], how="left")
            .join(_last_activity(activity), on="user_id", how="left"))
    flags = [rule.flag().alias(rule.name) for rule in LIFECYCLE_RULES]
    out = rows.select(
        "membership_id", "user_id", "project_id", "locale_id", "country", "user_status",
        "membership_status", F.to_date("registered_at").alias("registration_date"), *flags,
        F.coalesce(F.col("paid_on_project"), F.lit(0)).alias("invoiced"),
        "registered_at",
        F.coalesce("application_date", "log_applied").alias("applied_date"),
        F.coalesce("screened_date", "log_screened").alias("screened_date"),
        F.coalesce("log_active", "m_active_date").alias("active_date"),
        "log_active", "first_paid_at", "last_paid_at", "last_login_at", "last_active_at",
        boundary_diff("day", F.col("last_active_at"), run).alias("days_inactive"),
        boundary_diff("day", F.col("last_login_at"), run).alias("days_since_login"),
        boundary_diff("day", F.col("membership_updated_at"), run).alias("days_since_update"))
    return (out.withColumn("qualified_date", F.when(F.col("qualified") == 1,
                                                     F.coalesce("log_active", "registered_at")))
            .withColumn("ready_date", F.when(F.col("ready_to_contribute") == 1, F.col("log_active")))
            .drop("log_active"))


def stage_snapshot(memberships: DataFrame, contributors: DataFrame, access_changes: DataFrame,
                   status_changes: DataFrame, activity: DataFrame) -> DataFrame:
    """Per membership: exclusive current-stage flags, dates shown only up to the
    current stage, and the contributor's last successful login.

    The ready date outlasts the stage: it is the latest time the membership became
    active, for contributors whose account is or once was active by the account log.
    Rows at no stage that were never ready are left out.
    """
    base = _membership_base(memberships, contributors)
    once_active = (status_changes.where(F.col("type") == "ACTIVE").select("user_id").distinct()
                   .withColumn("once_active", F.lit(True)))
    rows = (base.join(_log_dates(access_changes), on=["user_id", "project_id"], how="left")
            .join(once_active, on="user_id", how="left")
            .join(_last_activity(activity), on="user_id", how="left"))
    flags = rows.select("*", *[r.flag().alias(r.name) for r in SNAPSHOT_RULES])
    level = F.greatest(*[F.col(r.name) * (i + 1) for i, r in enumerate(SNAPSHOT_RULES)])
    gated = flags.withColumn("stage_level", level)

    def upto(n: int, value: Column) -> Column:
        return F.when(F.col("stage_level") >= n, value)

    out = gated.select(
        "membership_id", "user_id", "project_id", "locale_id", "country", "user_status",
        "membership_status", *[r.name for r in SNAPSHOT_RULES],
        upto(1, F.col("registered_at")).alias("registered_date"),
        upto(2, F.coalesce("application_date", "log_applied")).alias("applied_date"),
        upto(3, F.coalesce("screened_date", "log_screened")).alias("screened_date"),
        upto(4, F.col("log_active")).alias("qualified_date"),
        F.when(F.col("user_status").isin(*WORKING) | F.col("once_active"), F.coalesce(
            "log_active", F.when(F.col("membership_status") == "ACTIVE", F.col("m_active_date"))))
        .alias("ready_date"),
        "last_login_at")
    return out.where("registered_date is not null or ready_date is not null")


def conversion_times(lifecycle: DataFrame) -> DataFrame:
    """Per project and locale: mean whole days between consecutive stages
    (registered, applied, screened, qualified, ready, first paid invoice).

    Day counts are calendar-day boundaries; means are truncated to integers.
    """
    steps = (("registered_at", "applied_date", "days_to_apply"),
             ("applied_date", "screened_date", "days_to_screen"),
             ("screened_date", "qualified_date", "days_to_qualify"),
             ("qualified_date", "ready_date", "days_to_ready"),
             ("ready_date", "first_paid_at", "days_to_first_invoice"))
    aggs = []
    for a, b, name in steps:
        d = boundary_diff("day", F.col(a), F.col(b))
        aggs.append(F.try_divide(F.sum(d), F.count(d)).cast("long").alias(name))
    return lifecycle.groupBy("project_id", "locale_id").agg(*aggs)


def stage_totals(lifecycle: DataFrame) -> DataFrame:
    """Per project, locale and country: sums of stage flags, distinct invoiced
    users and the latest registration date."""
    return lifecycle.groupBy("project_id", "locale_id", "country").agg(
        *[F.sum(s).cast("long").alias(s) for s in STAGES],
        F.count_distinct(F.when(F.col("first_paid_at").isNotNull(), F.col("user_id")))
        .alias("invoiced_users"),
        F.max("registration_date").alias("latest_registration_date"))


def snapshot_totals(snapshot: DataFrame) -> DataFrame:
    """Per project, locale and country: sums of the current-stage flags."""
    return snapshot.groupBy("project_id", "locale_id", "country").agg(
        *[F.sum(s).cast("long").alias(s) for s in STAGES])


def conversion_counts(lifecycle: DataFrame, projects: DataFrame) -> DataFrame:
    """Distinct users at six stages per enabled project, locale and country.

    Flags are first reduced to one row per user (max), then summed: one
    shuffle instead of six distinct-count expansions.
    """
    enabled = projects.where(F.col("status") == "ENABLED").select(F.col("id").alias("project_id"))
    six = (*STAGES, "invoiced")
    per_user = (lifecycle.join(enabled, on="project_id", how="left_semi")
                .groupBy("project_id", "locale_id", "country", "user_id")
                .agg(*[F.max(s).alias(s) for s in six]))
    return per_user.groupBy("project_id", "locale_id", "country").agg(
        *[F.sum(s).cast("long").alias(f"{s}_users") for s in six])


# --- entry points --------------------------------------------------------------------


def build_lifecycle(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return contributor_lifecycle(t.memberships, t.contributors, t.access_changes, t.activity_log,
                                 published_lines(spark, tables_dir), as_of)


def lifecycle_table(spark: SparkSession, tables_dir: str) -> VersionedTable:
    """The shared lifecycle table of one source folder."""
    return shared_table(spark, tables_dir, "contributor_lifecycle", LIFECYCLE_SOURCES)


def contributor_lifecycle_job(spark: SparkSession, tables_dir: str,
                              as_of=DEFAULT_AS_OF) -> DataFrame:
    """Replace the lifecycle table, distributed by registration date and sorted by
    project and locale, so date-range and project filters skip most files."""
    return lifecycle_table(spark, tables_dir).commit(
        build_lifecycle(spark, tables_dir, as_of),
        lambda rows, path: write_clustered(rows, path, ["registration_date"], ["project_id", "locale_id"]))


def published_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lifecycle table the summaries read; built only if no run has written it."""
    rows = lifecycle_table(spark, tables_dir).read()
    return contributor_lifecycle_job(spark, tables_dir) if rows is None else rows


def stage_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stage_snapshot(t.memberships, t.contributors, t.access_changes, t.status_changes, t.activity_log)


def conversion_times_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conversion_times(published_lifecycle(spark, tables_dir))


def stage_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_totals(published_lifecycle(spark, tables_dir))


def snapshot_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_totals(stage_snapshot_job(spark, tables_dir))


def conversion_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return conversion_counts(published_lifecycle(spark, tables_dir), t.projects)


# --- DuckDB statements of the same results, for tests -------------------------------

def _in(values) -> str:
    return "(" + ", ".join(f"'{v}'" for v in values) + ")"


_BASE_SQL = f"""
base AS (
  SELECT m.id AS membership_id, m.user_id, m.project_id, m.locale_id, m.status AS membership_status,
         m.date_created AS registered_at, m.date_updated AS membership_updated_at, m.application_date,
         m.screened_date, m.active_date AS m_active_date, c.status AS user_status,
         upper(trim(c.country)) AS country
  FROM memberships m JOIN contributors c ON c.id = m.user_id
  WHERE c.status NOT IN {_in(STAFF_STATUSES)} AND regexp_full_match(upper(trim(c.country)), '[A-Z]{{2}}')
), logd AS (
  SELECT user_id, project_id,
         MAX(date_created) FILTER (WHERE status IN {_in(APPLIED_EVENTS)}) AS log_applied,
         MAX(date_created) FILTER (WHERE status IN {_in(SCREENED_EVENTS)}) AS log_screened,
         MAX(date_created) FILTER (WHERE status = 'ACTIVE') AS log_active
  FROM access_changes GROUP BY ALL
), ll AS (
  SELECT user_id, MAX(date_created) FILTER (WHERE type = 'LOGIN' AND login_result = 'SUCCESS') AS last_login_at,
         MAX(date_created) AS last_active_at
  FROM activity_log WHERE user_id IS NOT NULL GROUP BY 1
)"""


def _flag(rule: StageRule) -> str:
    hit = f"membership_status IN {_in(rule.membership)}"
    if rule.active_revoked:
        hit = f"({hit} OR (membership_status = 'REVOKED' AND m_active_date IS NOT NULL))"
    return f"CASE WHEN {hit} AND user_status IN {_in(rule.users)} THEN 1 ELSE 0 END AS {rule.name}"


def _lifecycle_sql() -> str:
    from crewlens.plans.invoicing import INVOICE_LINES_SQL

    flags = ",\n    ".join(_flag(r) for r in LIFECYCLE_RULES)
    return f"""
WITH invoice_lines AS ({INVOICE_LINES_SQL}), {_BASE_SQL},
paid AS (SELECT user_id, project_id, locale_id, MIN(requested_at) AS first_paid_at,
                MAX(requested_at) AS last_paid_at
         FROM invoice_lines WHERE invoice_status = 'PAID' GROUP BY ALL),
paid_any AS (SELECT DISTINCT user_id, project_id FROM invoice_lines WHERE invoice_status = 'PAID'),
r AS (
  SELECT b.*, logd.log_applied, logd.log_screened, logd.log_active, paid.first_paid_at,
         paid.last_paid_at, ll.last_login_at, ll.last_active_at, pa.user_id IS NOT NULL AS paid_on_project,
    {flags}
  FROM base b LEFT JOIN logd ON logd.user_id = b.user_id AND logd.project_id = b.project_id
  LEFT JOIN paid ON paid.user_id = b.user_id AND paid.project_id = b.project_id AND paid.locale_id = b.locale_id
  LEFT JOIN paid_any pa ON pa.user_id = b.user_id AND pa.project_id = b.project_id
  LEFT JOIN ll ON ll.user_id = b.user_id
)
SELECT membership_id, user_id, project_id, locale_id, country, user_status, membership_status,
  CAST(registered_at AS DATE) AS registration_date, registered, applied, screened, qualified,
  ready_to_contribute, CASE WHEN paid_on_project THEN 1 ELSE 0 END AS invoiced, registered_at,
  COALESCE(application_date, log_applied) AS applied_date,
  COALESCE(screened_date, log_screened) AS screened_date,
  COALESCE(log_active, m_active_date) AS active_date, first_paid_at, last_paid_at, last_login_at, last_active_at,
  date_diff('day', last_active_at, TIMESTAMP '2025-01-01 00:00:00') AS days_inactive,
  date_diff('day', last_login_at, TIMESTAMP '2025-01-01 00:00:00') AS days_since_login,
  date_diff('day', membership_updated_at, TIMESTAMP '2025-01-01 00:00:00') AS days_since_update,
  CASE WHEN qualified = 1 THEN COALESCE(log_active, registered_at) END AS qualified_date,
  CASE WHEN ready_to_contribute = 1 THEN log_active END AS ready_date
FROM r
"""


def _snapshot_sql() -> str:
    flags = ",\n    ".join(_flag(r) for r in SNAPSHOT_RULES)
    return f"""
WITH {_BASE_SQL},
r AS (
  SELECT b.*, logd.log_applied, logd.log_screened, logd.log_active, ll.last_login_at,
    {flags}
  FROM base b LEFT JOIN logd ON logd.user_id = b.user_id AND logd.project_id = b.project_id
  LEFT JOIN ll ON ll.user_id = b.user_id
), g AS (
  SELECT *, greatest(registered, applied * 2, screened * 3, qualified * 4, ready_to_contribute * 5) AS lvl FROM r
)
SELECT membership_id, user_id, project_id, locale_id, country, user_status, membership_status,
  registered, applied, screened, qualified, ready_to_contribute,
  CASE WHEN lvl >= 1 THEN registered_at END AS registered_date,
  CASE WHEN lvl >= 2 THEN COALESCE(application_date, log_applied) END AS applied_date,
  CASE WHEN lvl >= 3 THEN COALESCE(screened_date, log_screened) END AS screened_date,
  CASE WHEN lvl >= 4 THEN log_active END AS qualified_date,
  CASE WHEN user_status IN {_in(WORKING)} OR user_id IN (SELECT user_id FROM status_changes WHERE type = 'ACTIVE')
       THEN COALESCE(log_active, CASE WHEN membership_status = 'ACTIVE' THEN m_active_date END) END AS ready_date,
  last_login_at
FROM g WHERE lvl >= 1 OR ready_date IS NOT NULL
"""


CONTRIBUTOR_LIFECYCLE_SQL = _lifecycle_sql()
STAGE_SNAPSHOT_SQL = _snapshot_sql()

CONVERSION_TIMES_SQL = f"""
WITH l AS ({CONTRIBUTOR_LIFECYCLE_SQL})
SELECT project_id, locale_id,
  CAST(trunc(SUM(date_diff('day', registered_at, applied_date)) / COUNT(date_diff('day', registered_at, applied_date))) AS BIGINT) AS days_to_apply,
  CAST(trunc(SUM(date_diff('day', applied_date, screened_date)) / COUNT(date_diff('day', applied_date, screened_date))) AS BIGINT) AS days_to_screen,
  CAST(trunc(SUM(date_diff('day', screened_date, qualified_date)) / COUNT(date_diff('day', screened_date, qualified_date))) AS BIGINT) AS days_to_qualify,
  CAST(trunc(SUM(date_diff('day', qualified_date, ready_date)) / COUNT(date_diff('day', qualified_date, ready_date))) AS BIGINT) AS days_to_ready,
  CAST(trunc(SUM(date_diff('day', ready_date, first_paid_at)) / COUNT(date_diff('day', ready_date, first_paid_at))) AS BIGINT) AS days_to_first_invoice
FROM l GROUP BY ALL
"""

STAGE_TOTALS_SQL = f"""
WITH l AS ({CONTRIBUTOR_LIFECYCLE_SQL})
SELECT project_id, locale_id, country, SUM(registered) AS registered, SUM(applied) AS applied,
  SUM(screened) AS screened, SUM(qualified) AS qualified, SUM(ready_to_contribute) AS ready_to_contribute,
  COUNT(DISTINCT CASE WHEN first_paid_at IS NOT NULL THEN user_id END) AS invoiced_users,
  MAX(registration_date) AS latest_registration_date
FROM l GROUP BY ALL
"""

SNAPSHOT_TOTALS_SQL = f"""
WITH s AS ({STAGE_SNAPSHOT_SQL})
SELECT project_id, locale_id, country, SUM(registered) AS registered, SUM(applied) AS applied,
  SUM(screened) AS screened, SUM(qualified) AS qualified, SUM(ready_to_contribute) AS ready_to_contribute
FROM s GROUP BY ALL
"""

CONVERSION_COUNTS_SQL = f"""
WITH l AS ({CONTRIBUTOR_LIFECYCLE_SQL})
SELECT project_id, locale_id, country,
  COUNT(DISTINCT CASE WHEN registered = 1 THEN user_id END) AS registered_users,
  COUNT(DISTINCT CASE WHEN applied = 1 THEN user_id END) AS applied_users,
  COUNT(DISTINCT CASE WHEN screened = 1 THEN user_id END) AS screened_users,
  COUNT(DISTINCT CASE WHEN qualified = 1 THEN user_id END) AS qualified_users,
  COUNT(DISTINCT CASE WHEN ready_to_contribute = 1 THEN user_id END) AS ready_to_contribute_users,
  COUNT(DISTINCT CASE WHEN invoiced = 1 THEN user_id END) AS invoiced_users
FROM l WHERE project_id IN (SELECT id FROM projects WHERE status = 'ENABLED') GROUP BY ALL
"""
