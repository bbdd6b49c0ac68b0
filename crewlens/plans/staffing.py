"""Staffing against hiring targets: hourly coverage of the latest week, the time until
each target is met, whom to invite, and which projects share contributors."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crewlens.functions.dates import as_datetime, ts_literal
from crewlens.plans.common import DEFAULT_AS_OF
from crewlens.plans.recruiting import REACHABLE_SQL, reachable_users
from crewlens.sources.loads import max_value
from crewlens.sources.tables import Tables

HOURS_PER_WEEK = 168


def _enabled(projects: DataFrame) -> DataFrame:
    return projects.where(F.col("status") == "ENABLED").select(
        F.col("id").alias("project_id")).distinct()


def shift_coverage(items: DataFrame, rates: DataFrame, projects: DataFrame,
                   targets: DataFrame) -> DataFrame:
    """Per enabled project and hour of the week: contributors at work in the
    latest week with any work, and the gap to the hiring target.

    Hours count from Monday 00:00.  A span counts in every hour it covers any
    part of, also where it began before the week or ends after it.
    """
    spans = (items.where(F.col("end_date") > F.col("start_date"))
             .select(F.col("user_project_rate_id").alias("rate_id"), "start_date", "end_date")
             .join(rates.select(F.col("id").alias("rate_id"), "user_id", "project_id"), on="rate_id"))
    latest = max_value(spans, "start_date")
    # Without any span there is no week to report: every row is filtered out below.
    monday = (latest or dt.datetime(1970, 1, 5)).date()
    monday -= dt.timedelta(days=monday.weekday())
    start = dt.datetime.combine(monday, dt.time())
    week, after = ts_literal(start), ts_literal(start + dt.timedelta(days=7))

    def hours_in(end) -> F.Column:
        return F.timestamp_diff("MICROSECOND", week, end) / F.lit(3_600_000_000)

    first = F.floor(hours_in(F.greatest("start_date", week))).cast("int")
    last = F.ceil(hours_in(F.least("end_date", after))).cast("int") - 1
    working = (spans.where((F.col("start_date") < after) & (F.col("end_date") > week))
               .select("project_id", "user_id", F.explode(F.sequence(first, last)).alias("hour_of_week"))
               .groupBy("project_id", "hour_of_week")
               .agg(F.count_distinct("user_id").alias("active_contributors")))
    wanted = targets.where(F.col("target") > 0).groupBy("project_id").agg(
        F.sum("target").alias("target"))
    grid = (_enabled(projects).where(F.lit(latest is not None))
            .join(wanted, on="project_id", how="left")
            .withColumn("hour_of_week", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1)))))
    active = F.coalesce("active_contributors", F.lit(0)).cast("long")
    target = F.coalesce("target", F.lit(0)).cast("long")
    return grid.join(working, on=["project_id", "hour_of_week"], how="left").select(
        "project_id", F.lit(monday).alias("week_start"), "hour_of_week",
        active.alias("active_contributors"), target.alias("target"), (target - active).alias("gap"))


def hiring_forecast(targets: DataFrame, projects: DataFrame, memberships: DataFrame,
                    contributors: DataFrame, as_of=DEFAULT_AS_OF, pace_weeks: int = 12) -> DataFrame:
    """Per targeted project and locale: ready contributors, the gap, those who
    became ready in the last ``pace_weeks`` weeks, and the weeks to go at that pace.

    A target without a locale is met by memberships without one.
    """
    wanted = (targets.where(F.col("target") > 0)
              .join(_enabled(projects), on="project_id", how="left_semi")
              .groupBy("project_id", "locale_id").agg(F.sum("target").cast("long").alias("target")))
    working = contributors.where(F.col("status") == "ACTIVE").select(F.col("id").alias("user_id"))
    end = as_datetime(as_of)
    since = end - dt.timedelta(weeks=pace_weeks)
    started = F.col("first_active")
    ready = (memberships.where(F.col("status") == "ACTIVE")
             .join(working, on="user_id", how="left_semi")
             .groupBy("project_id", "locale_id", "user_id").agg(F.min("active_date").alias("first_active"))
             .groupBy(F.col("project_id").alias("ready_project"), F.col("locale_id").alias("ready_locale"))
             .agg(F.count(F.lit(1)).alias("ready"),
                  F.count_if((started >= ts_literal(since)) & (started < ts_literal(end))).alias("new")))
    joined = wanted.join(ready, on=(F.col("project_id") == F.col("ready_project"))
                         & F.col("locale_id").eqNullSafe(F.col("ready_locale")), how="left")
    out = joined.select(
        "project_id", "locale_id", "target", F.coalesce("ready", F.lit(0)).alias("ready_users"),
        F.greatest(F.col("target") - F.coalesce("ready", F.lit(0)), F.lit(0)).cast("long").alias("gap"),
        F.coalesce("new", F.lit(0)).alias("new_users"))
    weeks = F.when(F.col("gap") == 0, F.lit(0.0)).when(
        F.col("new_users") > 0, F.lit(float(pace_weeks)) * F.col("gap") / F.col("new_users"))
    return out.withColumn("weeks_to_fill", weeks)


def hiring_shortlist(forecast: DataFrame, memberships: DataFrame, contributors: DataFrame, activity: DataFrame,
                     locales: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Whom to invite for each unmet target: reachable contributors of its locale who never were on the project.

    Each list holds as many people as the target lacks, the latest login first.  Of a
    locale's contributors, only the first ones can be listed: as many as the target lacks
    and the project already had.  So people are ranked once per locale, and no target
    is paired with all of them.
    """
    wanted = (forecast.where("gap > 0").select("project_id", "locale_id", "gap")
              .join(locales.select(F.col("id").alias("locale_id"), F.col("code_3").alias("code")), "locale_id"))
    people = (reachable_users(contributors, activity, as_of).select("user_id", "last_login")
              .join(contributors.select(F.col("id").alias("user_id"), F.col("primary_locale").alias("code")), "user_id"))
    known = memberships.select("project_id", "user_id").distinct()
    had = (known.join(people.select("user_id", "code"), "user_id").groupBy("project_id", "code")
           .agg(F.count(F.lit(1)).alias("had")))
    wanted = wanted.join(had, ["project_id", "code"], "left").withColumn(
        "most", F.col("gap") + F.coalesce("had", F.lit(0)))
    most = max_value(wanted, "most") or 0
    latest_first = [F.desc("last_login"), F.col("user_id")]
    ranked = (people.withColumn("place", F.row_number().over(Window.partitionBy("code").orderBy(*latest_first)))
              .where(F.col("place") <= most))
    listed = ranked.join(wanted, "code").where("place <= most").join(known, ["project_id", "user_id"], "left_anti")
    position = F.row_number().over(Window.partitionBy("project_id", "locale_id").orderBy(*latest_first))
    return (listed.withColumn("position", position.cast("long")).where("position <= gap")
            .select("project_id", "locale_id", "position", "user_id", "last_login"))


def project_overlap(memberships: DataFrame) -> DataFrame:
    """How many active contributors each two projects share, and have together.

    Each project's contributors are reduced to a sketch of bounded size, so the pairs
    of projects are worked out without their people.  Numbers are exact while two
    projects have up to 4,096 contributors together, and estimates beyond.
    """
    sketches = (memberships.where(F.col("status") == "ACTIVE").groupBy("project_id")
                .agg(F.theta_sketch_agg("user_id", 12).alias("people")))
    other = sketches.select(F.col("project_id").alias("other_project_id"), F.col("people").alias("others"))
    return sketches.join(other, F.col("project_id") < F.col("other_project_id")).select(
        "project_id", "other_project_id",
        F.theta_sketch_estimate(F.theta_intersection("people", "others")).alias("shared_contributors"),
        F.theta_sketch_estimate(F.theta_union("people", "others", 12)).alias("all_contributors"))


def shift_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return shift_coverage(t.invoice_items, t.rates, t.projects, t.hiring_targets)


def hiring_forecast_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return hiring_forecast(t.hiring_targets, t.projects, t.memberships, t.contributors, as_of)


def hiring_shortlist_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return hiring_shortlist(hiring_forecast_job(spark, tables_dir, as_of), t.memberships, t.contributors, t.activity_log,
                            t.locales, as_of)


def project_overlap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return project_overlap(Tables(spark, tables_dir).memberships)


# --- DuckDB statements of the same results, for tests -------------------------------

SHIFT_COVERAGE_SQL = """
WITH s AS (
  SELECT r.user_id, r.project_id, i.start_date, i.end_date
  FROM invoice_items i JOIN rates r ON r.id = i.user_project_rate_id WHERE i.end_date > i.start_date
), w AS (SELECT CAST(date_trunc('week', MAX(start_date)) AS TIMESTAMP) AS monday FROM s),
now AS (SELECT s.* FROM s, w WHERE s.end_date > w.monday AND s.start_date < w.monday + INTERVAL 7 DAY),
g AS (
  SELECT p.id AS project_id, w.monday, CAST(h.range AS INTEGER) AS hour_of_week,
         w.monday + to_hours(h.range) AS hour_start
  FROM (SELECT DISTINCT id FROM projects WHERE status = 'ENABLED') p, range(168) h, w
  WHERE w.monday IS NOT NULL
), a AS (
  SELECT g.project_id, g.hour_of_week, COUNT(DISTINCT now.user_id) AS n
  FROM g JOIN now ON now.project_id = g.project_id AND now.start_date < g.hour_start + INTERVAL 1 HOUR
    AND now.end_date > g.hour_start GROUP BY ALL
), t AS (SELECT project_id, SUM(target) AS target FROM hiring_targets WHERE target > 0 GROUP BY 1)
SELECT g.project_id, CAST(g.monday AS DATE) AS week_start, g.hour_of_week,
       COALESCE(a.n, 0) AS active_contributors, COALESCE(t.target, 0) AS target,
       COALESCE(t.target, 0) - COALESCE(a.n, 0) AS gap
FROM g LEFT JOIN a USING (project_id, hour_of_week) LEFT JOIN t USING (project_id)
"""

HIRING_FORECAST_SQL = """
WITH t AS (
  SELECT project_id, locale_id, SUM(target) AS target FROM hiring_targets
  WHERE target > 0 AND project_id IN (SELECT id FROM projects WHERE status = 'ENABLED') GROUP BY ALL
), u AS (
  SELECT project_id, locale_id, user_id, MIN(active_date) AS since FROM memberships
  WHERE status = 'ACTIVE' AND user_id IN (SELECT id FROM contributors WHERE status = 'ACTIVE') GROUP BY ALL
), r AS (
  SELECT t.project_id, t.locale_id, t.target, COUNT(u.user_id) AS ready_users,
         COUNT(u.user_id) FILTER (u.since >= TIMESTAMP '2024-10-09' AND u.since < TIMESTAMP '2025-01-01') AS new_users
  FROM t LEFT JOIN u ON u.project_id = t.project_id AND u.locale_id IS NOT DISTINCT FROM t.locale_id GROUP BY ALL
)
SELECT project_id, locale_id, target, ready_users, GREATEST(target - ready_users, 0) AS gap, new_users,
       CASE WHEN target <= ready_users THEN 0.0
            WHEN new_users > 0 THEN 12.0 * (target - ready_users) / new_users END AS weeks_to_fill
FROM r
"""

HIRING_SHORTLIST_SQL = f"""
WITH f AS (SELECT f.*, l.code_3 FROM ({HIRING_FORECAST_SQL}) f JOIN locales l ON l.id = f.locale_id WHERE gap > 0),
u AS (SELECT r.user_id, r.last_login, c.primary_locale FROM ({REACHABLE_SQL}) r JOIN contributors c ON c.id = r.user_id)
SELECT f.project_id, f.locale_id,
       ROW_NUMBER() OVER (PARTITION BY f.project_id, f.locale_id ORDER BY u.last_login DESC, u.user_id) AS position,
       u.user_id, u.last_login
FROM f JOIN u ON u.primary_locale = f.code_3
WHERE NOT EXISTS (FROM memberships m WHERE m.project_id = f.project_id AND m.user_id = u.user_id)
QUALIFY position <= f.gap
"""

PROJECT_OVERLAP_SQL = """
WITH m AS (SELECT DISTINCT project_id, user_id FROM memberships WHERE status = 'ACTIVE'),
n AS (SELECT project_id, COUNT(*) AS people FROM m GROUP BY 1),
s AS (SELECT a.project_id, b.project_id AS other, COUNT(*) AS shared
      FROM m a JOIN m b ON a.user_id = b.user_id AND a.project_id < b.project_id GROUP BY ALL)
SELECT a.project_id, b.project_id AS other_project_id, COALESCE(s.shared, 0) AS shared_contributors,
       a.people + b.people - COALESCE(s.shared, 0) AS all_contributors
FROM n a JOIN n b ON a.project_id < b.project_id
LEFT JOIN s ON s.project_id = a.project_id AND s.other = b.project_id
"""
