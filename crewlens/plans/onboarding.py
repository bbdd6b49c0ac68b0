"""Onboarding: registration and qualification processes and their steps, quiz
attempts and the quiz dimension, hiring targets, mail opt-outs and contributor
attributes.

These jobs take their process, quiz, target, opt-out and attribute inputs as
DataFrames; column names are given in each docstring.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crewlens.functions.convert import json_field
from crewlens.functions.dates import ts_literal
from crewlens.plans.common import DEFAULT_AS_OF, WORKING_STATUSES
from crewlens.sources.tables import Tables

# Mail types whose opt-outs are not project opt-outs.
GENERAL_MAIL_TYPES = ("RECRUITMENT", "PROJECT_OPERATIONAL")
# Step attribute naming the quiz of a registration step, and its JSON key.
QUIZ_ATTRIBUTE = "Locale Quiz Mapping"
QUIZ_KEY = "quizId"
# Step attribute naming the document a qualification step asks to sign.
DOCUMENT_ATTRIBUTE = "Electronic Document"
COMPLETE = "COMPLETE"
# Membership statuses in which an application waits for its next step.
STEPS = ("REGISTERED", "APPLICATION_RECEIVED", "PRESCREENING_IP", "STAGED", "QUALIFYING", "EXAM_SCHEDULED", "EXAM_STARTED",
         "NEED_REVIEW")


def project_unsubscriptions(unsubscriptions: DataFrame, projects: DataFrame,
                            excluded_types=GENERAL_MAIL_TYPES) -> DataFrame:
    """Mail opt-outs on enabled projects, labelled ``id - name``.

    ``unsubscriptions``: user_id, project_id, type, is_unsubscribed (0/1).
    """
    enabled = projects.where(F.col("status") == "ENABLED").select(
        F.col("id").alias("project_id"), F.col("name").alias("project_name"))
    rows = unsubscriptions.where((F.col("is_unsubscribed") == 1)
                                 & ~F.col("type").isin(*excluded_types)
                                 & F.col("project_id").isNotNull())
    return rows.join(enabled, on="project_id", how="inner").select(
        "user_id", F.concat_ws(" - ", F.col("project_id").cast("string"), "project_name")
        .alias("project"), "type")


def bool_to_text(c) -> Column:
    """'True', 'False' or NULL from a 0/1 flag."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNull(), F.lit(None).cast("string")).when(col == 1, "True").otherwise("False")


def user_attributes(reachable: DataFrame, values: DataFrame, definitions: DataFrame,
                    projects: DataFrame) -> DataFrame:
    """Enabled attribute values of reachable contributors on enabled projects,
    with string, boolean and numeric values merged into one text.

    ``values``: user_id, project_id, attribute_id, string_value, numeric_value,
    boolean_value (0/1); ``definitions``: id, name, is_disabled (0/1);
    ``reachable``: user_id.
    """
    defs = definitions.where(F.col("is_disabled") == 0).select(
        F.col("id").alias("attribute_id"), F.col("name").alias("attribute"))
    enabled = projects.where(F.col("status") == "ENABLED").select(F.col("id").alias("project_id"))
    rows = (values.join(defs, on="attribute_id", how="inner")
            .join(enabled, on="project_id", how="left_semi")
            .join(reachable.select("user_id"), on="user_id", how="left_semi")
            .withColumn("boolean_text", bool_to_text("boolean_value")))
    merged = F.concat(F.coalesce("string_value", F.lit("")), F.coalesce("boolean_text", F.lit("")),
                      F.coalesce(F.col("numeric_value").cast("string"), F.lit("")))
    return rows.select("user_id", "attribute", "project_id", "string_value",
                       F.col("boolean_text").alias("boolean_value"), "numeric_value",
                       merged.alias("attribute_value"))


def _country_codes(locales: DataFrame) -> DataFrame:
    return (locales.where(F.col("country_3").isNotNull())
            .groupBy("country_3").agg(F.min(F.upper("country")).alias("country_2")))


def hiring_target_totals(targets: DataFrame, projects: DataFrame, locales: DataFrame,
                         contributors: DataFrame) -> DataFrame:
    """Sum of positive hiring targets on enabled projects by project, locale,
    country, language, owner and priority.

    ``targets``: id, project_id, locale_id, to_locale_id, owner_id, locale_lang,
    locale_country (3-letter), country, priority, target, date_created.
    """
    enabled = projects.where(F.col("status") == "ENABLED").select(F.col("id").alias("project_id"))
    names = locales.select(F.col("id").alias("locale_id"), F.col("name").alias("locale"))
    owners = contributors.select(F.col("id").alias("owner_id"),
                                 F.concat_ws(" ", F.trim("first_name"), F.trim("last_name"))
                                 .alias("owner_name"))
    rows = (targets.where(F.col("target") > 0)
            .join(enabled, on="project_id", how="left_semi")
            .join(names, on="locale_id", how="left")
            .join(_country_codes(locales).withColumnRenamed("country_3", "locale_country"),
                  on="locale_country", how="left")
            .join(owners, on="owner_id", how="left"))
    return rows.groupBy("project_id", "locale_id", "locale", "country_2", "owner_name",
                        F.col("locale_country").alias("dialect"),
                        F.col("country").alias("hiring_country"),
                        F.col("locale_lang").alias("language"), "priority").agg(
        F.sum("target").cast("long").alias("target"))


def hiring_target_facts(targets: DataFrame, projects: DataFrame,
                        external_id: str | None = None) -> DataFrame:
    """Each hiring target with its project's customer and external id (NULL
    when the project table carries none)."""
    ext = F.col(external_id) if external_id else F.lit(None).cast("string")
    proj = projects.select(F.col("id").alias("project_id"), "customer_id",
                           ext.alias("external_id"))
    return targets.join(proj, on="project_id", how="left").select(
        "project_id", F.col("id").alias("hiring_target_id"), "locale_id", "external_id",
        "customer_id", "to_locale_id", "locale_lang", "locale_country", "country",
        F.col("target").alias("hiring_target"), F.col("date_created").alias("target_created_at"))


def _latest_paid(lines: DataFrame) -> DataFrame:
    return (lines.where(F.col("invoice_status") == "PAID")
            .groupBy("user_id", "project_id", "locale_id")
            .agg(F.max("requested_at").alias("latest_paid_invoice")))


def _on_project(rows: DataFrame, project_id: int | None) -> DataFrame:
    """Rows of one project, or of all."""
    return rows if project_id is None else rows.where(F.col("project_id") == project_id)


def registration_processes(processes: DataFrame, memberships: DataFrame, contributors: DataFrame,
                           lines: DataFrame, project_id: int | None = None) -> DataFrame:
    """Per registration process (on ``project_id``, if given): seconds to complete (when
    COMPLETE), a ready flag (account working and membership ACTIVE), the latest
    paid invoice on this project and locale, and the latest paid invoice of the
    contributor on any other project.

    ``processes``: id, user_id, type, name, status, date_created, date_updated;
    ``memberships`` carries ``registration_process_id``.
    """
    m = _on_project(memberships, project_id).select(
        "user_id", F.col("registration_process_id").alias("id"), "project_id", "locale_id",
        F.col("status").alias("membership_status"))
    users = contributors.select(F.col("id").alias("user_id"), F.col("status").alias("user_status"))
    here = _latest_paid(lines).withColumnRenamed("latest_paid_invoice", "project_latest_paid_invoice")
    # The latest paid project of a contributor, and the latest invoice on any but that one,
    # together answer "latest on another project" for every project.
    paid = (lines.where((F.col("invoice_status") == "PAID") & F.col("project_id").isNotNull())
            .groupBy("user_id", "project_id").agg(F.max("requested_at").alias("paid_at")))
    top = paid.groupBy("user_id").agg(F.max(F.struct("paid_at", "project_id")).alias("top"))
    second = (paid.join(top, on="user_id").where(F.col("project_id") != F.col("top.project_id"))
              .groupBy("user_id").agg(F.max("paid_at").alias("second_paid_at")))
    other = top.join(second, on="user_id", how="left")
    rows = (processes.join(m, on=["user_id", "id"], how="inner")
            .join(users, on="user_id", how="left")
            .join(here, on=["user_id", "project_id", "locale_id"], how="left")
            .join(other, on="user_id", how="left"))
    ready = F.coalesce(F.col("user_status").isin(*WORKING_STATUSES)
                       & (F.col("membership_status") == "ACTIVE"), F.lit(False))
    return rows.select(
        "id", "user_id", "project_id", "locale_id", "type", "name", "status", "date_created",
        F.when(F.col("status") == COMPLETE,
               F.timestamp_diff("SECOND", F.col("date_created"), F.col("date_updated")))
        .alias("process_duration_seconds"),
        ready.alias("is_rtc"), "project_latest_paid_invoice",
        F.when(F.col("top.project_id") != F.col("project_id"), F.col("top.paid_at"))
        .otherwise(F.col("second_paid_at")).alias("other_latest_paid_invoice"))


def _step_seconds(lag_keys: list[str]) -> tuple[Column, Column]:
    w = Window.partitionBy(*lag_keys).orderBy("date_created", "step_order", "user_process_id")
    prev = F.lag("date_updated").over(w)
    done = F.col("step_status") == COMPLETE
    seconds = (F.when(done & (F.col("step_order") == 1),
                      F.timestamp_diff("SECOND", F.col("date_created"), F.col("date_updated")))
               .when(done & (F.col("step_order") > 1),
                     F.timestamp_diff("SECOND", F.col("previous_update"), F.col("date_updated"))))
    return prev, seconds


def quiz_attempts(attempts: DataFrame, resources: DataFrame, memberships: DataFrame,
                  project_id: int | None = None) -> DataFrame:
    """Attempts on qualification quizzes (of ``project_id``, if given), numbered per user, quiz and project.

    ``attempts``: quiz_id, user_id, status, result, score, date_created,
    date_updated; ``resources``: quiz_id, project_id, usage_type.
    """
    quizzes = (_on_project(resources, project_id).where(F.col("usage_type") == "QUALIFICATION")
               .select("quiz_id", "project_id").distinct())
    locale = (_on_project(memberships, project_id)
              .groupBy("user_id", "project_id")
              .agg(F.max_by("locale_id", F.struct("date_created", "id")).alias("locale_id")))
    w = Window.partitionBy("quiz_id", "project_id", "user_id").orderBy("date_created", "date_updated")
    return (attempts.join(quizzes, on="quiz_id", how="inner")
            .join(locale, on=["user_id", "project_id"], how="left")
            .select("quiz_id", "user_id", "project_id", "locale_id", "status", "result", "score",
                    "date_created", "date_updated",
                    F.row_number().over(w).alias("attempt_number")))


def registration_steps(steps: DataFrame, step_names: DataFrame, attributes: DataFrame,
                       memberships: DataFrame, attempts: DataFrame,
                       project_id: int | None = None) -> DataFrame:
    """Registration steps (on ``project_id``, if given) with durations and the latest quiz attempt.

    A completed first step runs from its creation; a later completed step runs
    from the previous step's update within the same process.  The quiz id is
    read from the step attribute's JSON (``[{"quizId": ...}]``), leniently.

    ``steps``: user_process_id, process_id, process_step_id, step_id, user_id,
    type, step_order, step_status, date_created, date_updated; ``step_names``:
    step_id, step_name; ``attributes``: process_step_id, user_process_id, name,
    value; ``memberships`` carries ``registration_process_id``.
    """
    m = _on_project(memberships, project_id).select(
        "user_id", F.col("registration_process_id").alias("user_process_id"), "project_id",
        "locale_id")
    quiz_attr = attributes.where(F.col("name") == QUIZ_ATTRIBUTE).select(
        "process_step_id", "user_process_id",
        json_field("value", 0, QUIZ_KEY).alias("quiz_id"))
    base = (steps.where(F.col("type") == "REGISTRATION_PROJECT")
            .join(m, on=["user_id", "user_process_id"], how="inner")
            .join(step_names, on="step_id", how="left")
            .join(quiz_attr, on=["process_step_id", "user_process_id"], how="left"))
    prev, seconds = _step_seconds(["user_id", "user_process_id"])
    timed = base.withColumn("previous_update", prev).withColumn("step_duration_seconds", seconds)
    ordered = Window.partitionBy("quiz_id", "user_id").orderBy("date_created")
    latest = (attempts.select(F.col("quiz_id").cast("string").alias("quiz_id"), "user_id",
                              "result", "score", "date_created")
              .withColumn("attempt_number", F.row_number().over(ordered))
              .groupBy("quiz_id", "user_id")
              .agg(F.max_by(F.struct("result", "score", "attempt_number"),
                            F.struct("date_created", "attempt_number")).alias("a")))
    return timed.join(latest, on=["quiz_id", "user_id"], how="left").select(
        "user_process_id", "process_id", "process_step_id", "user_id", "project_id", "locale_id",
        "date_created", "date_updated", "step_name", "step_order", "quiz_id",
        F.col("a.result").alias("quiz_result"), F.col("a.score").alias("quiz_score"),
        F.col("a.attempt_number").alias("attempt_number"), "step_status",
        "step_duration_seconds")


def qualification_steps(steps: DataFrame, processes: DataFrame, step_names: DataFrame,
                        attributes: DataFrame, memberships: DataFrame, signatures: DataFrame,
                        project_id: int | None = None) -> DataFrame:
    """Qualification steps (on ``project_id``, if given) with durations and signature state.

    Durations lag per contributor and project across processes.  The document to sign is
    the step's attribute value; no signature gives NOT_SIGNED, one SIGNED and
    several COSIGNED.  ``signatures``: user_id, document_id; ``memberships``
    carries ``qualification_process_id``.
    """
    m = _on_project(memberships, project_id).select(
        "user_id", F.col("qualification_process_id").alias("user_process_id"), "project_id",
        "locale_id")
    procs = processes.select(F.col("id").alias("user_process_id"),
                             F.col("status").alias("process_status"))
    doc = attributes.where(F.col("name") == DOCUMENT_ATTRIBUTE).select(
        "process_step_id", "user_process_id", F.col("value").alias("document_id"))
    signed = signatures.groupBy("user_id", "document_id").agg(
        F.count(F.lit(1)).alias("signatures_count"))
    base = (steps.where(F.col("type") == "QUALIFICATION_PROJECT")
            .join(procs, on="user_process_id", how="inner")
            .join(m, on=["user_id", "user_process_id"], how="inner")
            .join(step_names, on="step_id", how="left")
            .join(doc, on=["process_step_id", "user_process_id"], how="left")
            .join(signed, on=["user_id", "document_id"], how="left"))
    prev, seconds = _step_seconds(["user_id", "project_id"])
    n = F.col("signatures_count")
    state = F.when(n.isNull(), "NOT_SIGNED").when(n == 1, "SIGNED").otherwise("COSIGNED")
    return (base.withColumn("previous_update", prev)
            .withColumn("step_duration_seconds", seconds)
            .select("user_process_id", "process_step_id", "user_id", "project_id", "locale_id",
                    "date_created", "date_updated", "step_name", "document_id",
                    F.coalesce(n, F.lit(0)).alias("signatures_count"),
                    state.alias("signature_result"), "step_order", "step_status",
                    "process_status", "step_duration_seconds"))


def dim_quiz(quizzes: DataFrame, items: DataFrame, questions: DataFrame) -> DataFrame:
    """Quiz questions attached directly or through one of the quiz's items.

    A quiz without any question gets one row with a NULL question.
    ``quizzes``: id, title; ``items``: id, quiz_id; ``questions``: id, quiz_id,
    question_item_id, question_text.
    """
    q = quizzes.select(F.col("id").alias("quiz_id"), F.col("title").alias("quiz_title")).distinct()
    text = questions.select(F.col("id").alias("question_id"), "quiz_id", "question_item_id",
                            "question_text")
    through_items = text.drop("quiz_id").join(
        items.select(F.col("id").alias("question_item_id"), "quiz_id"), on="question_item_id")
    columns = ["quiz_id", "question_id", "question_text"]
    attached = text.select(*columns).unionByName(through_items.select(*columns)).distinct()
    return q.join(attached, on="quiz_id", how="left").select("quiz_id", "quiz_title", "question_id",
                                                             "question_text")


# --- entry points --------------------------------------------------------------------


def dim_quiz_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return dim_quiz(t.quizzes, t.quiz_question_items, t.quiz_questions)


def hiring_target_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return hiring_target_totals(t.hiring_targets, t.projects, t.locales, t.contributors)


def hiring_target_facts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return hiring_target_facts(t.hiring_targets, t.projects)


# --- DuckDB statements of the same results, for tests -------------------------------

DIM_QUIZ_SQL = """
SELECT DISTINCT z.id AS quiz_id, z.title AS quiz_title, q.id AS question_id, q.question_text
FROM quizzes z LEFT JOIN quiz_questions q
  ON q.quiz_id = z.id OR q.question_item_id IN (SELECT i.id FROM quiz_question_items i WHERE i.quiz_id = z.id)
"""

HIRING_TARGET_TOTALS_SQL = """
WITH codes AS (SELECT country_3, MIN(upper(country)) AS country_2 FROM locales
               WHERE country_3 IS NOT NULL GROUP BY 1)
SELECT t.project_id, t.locale_id, l.name AS locale, codes.country_2,
       CASE WHEN c.id IS NOT NULL THEN concat_ws(' ', trim(c.first_name), trim(c.last_name)) END AS owner_name,
       t.locale_country AS dialect, t.country AS hiring_country, t.locale_lang AS language, t.priority,
       SUM(t.target) AS target
FROM hiring_targets t LEFT JOIN locales l ON l.id = t.locale_id
LEFT JOIN codes ON codes.country_3 = t.locale_country LEFT JOIN contributors c ON c.id = t.owner_id
WHERE t.target > 0 AND t.project_id IN (SELECT id FROM projects WHERE status = 'ENABLED')
GROUP BY ALL
"""

HIRING_TARGET_FACTS_SQL = """
SELECT t.project_id, t.id AS hiring_target_id, t.locale_id, CAST(NULL AS VARCHAR) AS external_id,
       p.customer_id, t.to_locale_id, t.locale_lang, t.locale_country, t.country,
       t.target AS hiring_target, t.date_created AS target_created_at
FROM hiring_targets t LEFT JOIN projects p ON p.id = t.project_id
"""


def onboarding_stalls(access_changes: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Applications that wait in a step: since when, for how long, and how long others took there.

    Entries that repeat a status belong to one stay.  The usual time is the median of all
    ended stays in that step on that project.
    """
    own = Window.partitionBy("user_id", "project_id").orderBy("date_created", "id")
    stays = (access_changes.select("id", "user_id", "project_id", F.trim("status").alias("status"), "date_created")
             .withColumn("before", F.lag("status").over(own)).where("before is null or before <> status")
             .withColumn("until", F.lead("date_created").over(own)).where(F.col("status").isin(*STEPS)))

    def seconds(start: Column, end: Column) -> Column:
        return F.timestamp_diff("MICROSECOND", start, end) / 1e6

    since = F.col("date_created")
    usual = stays.where("until is not null").groupBy("project_id", "status").agg(
        F.median(seconds(since, F.col("until"))).alias("usual_seconds"))
    return stays.where("until is null").join(usual, ["project_id", "status"], "left").select(
        "user_id", "project_id", "status", since.alias("since"),
        F.greatest(seconds(since, ts_literal(as_of)), F.lit(0.0)).alias("waiting_seconds"), "usual_seconds")


def onboarding_stalls_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return onboarding_stalls(Tables(spark, tables_dir).access_changes, as_of)


ONBOARDING_STALLS_SQL = """
WITH r AS (
  SELECT id, user_id, project_id, trim(status) AS status, date_created,
         LAG(trim(status)) OVER (PARTITION BY user_id, project_id ORDER BY date_created, id) AS before FROM access_changes
), s AS (
  SELECT *, LEAD(date_created) OVER (PARTITION BY user_id, project_id ORDER BY date_created, id) AS until
  FROM r WHERE before IS NULL OR before <> status
), u AS (
  SELECT project_id, status, median((epoch_us(until) - epoch_us(date_created)) / 1e6) AS usual_seconds
  FROM s WHERE until IS NOT NULL GROUP BY ALL
)
SELECT s.user_id, s.project_id, s.status, s.date_created AS since,
       GREATEST((epoch_us(TIMESTAMP '2025-01-01') - epoch_us(s.date_created)) / 1e6, 0) AS waiting_seconds, u.usual_seconds
FROM s LEFT JOIN u USING (project_id, status)
WHERE s.until IS NULL AND s.status IN ('REGISTERED', 'APPLICATION_RECEIVED', 'PRESCREENING_IP', 'STAGED', 'QUALIFYING',
                                       'EXAM_SCHEDULED', 'EXAM_STARTED', 'NEED_REVIEW')
"""
