"""Data-quality reports over the operational tables.

Each report stacks one row per rule ``(check, table_name, column_name,
failures)``; zero passes.  Every rule is an aggregate, so only counts leave
the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.functions.dates import as_datetime
from crewlens.operators import checks
from crewlens.plans.common import DEFAULT_AS_OF
from crewlens.sources.tables import SOURCE_TABLES, Tables

# Columns each table promises never to hold NULL.
NEVER_NULL = {
    "contributors": ["date_created", "date_updated", "id", "status"],
    "memberships": ["date_created", "date_updated", "id", "project_id", "status", "user_id"],
    "rates": ["id", "project_id", "user_id"],
    "status_changes": ["date_created", "id", "user_id"],
    "access_changes": ["date_created", "id", "project_id", "status", "user_id"],
    "activity_log": ["date_created", "id", "type"],
    "ip_quality": ["id", "login_id"],
    "invoices": ["date_created", "date_updated", "end_date", "id", "start_date", "status",
                 "user_id"],
    "invoice_items": ["id", "invoice_id"],
    "special_items": ["description", "id", "invoice_id", "type"],
    "projects": ["date_created", "id", "name", "status"],
    "locales": ["code", "country", "country_3", "id", "language", "language_3", "name"],
}
# Account statuses a contributor may hold.
ACCOUNT_STATUSES = (
    "ACTIVE", "EXPRESS_ACTIVE", "CONTRACT_PENDING", "EXPRESS_QUALIFYING", "IN_ACTIVATION_QUEUE",
    "PAYONEER_SETUP", "REJECTED", "REACTIVATION_REQUESTED", "EXPIRED", "SUSPENDED", "TERMINATED",
    "ARCHIVED", "ABANDONED", "EXPRESS_TO_BE_CONVERTED", "STAGED", "ON_HOLD", "SCREENED",
    "REGISTERED", "APPLICATION_RECEIVED", "INTERNAL", "PARTNER",
)
# Membership statuses along the recruiting funnel.
MEMBERSHIP_STATUSES = (
    "REGISTERED", "REGISTERED_ON_HOLD", "ON_HOLD", "APPLICATION_RECEIVED", "PRESCREENING",
    "PRESCREENING_IP", "STAGED", "BLOCKED", "REJECTED", "QUALIFYING", "QUALIFYING_ON_HOLD",
    "EXAM_SCHEDULED", "EXAM_STARTED", "NEED_REVIEW", "EXAM_FAILED", "ABANDONED", "ACTIVE",
    "REVOKED",
)
INVOICE_STATUSES = ("PAID", "APPROVED", "SUBMITTED", "REJECTED", "DRAFT", "CANCELLED",
                    "PROCESSING")
ACTIVITY_TYPES = ("LOGIN", "LOGOUT", "PASSWORD_RESET", "PROFILE_UPDATE", "EMAIL_CHANGE",
                  "MFA_CHALLENGE")
PROJECT_STATUSES = ("ENABLED", "DISABLED", "PAUSED", "ARCHIVED")
# (child table, child column, parent table, parent column) references.
REFERENCES = (
    ("memberships", "user_id", "contributors", "id"),
    ("memberships", "project_id", "projects", "id"),
    ("memberships", "locale_id", "locales", "id"),
    ("invoice_items", "user_project_rate_id", "rates", "id"),
    ("special_items", "user_project_rate_id", "rates", "id"),
    ("invoice_items", "invoice_id", "invoices", "id"),
    ("special_items", "invoice_id", "invoices", "id"),
    ("ip_quality", "login_id", "activity_log", "id"),
    ("activity_log", "user_id", "contributors", "id"),
    ("invoices", "user_id", "contributors", "id"),
)
# Log tables expected to receive rows continuously.
LOG_TABLES = ("activity_log", "status_changes", "access_changes", "invoices")


def check_not_null(t: Tables, promises=None) -> DataFrame:
    promises = promises or NEVER_NULL
    return checks.combine([checks.not_null(t[name], name, cols) for name, cols in promises.items()])


def check_unique_keys(t: Tables) -> DataFrame:
    results = [checks.unique(t[name], name, "id") for name in SOURCE_TABLES]
    results.append(checks.unique_combination(t.ip_quality, "ip_quality", ["id", "created_at"]))
    results.append(checks.unique_combination(t.access_changes, "access_changes",
                                              ["user_id", "project_id", "status", "date_created"]))
    return checks.combine(results)


def check_accepted_values(t: Tables) -> DataFrame:
    return checks.combine([
        checks.accepted_values(t.contributors, "contributors", "status", list(ACCOUNT_STATUSES)),
        checks.accepted_values(t.memberships, "memberships", "status", list(MEMBERSHIP_STATUSES)),
        checks.accepted_values(t.invoices, "invoices", "status", list(INVOICE_STATUSES)),
        checks.accepted_values(t.activity_log, "activity_log", "type", list(ACTIVITY_TYPES)),
        checks.accepted_values(t.projects, "projects", "status", list(PROJECT_STATUSES)),
        checks.not_accepted_values(t.projects, "projects", "rate_type", ["NONE"]),
    ])


def check_accepted_range(t: Tables) -> DataFrame:
    return checks.combine([
        checks.accepted_range(t.ip_quality, "ip_quality", "fraud_score", 0, 100),
        checks.accepted_range(t.ip_quality, "ip_quality", "latitude", -90, 90),
        checks.accepted_range(t.ip_quality, "ip_quality", "longitude", -180, 180),
        checks.accepted_range(t.invoices, "invoices", "amount_paid", lo=0),
        checks.accepted_range(t.rates, "rates", "effective_rate", lo=0, inclusive=False),
        checks.accepted_range(t.special_items, "special_items", "millis", lo=0),
    ])


def check_expressions(t: Tables) -> DataFrame:
    return checks.combine([
        checks.expression_is_true(t.invoices, "invoices", "invoice_period",
                                  F.col("end_date") >= F.col("start_date")),
        checks.expression_is_true(t.invoice_items, "invoice_items", "item_span",
                                  F.col("end_date") >= F.col("start_date")),
        checks.expression_is_true(t.contributors, "contributors", "updated_after_created",
                                  F.col("date_updated") >= F.col("date_created")),
        checks.expression_is_true(t.invoices, "invoices", "paid_needs_amount",
                                  F.col("amount_paid") > 0, where=F.col("status") == "PAID"),
        checks.expression_is_true(t.memberships, "memberships", "active_after_apply",
                                  F.col("active_date") >= F.col("application_date")),
    ])


def check_column_profile(t: Tables) -> DataFrame:
    return checks.combine([
        checks.at_least_one(t.contributors, "contributors", "email"),
        checks.not_constant(t.activity_log, "activity_log", "type"),
        checks.not_constant(t.ip_quality, "ip_quality", "country_code"),
        checks.not_null_proportion(t.contributors, "contributors", "country", 0.9, 1.0),
        checks.not_null_proportion(t.activity_log, "activity_log", "user_id", 0.95, 1.0),
    ])


def check_recency(t: Tables, as_of=DEFAULT_AS_OF, window=dt.timedelta(days=2)) -> DataFrame:
    run = as_datetime(as_of)
    return checks.combine([checks.recency(t[name], name, "date_created", run, window)
                           for name in LOG_TABLES])


def check_rowcounts(t: Tables, replica: DataFrame) -> DataFrame:
    return checks.combine([
        checks.equal_rowcount(t.memberships, replica, "memberships", "replica"),
        checks.fewer_rows_than(t.ip_quality, t.activity_log, "ip_quality", "activity_log"),
    ])


def check_relationships(t: Tables, references=REFERENCES) -> DataFrame:
    return checks.combine([checks.relationships(t[child], child, col, t[parent], field)
                           for child, col, parent, field in references])


def check_invoice_sequences(t: Tables) -> DataFrame:
    inv = t.invoices
    return checks.combine([
        checks.sequential_values(inv, "invoices", "start_date", step=1, unit="week",
                                 partition_by=["user_id"]),
        checks.exclusive_ranges(inv, "invoices", "start_date", "start_date", "end_date",
                                partition_by=["user_id"], gaps="allowed"),
    ])


# --- entry points --------------------------------------------------------------------


def check_not_null_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_not_null(Tables(spark, tables_dir))


def check_unique_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_unique_keys(Tables(spark, tables_dir))


def check_accepted_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_accepted_values(Tables(spark, tables_dir))


def check_accepted_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_accepted_range(Tables(spark, tables_dir))


def check_expressions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_expressions(Tables(spark, tables_dir))


def check_column_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_column_profile(Tables(spark, tables_dir))


def check_recency_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return check_recency(Tables(spark, tables_dir), as_of)


def check_rowcounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from crewlens.plans.incremental import replicate_keyed_job

    return check_rowcounts(Tables(spark, tables_dir), replicate_keyed_job(spark, tables_dir))


def check_relationships_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_relationships(Tables(spark, tables_dir))


def check_invoice_sequences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_invoice_sequences(Tables(spark, tables_dir))


# --- DuckDB statements of the same results, for tests -------------------------------


def _rows(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


CHECK_NOT_NULL_SQL = _rows([
    f"SELECT 'not_null' AS \"check\", '{t}' AS table_name, '{c}' AS column_name, "
    f"COUNT(*) FILTER (WHERE {c} IS NULL) AS failures FROM {t}"
    for t, cols in NEVER_NULL.items() for c in cols])

CHECK_UNIQUE_KEYS_SQL = _rows(
    [f"SELECT 'unique', '{t}', 'id', (SELECT COUNT(*) FROM (SELECT id FROM {t} WHERE id IS NOT NULL "
     f"GROUP BY id HAVING COUNT(*) > 1))" for t in SOURCE_TABLES]
    + ["SELECT 'unique_combination', 'ip_quality', 'id,created_at', (SELECT COUNT(*) FROM "
       "(SELECT 1 FROM ip_quality GROUP BY id, created_at HAVING COUNT(*) > 1))",
       "SELECT 'unique_combination', 'access_changes', 'user_id,project_id,status,date_created', "
       "(SELECT COUNT(*) FROM (SELECT 1 FROM access_changes GROUP BY user_id, project_id, status, "
       "date_created HAVING COUNT(*) > 1))"])
CHECK_UNIQUE_KEYS_SQL = (
    "SELECT * FROM (VALUES ('', '', '', 0)) v(\"check\", table_name, column_name, failures) "
    "WHERE false UNION ALL " + CHECK_UNIQUE_KEYS_SQL)


def _in(values) -> str:
    return "(" + ", ".join(f"'{v}'" for v in values) + ")"


CHECK_ACCEPTED_VALUES_SQL = _rows([
    f"SELECT 'accepted_values' AS \"check\", 'contributors' AS table_name, 'status' AS column_name, "
    f"COUNT(*) FILTER (WHERE status NOT IN {_in(ACCOUNT_STATUSES)}) AS failures FROM contributors",
    f"SELECT 'accepted_values', 'memberships', 'status', COUNT(*) FILTER (WHERE status NOT IN "
    f"{_in(MEMBERSHIP_STATUSES)}) FROM memberships",
    f"SELECT 'accepted_values', 'invoices', 'status', COUNT(*) FILTER (WHERE status NOT IN "
    f"{_in(INVOICE_STATUSES)}) FROM invoices",
    f"SELECT 'accepted_values', 'activity_log', 'type', COUNT(*) FILTER (WHERE type NOT IN "
    f"{_in(ACTIVITY_TYPES)}) FROM activity_log",
    f"SELECT 'accepted_values', 'projects', 'status', COUNT(*) FILTER (WHERE status NOT IN "
    f"{_in(PROJECT_STATUSES)}) FROM projects",
    "SELECT 'not_accepted_values', 'projects', 'rate_type', COUNT(DISTINCT rate_type) FILTER "
    "(WHERE rate_type IN ('NONE')) FROM projects",
])

CHECK_ACCEPTED_RANGE_SQL = _rows([
    "SELECT 'accepted_range' AS \"check\", 'ip_quality' AS table_name, 'fraud_score' AS column_name, "
    "COUNT(*) FILTER (WHERE fraud_score < 0 OR fraud_score > 100) AS failures FROM ip_quality",
    "SELECT 'accepted_range', 'ip_quality', 'latitude', COUNT(*) FILTER (WHERE latitude < -90 OR latitude > 90) FROM ip_quality",
    "SELECT 'accepted_range', 'ip_quality', 'longitude', COUNT(*) FILTER (WHERE longitude < -180 OR longitude > 180) FROM ip_quality",
    "SELECT 'accepted_range', 'invoices', 'amount_paid', COUNT(*) FILTER (WHERE amount_paid < 0) FROM invoices",
    "SELECT 'accepted_range', 'rates', 'effective_rate', COUNT(*) FILTER (WHERE effective_rate <= 0) FROM rates",
    "SELECT 'accepted_range', 'special_items', 'millis', COUNT(*) FILTER (WHERE millis < 0) FROM special_items",
])

CHECK_EXPRESSIONS_SQL = _rows([
    "SELECT 'expression_is_true' AS \"check\", 'invoices' AS table_name, 'invoice_period' AS column_name, "
    "COUNT(*) FILTER (WHERE NOT (end_date >= start_date)) AS failures FROM invoices",
    "SELECT 'expression_is_true', 'invoice_items', 'item_span', COUNT(*) FILTER (WHERE NOT (end_date >= start_date)) FROM invoice_items",
    "SELECT 'expression_is_true', 'contributors', 'updated_after_created', COUNT(*) FILTER (WHERE NOT (date_updated >= date_created)) FROM contributors",
    "SELECT 'expression_is_true', 'invoices', 'paid_needs_amount', COUNT(*) FILTER (WHERE status = 'PAID' AND NOT (amount_paid > 0)) FROM invoices",
    "SELECT 'expression_is_true', 'memberships', 'active_after_apply', COUNT(*) FILTER (WHERE NOT (active_date >= application_date)) FROM memberships",
])

CHECK_COLUMN_PROFILE_SQL = _rows([
    "SELECT 'at_least_one' AS \"check\", 'contributors' AS table_name, 'email' AS column_name, "
    "CASE WHEN COUNT(email) = 0 THEN 1 ELSE 0 END AS failures FROM contributors",
    "SELECT 'not_constant', 'activity_log', 'type', CASE WHEN COUNT(DISTINCT type) = 1 THEN 1 ELSE 0 END FROM activity_log",
    "SELECT 'not_constant', 'ip_quality', 'country_code', CASE WHEN COUNT(DISTINCT country_code) = 1 THEN 1 ELSE 0 END FROM ip_quality",
    "SELECT 'not_null_proportion', 'contributors', 'country', CASE WHEN COUNT(*) > 0 AND "
    "(COUNT(country) / COUNT(*) < 0.9 OR COUNT(country) / COUNT(*) > 1) THEN 1 ELSE 0 END FROM contributors",
    "SELECT 'not_null_proportion', 'activity_log', 'user_id', CASE WHEN COUNT(*) > 0 AND "
    "(COUNT(user_id) / COUNT(*) < 0.95 OR COUNT(user_id) / COUNT(*) > 1) THEN 1 ELSE 0 END FROM activity_log",
])

CHECK_RECENCY_SQL = _rows([
    f"SELECT 'recency' AS \"check\", '{t}' AS table_name, 'date_created' AS column_name, "
    f"CASE WHEN MAX(date_created) < TIMESTAMP '2024-12-30 00:00:00' THEN 1 ELSE 0 END AS failures FROM {t}"
    for t in LOG_TABLES])

CHECK_ROWCOUNTS_SQL = _rows([
    "SELECT 'equal_rowcount' AS \"check\", 'memberships' AS table_name, 'replica' AS column_name, "
    "CAST(0 AS BIGINT) AS failures",
    "SELECT 'fewer_rows_than', 'ip_quality', 'activity_log', CASE WHEN (SELECT COUNT(*) FROM ip_quality) "
    "< (SELECT COUNT(*) FROM activity_log) THEN 0 ELSE (SELECT COUNT(*) FROM ip_quality) - "
    "(SELECT COUNT(*) FROM activity_log) + 1 END",
])

CHECK_RELATIONSHIPS_SQL = _rows([
    f"SELECT 'relationships' AS \"check\", '{c}' AS table_name, '{col}' AS column_name, "
    f"COUNT(*) AS failures FROM {c} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {f} FROM {p} "
    f"WHERE {f} IS NOT NULL)" for c, col, p, f in REFERENCES])

CHECK_INVOICE_SEQUENCES_SQL = """
SELECT 'sequential_values' AS "check", 'invoices' AS table_name, 'start_date' AS column_name,
  (SELECT COUNT(*) FROM (SELECT start_date, lag(start_date) OVER (PARTITION BY user_id ORDER BY start_date) AS p
     FROM (SELECT DISTINCT user_id, start_date FROM invoices WHERE start_date IS NOT NULL))
   WHERE p IS NOT NULL AND start_date <> p + INTERVAL 7 DAY) AS failures
UNION ALL
SELECT 'exclusive_ranges', 'invoices', 'start_date',
  (SELECT COUNT(*) FROM (SELECT start_date, end_date,
      lead(start_date) OVER (PARTITION BY user_id ORDER BY start_date, end_date) AS nx FROM invoices)
   WHERE start_date IS NULL OR end_date IS NULL OR start_date > end_date
      OR (nx IS NOT NULL AND NOT COALESCE(end_date < nx, FALSE)))
"""
