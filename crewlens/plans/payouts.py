"""Paying contributors: what is owed at each month's end, who is paid next, and payments without activity."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.functions.convert import array_text, period_end
from crewlens.functions.dates import ts_literal
from crewlens.operators.relational import join_case_insensitive, not_in
from crewlens.operators.tables import series
from crewlens.plans.common import DEFAULT_AS_OF, MALICIOUS
from crewlens.session import new_work_dir
from crewlens.sources.loads import write_bucketed
from crewlens.sources.tables import Tables

#: Invoices that were or will be paid.
OWED = ("PAID", "APPROVED", "PROCESSING")
#: Age classes of what is owed: up to 30 days, up to 60, up to 90, and older.
AGE_CLASSES, CLASS_DAYS = 4, 30


def payment_backlog(spark: SparkSession, invoices: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """What contributors were owed at the end of each complete month, by age.

    An invoice is owed from the end of its week until it is paid, which is taken as the day
    of its last update.  Every month since the first with anything owed has a row for
    each age class, also where it is empty.
    """
    status, now = F.col("status"), ts_literal(as_of).cast("date")
    settled = F.when(status == "PAID", F.least(F.to_date("date_updated"), now)).otherwise(now)
    amount = F.when(status == "PAID", F.col("amount_paid")).otherwise(F.col("amount_authorized"))
    # One row per day and month, however many invoices there are, before months are listed.
    spans = (invoices.where(status.isin(*OWED) & (amount > 0) & F.col("end_date").isNotNull())
             .groupBy("end_date", F.trunc(F.add_months(F.coalesce(settled, now), -1), "month").alias("last"))
             .agg(F.count(F.lit(1)).alias("invoices"), F.sum(amount).alias("amount"))
             .withColumn("first", F.trunc("end_date", "month")).where("first <= last"))
    month_end = period_end("month", "month")
    owed = (spans.withColumn("month", F.explode(F.expr("sequence(first, last, interval 1 month)")))
            .withColumn("generated_number", F.least(
                F.lit(AGE_CLASSES), F.floor(F.datediff(month_end, "end_date") / CLASS_DAYS) + 1))
            .groupBy("month", "generated_number")
            .agg(F.sum("invoices").alias("invoices"), F.sum("amount").alias("amount")))
    months = (spans.agg(F.min("first").alias("first"), F.trunc(F.add_months(now, -1), "month").alias("last"))
              .where("first is not null")
              .select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month")))
    classes = months.crossJoin(series(spark, AGE_CLASSES))  # four rows a month
    return classes.join(owed, ["month", "generated_number"], "left").select(
        month_end.alias("month_end"), period_end("month", "quarter").alias("quarter_end"),
        F.col("generated_number").cast("int").alias("age_class"), F.coalesce("invoices", F.lit(0)).alias("invoices"),
        F.coalesce("amount", F.lit(0)).cast("decimal(28,2)").alias("amount"))


def payout_batch(invoices: DataFrame, contributors: DataFrame) -> DataFrame:
    """Approved invoices to pay next, one row per contributor with the list of their invoices.

    Accounts closed for malicious behaviour are not paid, nor are others with the same
    e-mail address, whatever its case.  If the id of such an account is unknown, nobody is
    paid: the list cannot be trusted then.
    """
    closed = contributors.where(F.col("termination_reason") == MALICIOUS)
    address = F.upper(F.trim("email"))
    emails = closed.select(address.alias("closed_email")).where("closed_email <> ''").distinct()
    blocked = (join_case_insensitive(contributors.select("id", "email"), emails, "email", "closed_email")
               .select("id").unionByName(closed.select("id")))
    payable = invoices.where((F.col("status") == "APPROVED") & (F.col("amount_authorized") > 0))
    return (not_in(payable, blocked, "user_id", "id").groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("invoices"), F.sum("amount_authorized").alias("amount"),
                 array_text(F.array_sort(F.collect_list("id"))).alias("invoice_ids")))


def active_days(activity: DataFrame) -> DataFrame:
    """One row per user with the days on which their account did anything."""
    return (activity.where("user_id is not null and date_created is not null").groupBy("user_id")
            .agg(F.array_sort(F.collect_set(F.to_date("date_created"))).alias("days")))


def idle_payments(invoices: DataFrame, days: DataFrame) -> DataFrame:
    """Paid and approved invoices for weeks in which the contributor's account did nothing.

    ``last_active_on`` is the last active day before that week, NULL if there is none.
    """
    status = F.col("status")
    last = F.array_max(F.filter("days", lambda day: day <= F.col("end_date")))
    return (invoices.where(status.isin("PAID", "APPROVED") & (F.col("start_date") <= F.col("end_date")))
            .join(days, "user_id", "left").withColumn("last_active_on", last)
            .where("last_active_on is null or last_active_on < start_date")
            .select(F.col("id").alias("invoice_id"), "user_id", "status", "start_date", "end_date",
                    F.when(status == "PAID", F.col("amount_paid")).otherwise(F.col("amount_authorized")).alias("amount"),
                    "last_active_on", F.datediff("start_date", "last_active_on").alias("idle_days")))


def payment_backlog_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return payment_backlog(spark, Tables(spark, tables_dir).invoices, as_of)


def payout_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return payout_batch(t.invoices, t.contributors)


def idle_payments_job(spark: SparkSession, tables_dir: str, days_table: str | None = None,
                      buckets: int | None = None) -> DataFrame:
    """Compare the invoices with the catalog table ``days_table`` of active days, which is written if it is missing.

    The table is bucketed by user, so later runs that name it read it without a shuffle.
    """
    t = Tables(spark, tables_dir)
    days_table = days_table or f"active_days_{uuid.uuid4().hex[:12]}"
    if not spark.catalog.tableExists(days_table):
        write_bucketed(active_days(t.activity_log), days_table, new_work_dir(spark, "active_days"), "user_id",
                       buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))
    return idle_payments(t.invoices, spark.table(days_table))


# --- DuckDB statements of the same results, for tests --------------------------------

PAYMENT_BACKLOG_SQL = f"""
WITH owed AS (
  SELECT end_date, CASE status WHEN 'PAID' THEN amount_paid ELSE amount_authorized END AS amount,
         CASE WHEN status = 'PAID' THEN CAST(date_updated AS DATE) END AS paid_on
  FROM invoices WHERE status IN {OWED}
), months AS (
  SELECT last_day(CAST(m AS DATE)) AS month_end FROM range(
    (SELECT date_trunc('month', MIN(end_date)) FROM owed WHERE amount > 0 AND end_date < DATE '2025-01-01'
     AND (paid_on IS NULL OR paid_on > last_day(end_date))), TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) r(m)
), classes AS (SELECT month_end, c AS age_class FROM months, range(1, 5) r(c))
SELECT month_end, last_day(CAST(date_trunc('quarter', month_end) + INTERVAL 2 MONTH AS DATE)) AS quarter_end,
       CAST(age_class AS INTEGER) AS age_class, COUNT(end_date) AS invoices, COALESCE(SUM(amount), 0) AS amount
FROM classes LEFT JOIN owed ON amount > 0 AND end_date <= month_end AND (paid_on IS NULL OR paid_on > month_end)
  AND LEAST((month_end - end_date) // 30 + 1, 4) = age_class
GROUP BY month_end, age_class
"""

PAYOUT_BATCH_SQL = """
WITH closed AS (SELECT id, email FROM contributors WHERE termination_reason = 'MALICIOUSNESS'),
blocked AS (
  SELECT id FROM closed UNION ALL
  SELECT id FROM contributors WHERE trim(email) <> '' AND upper(trim(email)) IN (
    SELECT upper(trim(email)) FROM closed WHERE email IS NOT NULL)
)
SELECT user_id, COUNT(*) AS invoices, SUM(amount_authorized) AS amount,
       '[' || string_agg(CAST(id AS VARCHAR), ',' ORDER BY id) || ']' AS invoice_ids
FROM invoices WHERE status = 'APPROVED' AND amount_authorized > 0 AND user_id IS NOT NULL
  AND user_id NOT IN (SELECT id FROM blocked)
GROUP BY user_id
"""

IDLE_PAYMENTS_SQL = """
WITH days AS (SELECT DISTINCT user_id, CAST(date_created AS DATE) AS day FROM activity_log),
bills AS (
  SELECT row_number() OVER () AS k, i.* FROM invoices i
  WHERE status IN ('PAID', 'APPROVED') AND start_date <= end_date
), last AS (
  SELECT k, MAX(day) AS last_active_on FROM bills LEFT JOIN days ON days.user_id = bills.user_id AND day <= end_date
  GROUP BY k
)
SELECT id AS invoice_id, user_id, status, start_date, end_date,
       CASE status WHEN 'PAID' THEN amount_paid ELSE amount_authorized END AS amount,
       last_active_on, start_date - last_active_on AS idle_days
FROM bills JOIN last USING (k) WHERE last_active_on IS NULL OR last_active_on < start_date
"""
