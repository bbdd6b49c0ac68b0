"""Payment control: invoices against their lines, retention of paid contributors,
and the joint refresh of the invoicing tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crewlens.functions.dates import month_start, ts_literal
from crewlens.plans.common import DEFAULT_AS_OF, STAFF_STATUSES
from crewlens.plans.invoicing import (INVOICE_LINES_SQL, LINE_COLUMNS, avg_monthly_invoicers,
                                      build_invoice_lines, invoicing_users, paid_invoice_counts,
                                      payments_to_malicious, published_lines)
from crewlens.session import checkpoint_root
from crewlens.sources.loads import TableSet
from crewlens.sources.tables import Tables


class UnassignedLines(RuntimeError):
    """Some invoice lines name no invoice."""


def invoice_reconciliation(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Each paid or approved invoice beside the sum of its priced lines.

    ``outcome`` names the first mismatch found: lines without an invoice, no
    billed amount, no lines, lines without a price, then over- or underpaid.
    """
    status = F.col("status")
    billed = F.when(status == "PAID", F.col("amount_paid")).otherwise(F.col("amount_authorized"))
    bills = invoices.select(
        F.col("id").alias("invoice_id"), "user_id", status.alias("invoice_status"),
        F.coalesce(status.isin("PAID", "APPROVED"), F.lit(False)).alias("listed"),
        billed.cast("decimal(18,2)").alias("billed_amount"))
    sums = lines.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.count("amount_paid").alias("priced"),
        F.sum("amount_paid").alias("amount"))
    joined = bills.join(sums, on="invoice_id", how="full").where(
        F.coalesce(F.col("listed"), F.lit(True)))
    out = joined.select(
        "invoice_id", "user_id", "invoice_status", "billed_amount", "listed",
        F.coalesce("line_count", F.lit(0)).cast("long").alias("lines"),
        F.coalesce(F.col("line_count") - F.col("priced"), F.lit(0)).cast("long").alias("unpriced_lines"),
        F.coalesce("amount", F.lit(0)).cast("decimal(28,2)").alias("lines_amount"),
    ).withColumn("difference", (F.col("billed_amount") - F.col("lines_amount")).cast("decimal(29,2)"))
    outcome = (F.when(F.col("listed").isNull(), "no invoice")
               .when(F.col("billed_amount").isNull(), "no amount")
               .when(F.col("lines") == 0, "no lines")
               .when(F.col("unpriced_lines") > 0, "unpriced")
               .when(F.col("difference") == 0, "match")
               .when(F.col("difference") > 0, "overpaid").otherwise("underpaid"))
    return out.withColumn("outcome", outcome).drop("listed")


def invoicing_retention(invoices: DataFrame, contributors: DataFrame) -> DataFrame:
    """Of the contributors first paid in a month, how many are paid in each later month.

    Every cohort has a row for each month up to the latest paid one, also where
    nobody of it was paid.
    """
    people = contributors.where(~F.col("status").isin(*STAFF_STATUSES)).select(
        F.col("id").alias("user_id"))
    paid = (invoices.where((F.col("status") == "PAID") & F.col("start_date").isNotNull())
            .select("user_id", month_start("start_date").cast("date").alias("month"))
            .join(people, on="user_id", how="left_semi"))
    # A contributor's set holds calendar months, so it stays small however much they invoice.
    users = paid.groupBy("user_id").agg(F.min("month").alias("cohort_month"),
                                        F.collect_set("month").alias("months"))
    active = (users.select("cohort_month", F.explode("months").alias("month"))
              .groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active")))
    cohorts = active.groupBy("cohort_month").agg(
        F.max("month").alias("last"),
        F.sum(F.when(F.col("month") == F.col("cohort_month"), F.col("active"))).alias("cohort_size"))
    # One row per cohort month: the unpartitioned window sees a few rows only.
    latest = F.max("last").over(Window.partitionBy())
    spine = cohorts.withColumn("latest", latest).select(
        "cohort_month", "cohort_size",
        F.explode(F.expr("sequence(cohort_month, latest, interval 1 month)")).alias("month"))
    active_count = F.coalesce("active", F.lit(0))
    return spine.join(active, on=["cohort_month", "month"], how="left").select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"), "cohort_size",
        active_count.alias("active_contributors"),
        (active_count / F.col("cohort_size")).cast("double").alias("retention"))


def invoicing_tables(spark: SparkSession, tables_dir: str) -> TableSet:
    """The jointly published invoicing tables of one source folder."""
    source = hashlib.md5(tables_dir.rstrip("/").encode()).hexdigest()
    return TableSet(spark, f"{checkpoint_root(spark)}/crewlens/invoicing/{source}")


def refresh_invoicing(target: TableSet, t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rebuild the line table and its four summaries and publish all five together.

    The summaries read the lines that this run wrote.  A line without an
    invoice id fails the run, and readers keep the tables of the run before.
    Returns one row per table with its row count.
    """
    run = target.start()
    lines = target.write(run, "invoice_lines", build_invoice_lines(t).select(*LINE_COLUMNS))
    if not lines.where(F.col("invoice_id").isNull()).isEmpty():
        raise UnassignedLines("invoice lines without an invoice id; nothing was published")
    written = {
        "invoice_lines": lines,
        "invoicing_users": target.write(
            run, "invoicing_users", invoicing_users(lines, t.contributors, t.projects, as_of)),
        "paid_invoice_counts": target.write(
            run, "paid_invoice_counts", paid_invoice_counts(lines, t.contributors, as_of)),
        "avg_monthly_invoicers": target.write(
            run, "avg_monthly_invoicers",
            avg_monthly_invoicers(lines, t.contributors, t.projects, as_of)),
        "payments_to_malicious": target.write(
            run, "payments_to_malicious", payments_to_malicious(lines, t.contributors)),
    }
    target.publish(run)
    report = None
    for name, table in written.items():
        row = table.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", ts_literal(as_of).alias("as_of"))
        report = row if report is None else report.unionByName(row)
    return report


def invoice_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invoice_reconciliation(published_lines(spark, tables_dir),
                                  Tables(spark, tables_dir).invoices)


def invoicing_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return invoicing_retention(t.invoices, t.contributors)


def invoicing_refresh_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return refresh_invoicing(invoicing_tables(spark, tables_dir), Tables(spark, tables_dir), as_of)


# --- DuckDB statements of the same results, for tests -------------------------------

INVOICE_RECONCILIATION_SQL = f"""
WITH lines AS ({INVOICE_LINES_SQL}),
s AS (SELECT invoice_id, COUNT(*) AS n, COUNT(*) FILTER (amount_paid IS NULL) AS unpriced,
             COALESCE(SUM(amount_paid), 0) AS amount FROM lines GROUP BY invoice_id),
r AS (
  SELECT v.id AS invoice_id, v.user_id, v.status AS invoice_status,
         CASE v.status WHEN 'PAID' THEN v.amount_paid ELSE v.amount_authorized END AS billed_amount,
         COALESCE(s.n, 0) AS lines, COALESCE(s.unpriced, 0) AS unpriced_lines,
         COALESCE(s.amount, 0) AS lines_amount, FALSE AS orphan
  FROM invoices v LEFT JOIN s ON s.invoice_id = v.id WHERE v.status IN ('PAID', 'APPROVED')
  UNION ALL
  SELECT s.invoice_id, NULL, NULL, NULL, s.n, s.unpriced, s.amount, TRUE
  FROM s WHERE NOT EXISTS (SELECT 1 FROM invoices v WHERE v.id = s.invoice_id)
)
SELECT invoice_id, user_id, invoice_status, billed_amount, lines, unpriced_lines, lines_amount,
       billed_amount - lines_amount AS difference,
       CASE WHEN orphan THEN 'no invoice' WHEN billed_amount IS NULL THEN 'no amount'
            WHEN lines = 0 THEN 'no lines' WHEN unpriced_lines > 0 THEN 'unpriced'
            WHEN billed_amount = lines_amount THEN 'match'
            WHEN billed_amount > lines_amount THEN 'overpaid' ELSE 'underpaid' END AS outcome
FROM r
"""

INVOICING_RETENTION_SQL = """
WITH p AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', start_date) AS DATE) AS month FROM invoices
  WHERE status = 'PAID' AND start_date IS NOT NULL
    AND user_id IN (SELECT id FROM contributors WHERE status NOT IN ('INTERNAL', 'PARTNER'))
), c AS (SELECT user_id, MIN(month) AS cohort_month FROM p GROUP BY user_id),
months AS (SELECT CAST(unnest(generate_series(MIN(month), MAX(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM p)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, m.month) AS INTEGER) AS months_since,
       COUNT(DISTINCT c.user_id) AS cohort_size, COUNT(DISTINCT p.user_id) AS active_contributors,
       COUNT(DISTINCT p.user_id) / COUNT(DISTINCT c.user_id) AS retention
FROM c JOIN months m ON m.month >= c.cohort_month
LEFT JOIN p ON p.user_id = c.user_id AND p.month = m.month
GROUP BY c.cohort_month, m.month
"""
