"""Invoicing: the priced invoice-line table and the payment summaries built on it.

Regular lines pay worked hours or units at the contributor's project rate;
special lines (training, bonus, meeting, adjustment) carry their own amount.
All summaries read the written line table, so it is priced once per run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crewlens.functions.dates import (boundary_diff, minus_months, ts_literal,
                                      month_label, month_start, week_start)
from crewlens.functions.numbers import width_bucket
from crewlens.operators.tables import union_tables, with_safe_sum
from crewlens.plans.common import DEFAULT_AS_OF, MALICIOUS, STAFF_STATUSES
from crewlens.session import checkpoint_root
from crewlens.sources.loads import VersionedTable
from crewlens.sources.tables import Tables, files_stamp, table_path

# Tables the lines are priced from.
LINE_SOURCES = ("invoice_items", "special_items", "rates", "projects", "invoices", "contributors")
LINE_COLUMNS = [
    "line_kind", "line_id", "invoice_id", "user_id", "project_id", "locale_id",
    "user_country", "invoice_status", "invoice_start_date", "invoice_end_date",
    "requested_at", "updated_at", "client_id", "project_type", "rate_type", "units",
    "effective_rate", "worked_hours", "amount_paid",
]


def invoice_context(invoices: DataFrame, contributors: DataFrame) -> DataFrame:
    """One row per invoice with its contributor's country."""
    users = contributors.select(F.col("id").alias("inv_user_id"),
                                F.col("country").alias("user_country"))
    inv = invoices.select(
        F.col("id").alias("invoice_id"), F.col("user_id").alias("inv_user_id"),
        F.col("status").alias("invoice_status"),
        F.col("start_date").alias("invoice_start_date"),
        F.col("end_date").alias("invoice_end_date"),
        F.col("date_created").alias("requested_at"),
        F.col("date_updated").alias("updated_at"))
    return inv.join(users, on="inv_user_id", how="left")


def invoice_lines(items: DataFrame, special_items: DataFrame, rates: DataFrame,
                  projects: DataFrame, invoices: DataFrame, contributors: DataFrame) -> DataFrame:
    """One priced row per regular and special invoice line.

    Regular lines take user, project, locale and rate from their rate row.
    Hours are minute boundaries crossed over the worked span, divided by 60.
    HOURLY projects pay minutes x rate / 60 and PIECERATE projects units x rate,
    both rounded half-up to cents and NULL where a factor is missing; other rate
    types pay 0.  A span without start or end counts no minutes.  Special lines keep their own amount and project.  Unmatched
    lookups give NULLs; no line is ever dropped.
    """
    minutes = F.coalesce(boundary_diff("minute", "start_date", "end_date"), F.lit(0)).cast("long")
    regular = items.select(
        F.lit("regular").alias("line_kind"), F.col("id").alias("line_id"), "invoice_id",
        F.col("user_project_rate_id").alias("rate_id"),
        F.lit(None).cast("long").alias("own_project_id"),
        F.col("units_of_work_completed").cast("long").alias("raw_units"),
        minutes.alias("minutes"),
        F.lit(None).cast("string").alias("own_type"),
        F.lit(None).cast("decimal(18,4)").alias("own_rate"),
        F.lit(None).cast("long").alias("millis"),
        F.lit(None).cast("decimal(18,2)").alias("own_amount"))
    special = special_items.select(
        F.lit("special").alias("line_kind"), F.col("id").alias("line_id"), "invoice_id",
        F.col("user_project_rate_id").alias("rate_id"),
        F.col("project_id").alias("own_project_id"),
        F.lit(None).cast("long").alias("raw_units"),
        F.lit(None).cast("long").alias("minutes"),
        F.col("type").alias("own_type"),
        F.col("rate").cast("decimal(18,4)").alias("own_rate"),
        F.col("millis"), F.col("dollar_amount").alias("own_amount"))
    rate_rows = rates.select(F.col("id").alias("rate_id"), F.col("user_id").alias("rate_user_id"),
                             F.col("project_id").alias("rate_project_id"),
                             F.col("locale_id"), F.col("effective_rate").alias("rate_value"))
    proj = projects.select(F.col("id").alias("project_id"), F.col("customer_id").alias("client_id"),
                           F.col("type").alias("project_type"),
                           F.col("rate_type").alias("project_rate_type"))
    is_regular = F.col("line_kind") == "regular"
    lines = (regular.unionByName(special)
             .join(rate_rows, on="rate_id", how="left")
             .withColumn("project_id", F.when(is_regular, F.col("rate_project_id"))
                         .otherwise(F.col("own_project_id")))
             .join(proj, on="project_id", how="left")
             .join(invoice_context(invoices, contributors), on="invoice_id", how="left"))

    rate = F.col("rate_value")
    hourly = F.round(F.col("minutes").cast("decimal(20,0)") * rate / F.lit(60), 2)
    piece = F.round(F.col("raw_units").cast("decimal(20,0)") * rate, 2)
    regular_amount = (F.when(F.col("project_rate_type") == "HOURLY", hourly)
                      .when(F.col("project_rate_type") == "PIECERATE", piece)
                      .otherwise(F.lit(0)))
    regular_hours = F.col("minutes").cast("decimal(20,0)") / F.lit(60)
    special_hours = F.expr("millis div 3600000").cast("decimal(20,0)")
    return lines.select(
        "line_kind", "line_id", "invoice_id",
        F.when(is_regular, F.col("rate_user_id")).otherwise(F.col("inv_user_id")).alias("user_id"),
        "project_id", "locale_id", "user_country", "invoice_status", "invoice_start_date",
        "invoice_end_date", "requested_at", "updated_at", "client_id", "project_type",
        F.when(is_regular, F.col("project_rate_type")).otherwise(F.col("own_type"))
        .alias("rate_type"),
        F.when(is_regular, F.coalesce(F.col("raw_units"), F.lit(0))).cast("long").alias("units"),
        F.when(is_regular, rate).otherwise(F.col("own_rate")).cast("decimal(18,4)")
        .alias("effective_rate"),
        F.when(is_regular, regular_hours).otherwise(special_hours).cast("decimal(24,6)")
        .alias("worked_hours"),
        F.when(is_regular, regular_amount).otherwise(F.col("own_amount")).cast("decimal(18,2)")
        .alias("amount_paid"))


def build_invoice_lines(t: Tables) -> DataFrame:
    return invoice_lines(t.invoice_items, t.special_items, t.rates, t.projects, t.invoices,
                         t.contributors)


def shared_table(spark: SparkSession, tables_dir: str, name: str, sources: tuple[str, ...]) -> VersionedTable:
    """A table built from the ``sources`` of one folder and read by several jobs.

    Its place depends on the source files' names, sizes and times, so rows of
    another folder, or of files replaced since, are never read in its stead.
    """
    stamp = files_stamp(spark, [table_path(tables_dir, source) for source in sources])
    return VersionedTable(spark, f"{checkpoint_root(spark)}/crewlens/{name}/{stamp}")


def lines_table(spark: SparkSession, tables_dir: str) -> VersionedTable:
    """The shared line table of one source folder."""
    return shared_table(spark, tables_dir, "invoice_lines", LINE_SOURCES)


def published_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The invoice-line table the summaries read; priced only if no run has written it."""
    lines = lines_table(spark, tables_dir).read()
    return invoice_lines_job(spark, tables_dir) if lines is None else lines


def _request_cutoff(as_of) -> dt.datetime:
    """Midnight of the date three months before ``as_of``."""
    d = minus_months(as_of, 3)
    return dt.datetime(d.year, d.month, d.day)


def invoicing_users(lines: DataFrame, contributors: DataFrame, projects: DataFrame,
                    as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per contributor, project, locale, status and rate type over three months:
    mean quantity and amount per request, first and last request, request count.

    A request is one invoice submission on one project and locale: its lines
    are summed first.  Quantity is hours plus units, NULL for requests made of
    special lines only.  Contributors without requests keep one row, count 0.
    """
    cutoff = _request_cutoff(as_of)
    request_keys = ["user_id", "project_id", "locale_id", "requested_at", "invoice_status",
                    "rate_type"]
    requests = (lines.where(F.col("requested_at") > ts_literal(cutoff))
                .groupBy(*request_keys)
                .agg((F.sum("worked_hours") + F.sum("units")).alias("quantity"),
                     F.sum("amount_paid").alias("amount")))
    per_group = (requests.groupBy("user_id", "project_id", "locale_id", "invoice_status",
                                  "rate_type")
                 .agg(F.avg("quantity").cast("decimal(38,6)").alias("avg_quantity"),
                      F.avg("amount").cast("decimal(38,6)").alias("avg_amount"),
                      F.min("requested_at").alias("first_request"),
                      F.max("requested_at").alias("last_request"),
                      F.count(F.lit(1)).alias("invoice_count")))
    users = contributors.select(F.col("id").alias("user_id"), "country")
    names = projects.select(F.col("id").alias("project_id"), F.col("name").alias("project_name"))
    return (users.join(per_group, on="user_id", how="left")
            .join(names, on="project_id", how="left")
            .select("user_id", "project_id", "locale_id", "invoice_status", "rate_type",
                    "country", "project_name", "avg_quantity", "avg_amount", "first_request",
                    "last_request",
                    F.coalesce(F.col("invoice_count"), F.lit(0)).cast("long")
                    .alias("invoice_count")))


def paid_invoice_counts(lines: DataFrame, contributors: DataFrame,
                        as_of=DEFAULT_AS_OF) -> DataFrame:
    """Paid requests in the last three months per contributor, project and locale."""
    cutoff = _request_cutoff(as_of)
    requests = (lines.where((F.col("invoice_status") == "PAID")
                            & (F.col("requested_at") > ts_literal(cutoff))
                            & F.col("project_id").isNotNull())
                .select("project_id", "user_id", "locale_id", "requested_at", "invoice_status",
                        "rate_type").distinct())
    counts = requests.groupBy("user_id", "project_id", "locale_id").agg(
        F.count(F.lit(1)).alias("paid_requests"))
    users = contributors.select(F.col("id").alias("user_id"), "country")
    return counts.join(users, on="user_id", how="inner").select(
        "user_id", "project_id", "locale_id", "country", "paid_requests")


def avg_monthly_invoicers(lines: DataFrame, contributors: DataFrame, projects: DataFrame,
                          as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mean monthly distinct non-staff invoicers per enabled project, country and locale.

    Months without lines are not counted as zeros; the mean is truncated.
    """
    since = minus_months(as_of, 3).date()
    non_staff = contributors.where(~F.col("status").isin(*STAFF_STATUSES)).select(
        F.col("id").alias("user_id"))
    enabled = projects.where(F.col("status") == "ENABLED").select(F.col("id").alias("project_id"))
    monthly = (lines.withColumn("month", month_start("invoice_start_date"))
               .where(F.col("month") >= F.lit(since))
               .join(non_staff, on="user_id", how="left_semi")
               .join(enabled, on="project_id", how="left_semi")
               .groupBy("project_id", "user_country", "locale_id", "month")
               .agg(F.count_distinct("user_id").alias("invoicers")))
    return (monthly.groupBy("project_id", F.col("user_country").alias("country"), "locale_id")
            .agg(F.expr("sum(invoicers) div count(1)").cast("long").alias("avg_invoicers")))


def payments_to_malicious(lines: DataFrame, contributors: DataFrame) -> DataFrame:
    """Per project, client and payment month: total paid beside lines and amount
    paid to contributors terminated for maliciousness (months with such pay only)."""
    bad = contributors.where(F.col("termination_reason") == MALICIOUS).select(
        F.col("id").alias("user_id"), F.lit(True).alias("malicious"))
    paid = (lines.where((F.col("invoice_status") == "PAID") & F.col("amount_paid").isNotNull())
            .withColumn("payment_month", month_label("invoice_start_date"))
            .join(bad, on="user_id", how="left"))
    is_bad = F.coalesce(F.col("malicious"), F.lit(False))
    out = (paid.where(F.col("project_id").isNotNull() & F.col("client_id").isNotNull())
           .groupBy("project_id", "project_type", "client_id", "payment_month")
           .agg(F.sum("amount_paid").cast("decimal(28,2)").alias("total_amount_paid"),
                F.count_if(is_bad).alias("malicious_line_count"),
                F.sum(F.when(is_bad, F.col("amount_paid"))).cast("decimal(28,2)")
                .alias("malicious_amount_paid")))
    return out.where(F.col("malicious_line_count") > 0).select(
        "project_id", "project_type", "client_id", "payment_month", "total_amount_paid",
        "malicious_line_count", "malicious_amount_paid")


def invoice_exposure(invoices: DataFrame, contributors: DataFrame) -> DataFrame:
    """Distinct paid and approved invoice amounts per contributor.

    Two invoices with equal user, status, start date and amount collapse into
    one row, as a set union does.  The payee account is not in this data: NULL.
    """
    known = invoices.join(contributors.select(F.col("id").alias("user_id")), on="user_id",
                          how="left_semi")
    status = F.col("status")
    amount = (F.when(status == "PAID", F.col("amount_paid"))
              .when(status == "APPROVED", F.col("amount_authorized")))
    keep = ((status == "PAID") & F.col("amount_paid").isNotNull()) | (status == "APPROVED")
    return (known.where(keep)
            .select("user_id", status.alias("invoice_status"),
                    F.col("start_date").alias("invoice_date"),
                    amount.cast("decimal(18,2)").alias("amount"),
                    F.lit(None).cast("long").alias("payee_id"))
            .distinct())


def invoice_lines_union(items: DataFrame, special_items: DataFrame) -> DataFrame:
    """Regular and special lines stacked by column name, labelled by source table."""
    return union_tables([items, special_items], source_column="source_table",
                        source_names=["invoice_items", "special_items"])


def invoice_safe_totals(invoices: DataFrame) -> DataFrame:
    """Per invoice: paid plus authorised amount with NULL as zero."""
    amounts = invoices.select("id", "amount_paid", "amount_authorized")
    return with_safe_sum(amounts, ["amount_paid", "amount_authorized"], "safe_total").withColumn(
        "safe_total", F.col("safe_total").cast("decimal(19,2)"))


def invoice_amount_histogram(invoices: DataFrame, lo: float = 0, hi: float = 500,
                             n: int = 10) -> DataFrame:
    """Invoices and paid amount per equal-width bucket, with under- and overflow."""
    return (invoices.withColumn("bucket", width_bucket("amount_paid", lo, hi, n))
            .groupBy("bucket")
            .agg(F.count(F.lit(1)).alias("invoices"),
                 F.sum("amount_paid").cast("decimal(28,2)").alias("amount")))


def approx_monthly_invoicers(lines: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct invoicing contributors per project and invoice month.

    HyperLogLog sketches merge map-side, so only fixed-size sketches shuffle,
    however many lines or contributors a month holds.
    """
    return (lines.where(F.col("user_id").isNotNull())
            .withColumn("month", month_start("invoice_start_date"))
            .groupBy("project_id", "month")
            .agg(F.approx_count_distinct("user_id", rsd).cast("long").alias("approx_invoicers")))


def weekly_work_hours(items: DataFrame, rates: DataFrame) -> DataFrame:
    """Hours per contributor, project and Saturday-based week from regular lines,
    flagging each pair's latest week."""
    spans = (items.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
             .join(rates.select(F.col("id").alias("user_project_rate_id"), "user_id",
                                "project_id"), on="user_project_rate_id", how="inner")
             .select("user_id", "project_id",
                     week_start("start_date").alias("week_start"),
                     boundary_diff("minute", "start_date", "end_date").alias("minutes")))
    weekly = spans.groupBy("user_id", "project_id", "week_start").agg(
        (F.sum("minutes").cast("decimal(20,0)") / F.lit(60)).cast("decimal(24,6)").alias("hours"))
    latest = F.max("week_start").over(Window.partitionBy("user_id", "project_id"))
    return weekly.withColumn("is_latest", F.col("week_start") == latest)


def boundary_datediff(invoices: DataFrame) -> DataFrame:
    """Per invoice, calendar boundaries crossed from period end to last update."""
    end = F.col("end_date").cast("timestamp_ntz")
    upd = F.col("date_updated")
    return invoices.select(
        "id",
        *[boundary_diff(u, end, upd).cast("long").alias(name) for u, name in (
            ("hour", "diff_hours"), ("day", "diff_days"), ("week", "diff_weeks"),
            ("month", "diff_months"), ("quarter", "diff_quarters"), ("year", "diff_years"))])


# --- entry points: (spark, tables_dir) -> DataFrame ---------------------------------


def invoice_lines_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Scheduled build of the shared invoice-line table, which the summaries read.

    ``as_of`` is the run time; every run prices all lines and replaces the table.
    """
    lines = build_invoice_lines(Tables(spark, tables_dir)).select(*LINE_COLUMNS)
    return lines_table(spark, tables_dir).commit(lines)


def invoicing_users_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return invoicing_users(published_lines(spark, tables_dir), t.contributors, t.projects, as_of)


def paid_invoice_counts_job(spark: SparkSession, tables_dir: str,
                            as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return paid_invoice_counts(published_lines(spark, tables_dir), t.contributors, as_of)


def avg_monthly_invoicers_job(spark: SparkSession, tables_dir: str,
                              as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return avg_monthly_invoicers(published_lines(spark, tables_dir), t.contributors,
                                 t.projects, as_of)


def payments_to_malicious_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return payments_to_malicious(published_lines(spark, tables_dir), t.contributors)


def invoice_exposure_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return invoice_exposure(t.invoices, t.contributors)


def invoice_lines_union_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return invoice_lines_union(t.invoice_items, t.special_items)


def invoice_safe_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invoice_safe_totals(Tables(spark, tables_dir).invoices)


def invoice_amount_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invoice_amount_histogram(Tables(spark, tables_dir).invoices)


def approx_monthly_invoicers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_monthly_invoicers(published_lines(spark, tables_dir))


def weekly_work_hours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return weekly_work_hours(t.invoice_items, t.rates)


def boundary_datediff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return boundary_datediff(Tables(spark, tables_dir).invoices)


# --- DuckDB statements of the same results, for tests -------------------------------

INVOICE_LINES_SQL = """
WITH ctx AS (
  SELECT v.id AS invoice_id, v.user_id AS inv_user_id, v.status AS invoice_status,
         v.start_date AS invoice_start_date, v.end_date AS invoice_end_date,
         v.date_created AS requested_at, v.date_updated AS updated_at, c.country AS user_country
  FROM invoices v LEFT JOIN contributors c ON v.user_id = c.id
), reg AS (
  SELECT 'regular' AS line_kind, i.id AS line_id, i.invoice_id, r.user_id, r.project_id,
         r.locale_id, p.customer_id AS client_id, p.type AS project_type, p.rate_type,
         CAST(COALESCE(i.units_of_work_completed, 0) AS BIGINT) AS units,
         CAST(r.effective_rate AS DECIMAL(18,4)) AS effective_rate,
         CAST(COALESCE(date_diff('minute', i.start_date, i.end_date) / 60.0, 0) AS DECIMAL(24,6))
           AS worked_hours,
         CAST(CASE WHEN p.rate_type = 'HOURLY'
                THEN CAST(sign(h.n) * ((abs(h.n) + 3000) // 6000) AS DECIMAL(20,0)) * 0.01
              WHEN p.rate_type = 'PIECERATE'
                THEN ROUND(i.units_of_work_completed * r.effective_rate, 2)
              ELSE 0 END AS DECIMAL(18,2)) AS amount_paid
  FROM invoice_items i LEFT JOIN rates r ON i.user_project_rate_id = r.id
  LEFT JOIN projects p ON r.project_id = p.id,
  LATERAL (SELECT CAST(COALESCE(date_diff('minute', i.start_date, i.end_date), 0) * r.effective_rate * 10000
                       AS HUGEINT) AS n) h
), spc AS (
  SELECT 'special' AS line_kind, s.id AS line_id, s.invoice_id, ctx.inv_user_id AS user_id,
         s.project_id, r.locale_id, p.customer_id AS client_id, p.type AS project_type,
         s.type AS rate_type, CAST(NULL AS BIGINT) AS units,
         CAST(s.rate AS DECIMAL(18,4)) AS effective_rate,
         CAST(CAST(trunc(s.millis / 3600000) AS BIGINT) AS DECIMAL(24,6)) AS worked_hours,
         s.dollar_amount AS amount_paid
  FROM special_items s LEFT JOIN rates r ON s.user_project_rate_id = r.id
  LEFT JOIN projects p ON s.project_id = p.id
  LEFT JOIN ctx ON s.invoice_id = ctx.invoice_id
), allx AS (SELECT * FROM reg UNION ALL SELECT * FROM spc)
SELECT a.line_kind, a.line_id, a.invoice_id, a.user_id, a.project_id, a.locale_id,
       ctx.user_country, ctx.invoice_status, ctx.invoice_start_date, ctx.invoice_end_date,
       ctx.requested_at, ctx.updated_at, a.client_id, a.project_type, a.rate_type, a.units,
       a.effective_rate, a.worked_hours, a.amount_paid
FROM allx a LEFT JOIN ctx ON a.invoice_id = ctx.invoice_id
"""

INVOICE_SAFE_TOTALS_SQL = """
SELECT id, amount_paid, amount_authorized,
       CAST(COALESCE(amount_paid, 0) + COALESCE(amount_authorized, 0) AS DECIMAL(19,2)) AS safe_total
FROM invoices
"""

INVOICE_AMOUNT_HISTOGRAM_SQL = """
SELECT CASE WHEN amount_paid IS NULL THEN NULL WHEN amount_paid < 0 THEN 0
            WHEN amount_paid >= 500 THEN 11
            ELSE CAST(floor(amount_paid / 50) AS INTEGER) + 1 END AS bucket,
       COUNT(*) AS invoices, CAST(SUM(amount_paid) AS DECIMAL(28,2)) AS amount
FROM invoices GROUP BY 1
"""

INVOICE_EXPOSURE_SQL = """
SELECT DISTINCT user_id, status AS invoice_status, start_date AS invoice_date,
       CAST(CASE WHEN status = 'PAID' THEN amount_paid ELSE amount_authorized END AS DECIMAL(18,2))
         AS amount,
       CAST(NULL AS BIGINT) AS payee_id
FROM invoices
WHERE user_id IN (SELECT id FROM contributors)
  AND ((status = 'PAID' AND amount_paid IS NOT NULL) OR status = 'APPROVED')
"""

BOUNDARY_DATEDIFF_SQL = """
SELECT id,
  date_diff('hour', CAST(end_date AS TIMESTAMP), date_updated) AS diff_hours,
  date_diff('day', CAST(end_date AS TIMESTAMP), date_updated) AS diff_days,
  CAST((date_trunc('week', date_updated)::DATE - date_trunc('week', end_date)::DATE) / 7 AS BIGINT)
    AS diff_weeks,
  (year(date_updated) * 12 + month(date_updated)) - (year(end_date) * 12 + month(end_date))
    AS diff_months,
  (year(date_updated) * 4 + quarter(date_updated)) - (year(end_date) * 4 + quarter(end_date))
    AS diff_quarters,
  year(date_updated) - year(end_date) AS diff_years
FROM invoices
"""

WEEKLY_WORK_HOURS_SQL = """
WITH s AS (
  SELECT r.user_id, r.project_id,
         CAST(i.start_date AS DATE) - CAST(((dayofweek(i.start_date) + 1) % 7) AS INTEGER) AS week_start,
         date_diff('minute', i.start_date, i.end_date) AS minutes
  FROM invoice_items i JOIN rates r ON i.user_project_rate_id = r.id
  WHERE i.start_date IS NOT NULL AND i.end_date IS NOT NULL
), w AS (
  SELECT user_id, project_id, week_start, CAST(SUM(minutes) / 60.0 AS DECIMAL(24,6)) AS hours
  FROM s GROUP BY 1, 2, 3
)
SELECT *, week_start = MAX(week_start) OVER (PARTITION BY user_id, project_id) AS is_latest FROM w
"""

INVOICE_LINES_UNION_SQL = """
SELECT 'invoice_items' AS source_table, id, invoice_id, user_project_rate_id, description,
       units_of_work_completed, start_date, end_date, CAST(NULL AS BIGINT) AS project_id,
       CAST(NULL AS VARCHAR) AS type, CAST(NULL AS DECIMAL(18,2)) AS rate,
       CAST(NULL AS BIGINT) AS millis, CAST(NULL AS DECIMAL(18,2)) AS dollar_amount
FROM invoice_items
UNION ALL
SELECT 'special_items', id, invoice_id, user_project_rate_id, description, NULL, NULL, NULL,
       project_id, type, rate, millis, dollar_amount
FROM special_items
"""

_LINES_CTE = "WITH invoice_lines AS (" + INVOICE_LINES_SQL + ")\n"

INVOICING_USERS_SQL = _LINES_CTE + """
, req AS (
  SELECT user_id, project_id, locale_id, requested_at, invoice_status, rate_type,
         SUM(worked_hours) + SUM(units) AS quantity, SUM(amount_paid) AS amount
  FROM invoice_lines WHERE requested_at > TIMESTAMP '2024-10-01 00:00:00'
  GROUP BY ALL
), g AS (
  SELECT user_id, project_id, locale_id, invoice_status, rate_type,
         CAST(AVG(quantity) AS DECIMAL(38,6)) AS avg_quantity,
         CAST(AVG(amount) AS DECIMAL(38,6)) AS avg_amount,
         MIN(requested_at) AS first_request, MAX(requested_at) AS last_request,
         COUNT(*) AS invoice_count
  FROM req GROUP BY ALL
)
SELECT c.id AS user_id, g.project_id, g.locale_id, g.invoice_status, g.rate_type, c.country,
       p.name AS project_name, g.avg_quantity, g.avg_amount, g.first_request, g.last_request,
       COALESCE(g.invoice_count, 0) AS invoice_count
FROM contributors c LEFT JOIN g ON g.user_id = c.id LEFT JOIN projects p ON p.id = g.project_id
"""

PAID_INVOICE_COUNTS_SQL = _LINES_CTE + """
, req AS (
  SELECT DISTINCT project_id, user_id, locale_id, requested_at, invoice_status, rate_type
  FROM invoice_lines
  WHERE invoice_status = 'PAID' AND requested_at > TIMESTAMP '2024-10-01 00:00:00'
    AND project_id IS NOT NULL
)
SELECT r.user_id, r.project_id, r.locale_id, c.country, COUNT(*) AS paid_requests
FROM req r JOIN contributors c ON c.id = r.user_id
GROUP BY r.user_id, r.project_id, r.locale_id, c.country
"""

AVG_MONTHLY_INVOICERS_SQL = _LINES_CTE + """
, m AS (
  SELECT l.project_id, l.user_country, l.locale_id, date_trunc('month', l.invoice_start_date) AS month,
         COUNT(DISTINCT l.user_id) AS n
  FROM invoice_lines l
  WHERE l.user_id IN (SELECT id FROM contributors WHERE status NOT IN ('INTERNAL', 'PARTNER'))
    AND l.project_id IN (SELECT id FROM projects WHERE status = 'ENABLED')
    AND date_trunc('month', l.invoice_start_date) >= DATE '2024-10-01'
  GROUP BY ALL
)
SELECT project_id, user_country AS country, locale_id, CAST(SUM(n) // COUNT(*) AS BIGINT) AS avg_invoicers
FROM m GROUP BY project_id, user_country, locale_id
"""

PAYMENTS_TO_MALICIOUS_SQL = _LINES_CTE + """
, paid AS (
  SELECT l.*, strftime(l.invoice_start_date, '%b-%Y') AS payment_month,
         COALESCE(c.termination_reason = 'MALICIOUSNESS', FALSE) AS bad
  FROM invoice_lines l LEFT JOIN contributors c ON c.id = l.user_id
  WHERE l.invoice_status = 'PAID' AND l.amount_paid IS NOT NULL
), tot AS (
  SELECT project_id, client_id, payment_month, SUM(amount_paid) AS total_amount_paid
  FROM paid GROUP BY ALL
), mal AS (
  SELECT project_id, project_type, client_id, payment_month, COUNT(*) AS malicious_line_count,
         SUM(amount_paid) AS malicious_amount_paid
  FROM paid WHERE bad AND project_id IS NOT NULL AND client_id IS NOT NULL GROUP BY ALL
)
SELECT m.project_id, m.project_type, m.client_id, m.payment_month,
       CAST(t.total_amount_paid AS DECIMAL(28,2)) AS total_amount_paid, m.malicious_line_count,
       CAST(m.malicious_amount_paid AS DECIMAL(28,2)) AS malicious_amount_paid
FROM mal m JOIN tot t ON t.project_id = m.project_id AND t.client_id = m.client_id
  AND t.payment_month = m.payment_month
"""


def payout_anomalies(lines: DataFrame, trailing_weeks: int = 8, factor: float = 3.0) -> DataFrame:
    """Weeks in which a contributor's paid amount exceeds ``factor`` times the
    (positive) mean of their previous ``trailing_weeks`` paid weeks, for
    payment review.  The ``trailing_weeks`` column tells how many weeks that mean had.

    Weekly totals are formed first (one row per contributor and invoice week),
    so the trailing window runs over weeks, not lines, and a contributor's
    partition stays small however many lines they file.
    """
    weekly = (lines.where((F.col("invoice_status") == "PAID") & F.col("user_id").isNotNull()
                          & F.col("amount_paid").isNotNull())
              .groupBy("user_id", F.col("invoice_start_date").alias("week"))
              .agg(F.sum("amount_paid").cast("decimal(28,2)").alias("paid")))
    w = (Window.partitionBy("user_id").orderBy("week")
         .rowsBetween(-trailing_weeks, -1))
    stats = (weekly.withColumn("trailing_mean", F.avg("paid").over(w).cast("decimal(38,6)"))
             .withColumn("trailing_weeks", F.count("paid").over(w)))
    return stats.where((F.col("trailing_mean") > 0)
                       & (F.col("paid") > F.col("trailing_mean") * F.lit(factor))).select(
        "user_id", "week", "paid", "trailing_mean", "trailing_weeks",
        F.try_divide(F.col("paid"), F.col("trailing_mean")).cast("double").alias("ratio"))


def payout_anomalies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payout_anomalies(published_lines(spark, tables_dir))


PAYOUT_ANOMALIES_SQL = _LINES_CTE + """
, wk AS (
  SELECT user_id, invoice_start_date AS week, CAST(SUM(amount_paid) AS DECIMAL(28,2)) AS paid
  FROM invoice_lines
  WHERE invoice_status = 'PAID' AND user_id IS NOT NULL AND amount_paid IS NOT NULL
  GROUP BY ALL
), st AS (
  SELECT *, CAST(AVG(paid) OVER w AS DECIMAL(38,6)) AS trailing_mean, COUNT(paid) OVER w AS trailing_weeks
  FROM wk WINDOW w AS (PARTITION BY user_id ORDER BY week ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
)
SELECT user_id, week, paid, trailing_mean, trailing_weeks, CAST(paid / trailing_mean AS DOUBLE) AS ratio
FROM st WHERE trailing_mean > 0 AND paid > trailing_mean * 3
"""
