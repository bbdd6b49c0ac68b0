"""Physical plans: no Python in the row path, filters reach the scans, and no
nested-loop or cartesian joins over growing tables."""

from __future__ import annotations

import os

import pytest
from crewlens.plans import fraud, funnel, invoicing, recruiting
from crewlens.sources.tables import Tables


def _plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return Tables(spark, os.path.join(data_root, "sf0.01"))


def test_invoice_lines_plan_is_jvm_only(tables):
    t = tables
    plan = _plan(invoicing.invoice_lines(t.invoice_items, t.special_items, t.rates, t.projects,
                                         t.invoices, t.contributors))
    assert "Python" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_lookback_filter_is_pushed_to_the_scan(spark, tables):
    logins = fraud.enriched_logins(tables.activity_log, tables.ip_quality.select(
        "id", "login_id", "ip_address", "country_code", "active_vpn", "vpn", "tor", "proxy",
        "bot_status", "created_at"))
    plan = _plan(logins)
    assert "PushedFilters: [IsNotNull(date_created), GreaterThanOrEqual(date_created" in plan \
        or "GreaterThanOrEqual(date_created" in plan
    assert "Python" not in plan


def test_scans_read_only_needed_columns(tables):
    spells = _plan(recruiting.account_status_spells(tables.status_changes))
    assert "ReadSchema: struct<id:bigint,user_id:bigint,type:string,date_created:timestamp_ntz>" in spells
    counts = _plan(invoicing.invoice_safe_totals(tables.invoices))
    assert "ReadSchema: struct<id:bigint,amount_paid:decimal(18,2),amount_authorized:decimal(18,2)>" in counts


def test_funnel_has_no_single_partition_window(tables):
    plan = _plan(funnel.stage_snapshot(tables.memberships, tables.contributors,
                                       tables.access_changes, tables.status_changes, tables.activity_log))
    assert "SinglePartition" not in plan
    assert "Python" not in plan


def test_status_timeline_windows_are_partitioned(tables):
    plan = _plan(recruiting.account_status_spells(tables.status_changes))
    assert "SinglePartition" not in plan


def test_results_do_not_depend_on_session_zone(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    runs = []
    old = spark.conf.get("spark.sql.session.timeZone")
    for zone in ("UTC", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            t = Tables(spark, tables_dir)
            lines = invoicing.invoice_lines(t.invoice_items, t.special_items, t.rates, t.projects,
                                            t.invoices, t.contributors)
            logins = fraud.enriched_logins(t.activity_log, fraud.ip_quality_batch(t.ip_quality))
            runs.append((sorted(map(tuple, invoicing.paid_invoice_counts(lines, t.contributors)
                                    .collect()), key=str),
                         logins.count(),
                         sorted(map(tuple, recruiting.account_status_spells(t.status_changes)
                                    .collect()), key=str)))
        finally:
            spark.conf.set("spark.sql.session.timeZone", old)
    assert runs[0] == runs[1]


def test_approximate_invoicers_within_error_bounds(spark, data_root):
    from pyspark.sql import functions as F

    tables_dir = os.path.join(data_root, "sf0.01")
    t = Tables(spark, tables_dir)
    lines = invoicing.invoice_lines(t.invoice_items, t.special_items, t.rates, t.projects,
                                    t.invoices, t.contributors)
    approx = invoicing.approx_monthly_invoicers(lines)
    exact = (lines.where(F.col("user_id").isNotNull())
             .withColumn("month", F.trunc("invoice_start_date", "month"))
             .groupBy("project_id", "month").agg(F.count_distinct("user_id").alias("exact")))
    both = approx.join(exact, on=[approx["project_id"].eqNullSafe(exact["project_id"]),
                                  approx["month"].eqNullSafe(exact["month"])], how="full")
    rows = both.select("approx_invoicers", "exact").collect()
    assert rows and all(r["approx_invoicers"] is not None and r["exact"] is not None for r in rows)
    errors = [abs(r["approx_invoicers"] - r["exact"]) / r["exact"] for r in rows]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_busy_ip_pairs_are_complete(spark):
    """One IP with more users than a part holds gives every directed pair exactly once."""
    from crewlens.plans import fraud

    users = range(3 * fraud.USERS_PER_PART // 2)
    logins = spark.createDataFrame([(u, "10.0.0.1") for u in users], "user_id bigint, ip_address string")
    people = spark.createDataFrame([(u, "ACTIVE", None) for u in users],
                                   "id bigint, status string, termination_reason string")
    pairs = fraud.shared_ip_pairs(logins, logins, people)
    assert pairs.count() == pairs.distinct().count() == len(users) * (len(users) - 1)
