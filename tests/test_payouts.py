"""Payout jobs on rows made up for the test, with results stated by hand, and joins of bucketed tables."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

import pytest

from crewlens.plans.payouts import active_days, idle_payments, idle_payments_job, payment_backlog, payout_batch
from crewlens.sources.loads import write_bucketed

D, T = dt.date, dt.datetime
INVOICE = ("id long, user_id long, status string, start_date date, end_date date, date_updated timestamp_ntz, "
           "amount_paid decimal(18,2), amount_authorized decimal(18,2)")


def _invoice(id, user, status, end, amount, updated=None):
    end = D(2024, *end)
    paid, authorized = (Decimal(amount), None) if status == "PAID" else (None, None if amount is None else Decimal(amount))
    return (id, user, status, end - dt.timedelta(days=6), end, updated and T(2024, *updated), paid, authorized)


def test_backlog_follows_invoices_until_they_are_paid(spark):
    rows = [_invoice(1, 1, "PAID", (9, 8), 10, (11, 30)),  # owed at the ends of September and October
            _invoice(2, 1, "APPROVED", (10, 27), 5, (10, 28)), _invoice(3, None, "APPROVED", (10, 27), 7),
            _invoice(4, 2, "PAID", (10, 6), 100, (10, 31)),  # paid on the last day of the month
            _invoice(5, 2, "REJECTED", (9, 1), 100), _invoice(6, 2, "APPROVED", (9, 1), None)]
    found = payment_backlog(spark, spark.createDataFrame(rows, INVOICE), T(2024, 12, 31, 12)).collect()
    assert len(found) == 3 * 4 and {r["quarter_end"] for r in found} == {D(2024, 9, 30), D(2024, 12, 31)}
    assert sorted((r["month_end"], r["age_class"], r["invoices"], r["amount"]) for r in found if r["invoices"]) == [
        (D(2024, 9, 30), 1, 1, 10), (D(2024, 10, 31), 1, 2, 12), (D(2024, 10, 31), 2, 1, 10), (D(2024, 11, 30), 2, 2, 12)]
    assert payment_backlog(spark, spark.createDataFrame([], INVOICE)).count() == 0


def test_nobody_is_paid_past_the_block_list(spark):
    people = [(1, "a@x.org", None), (2, "B@x.org ", "MALICIOUSNESS"), (3, "b@X.org", None), (4, None, "MALICIOUSNESS"),
              (5, None, None), (6, " ", "MALICIOUSNESS"), (7, "", "INACTIVITY")]
    schema = "id long, email string, termination_reason string"
    invoices = spark.createDataFrame(
        [_invoice(10 + k, user, "APPROVED", (9, 1), 2) for k, user in enumerate([1, 2, 3, 4, 5, 6, 7, None, 1])]
        + [_invoice(30, 1, "PAID", (9, 1), 2), _invoice(31, 1, "APPROVED", (9, 1), 0)], INVOICE)
    found = payout_batch(invoices, spark.createDataFrame(people, schema))
    assert sorted(map(tuple, found.collect())) == [(1, 2, 4, "[10,18]"), (5, 1, 2, "[14]"), (7, 1, 2, "[16]")]
    unknown = spark.createDataFrame([*people, (None, "c@x.org", "MALICIOUSNESS")], schema)
    assert payout_batch(invoices, unknown).count() == 0


def test_payments_for_idle_weeks(spark):
    activity = spark.createDataFrame([(1, T(2024, 9, 2, 1)), (1, T(2024, 9, 2, 5)), (1, T(2024, 9, 20)), (None, T(2024, 9, 9)),
                                      (2, None)], "user_id long, date_created timestamp_ntz")
    invoices = spark.createDataFrame([
        _invoice(1, 1, "PAID", (9, 8), 3), _invoice(2, 1, "APPROVED", (9, 15), 4), _invoice(3, 2, "PAID", (9, 15), 5),
        _invoice(4, None, "PAID", (9, 15), 6), _invoice(5, 2, "DRAFT", (9, 15), 7)], INVOICE)
    found = idle_payments(invoices, active_days(activity)).select("invoice_id", "amount", "last_active_on", "idle_days")
    assert sorted(map(tuple, found.collect())) == [(2, 4, D(2024, 9, 2), 7), (3, 5, None, None), (4, 6, None, None)]


@pytest.fixture
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_bucketed_tables_join_without_a_shuffle(spark, tmp_path, no_broadcast):
    rows = spark.range(500).selectExpr("id % 90 as user_id", "id")
    names = [f"bucketed_{uuid.uuid4().hex}" for _ in range(2)]
    left, right = (write_bucketed(df, name, str(tmp_path / name), "user_id", 4)
                   for df, name in zip((rows, rows.selectExpr("user_id", "id as other")), names))
    joined = left.join(right, "user_id")
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in rows.join(right, "user_id")._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == rows.join(rows.selectExpr("user_id", "id as other"), "user_id").count()


def test_named_table_of_active_days_is_read_again(spark, data_root):
    name = f"days_{uuid.uuid4().hex}"
    first = idle_payments_job(spark, f"{data_root}/sf0.001", name).collect()
    files = set(spark.table(name).inputFiles())
    assert sorted(idle_payments_job(spark, f"{data_root}/sf0.001", name).collect()) == sorted(first)
    assert set(spark.table(name).inputFiles()) == files
