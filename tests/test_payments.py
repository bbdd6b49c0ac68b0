"""Invoice prices and payment control, with expected rows stated by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from crewlens.plans import invoicing, payments
from crewlens.sources.loads import TableSet

T0 = dt.datetime(2024, 5, 6, 9, 0)


@pytest.fixture(scope="module")
def source(spark):
    """Made-up tables: projects 1 hourly, 2 piece-rate, 3 without pay by rate."""
    def table(rows, schema):
        return spark.createDataFrame(rows, schema)

    minutes = dt.timedelta(minutes=1)
    return {
        "invoice_items": table([
            (1, 10, 100, 3, T0, T0 + minutes),            # 1 minute at 0.30: half a cent
            (2, 10, 100, 3, T0 + 90 * minutes, T0),       # ends before it starts
            (3, 10, 100, 3, None, T0),                    # no start: no minutes
            (4, 10, 101, 3, T0, T0),                      # 3 units at 0.0150: 4.5 cents
            (5, 10, 101, None, T0, T0),                   # no units
            (6, 11, 102, 3, T0, T0 + 60 * minutes),       # hourly without a rate
            (7, 11, 103, 3, T0, T0 + 60 * minutes),       # project that pays nothing by rate
            (8, 12, None, 3, T0, T0 + 60 * minutes),      # no rate row
        ], "id long, invoice_id long, user_project_rate_id long, units_of_work_completed int, "
           "start_date timestamp_ntz, end_date timestamp_ntz"),
        "special_items": table([(1, 13, 2, None, "BONUS", None, 5_400_000, D("7.25"))],
                               "id long, invoice_id long, project_id long, user_project_rate_id long, "
                               "type string, rate decimal(18,2), millis long, dollar_amount decimal(18,2)"),
        "rates": table([(100, 1, 1, 5, D("0.3000")), (101, 1, 2, 5, D("0.0150")), (102, 1, 1, 5, None),
                        (103, 1, 3, 5, D("9.0000"))],
                       "id long, user_id long, project_id long, locale_id long, effective_rate decimal(18,4)"),
        "projects": table([(1, "P", "A", "ENABLED", 7, "HOURLY"), (2, "Q", "A", "ENABLED", 7, "PIECERATE"),
                           (3, "R", "A", "ENABLED", 7, "NONE")],
                          "id long, name string, type string, status string, customer_id long, rate_type string"),
        "invoices": table([
            (10, 1, "PAID", dt.date(2024, 5, 6), dt.date(2024, 5, 12), T0, T0, D("-0.39"), None),
            (11, 1, "APPROVED", dt.date(2024, 5, 6), dt.date(2024, 5, 12), T0, T0, None, D("1.00")),
            (13, 1, "APPROVED", dt.date(2024, 7, 1), dt.date(2024, 7, 7), T0, T0, D("0.00"), D("8.00")),
            (14, 2, "PAID", dt.date(2024, 6, 3), dt.date(2024, 6, 9), T0, T0, None, D("1.00")),
            (15, 1, "PAID", dt.date(2024, 7, 1), dt.date(2024, 7, 7), T0, T0, D("3.00"), None),
            (16, 1, "DRAFT", dt.date(2024, 8, 1), dt.date(2024, 8, 7), T0, T0, D("3.00"), None)],
            "id long, user_id long, status string, start_date date, end_date date, date_created timestamp_ntz, "
            "date_updated timestamp_ntz, amount_paid decimal(18,2), amount_authorized decimal(18,2)"),
        "contributors": table([(1, "ACTIVE", "US", None), (2, "ACTIVE", "DE", None), (3, "INTERNAL", "US", None)],
                              "id long, status string, country string, termination_reason string"),
    }


@pytest.fixture(scope="module")
def lines(source):
    return invoicing.invoice_lines(*[source[n] for n in (
        "invoice_items", "special_items", "rates", "projects", "invoices", "contributors")])


def test_prices_to_the_cent(lines):
    got = {(r["line_kind"], r["line_id"]): r["amount_paid"] for r in lines.collect()}
    assert got == {
        ("regular", 1): D("0.01"), ("regular", 2): D("-0.45"), ("regular", 3): D("0.00"),
        ("regular", 4): D("0.05"), ("regular", 5): None, ("regular", 6): None,
        ("regular", 7): D("0.00"), ("regular", 8): D("0.00"), ("special", 1): D("7.25")}


def test_reconciliation_names_each_mismatch(lines, source):
    rows = payments.invoice_reconciliation(lines, source["invoices"]).collect()
    got = {r["invoice_id"]: (r["outcome"], r["lines"], r["unpriced_lines"], r["difference"]) for r in rows}
    assert got == {
        10: ("unpriced", 5, 1, D("0.00")), 11: ("unpriced", 2, 1, D("1.00")),
        12: ("no invoice", 1, 0, None), 13: ("overpaid", 1, 0, D("0.75")),
        14: ("no amount", 0, 0, None), 15: ("no lines", 0, 0, D("3.00"))}


def test_retention_has_months_without_payment(source):
    rows = payments.invoicing_retention(source["invoices"], source["contributors"]).collect()
    may, june = dt.date(2024, 5, 1), dt.date(2024, 6, 1)
    assert sorted(tuple(r) for r in rows) == [
        (may, 0, 1, 1, 1.0), (may, 1, 1, 0, 0.0), (may, 2, 1, 1, 1.0), (june, 0, 1, 1, 1.0),
        (june, 1, 1, 0, 0.0)]


class Source(dict):
    __getattr__ = dict.__getitem__


def test_refresh_publishes_all_tables_or_none(spark, source, tmp_path):
    target = TableSet(spark, str(tmp_path / "invoicing"))
    report = payments.refresh_invoicing(target, Source(source), dt.datetime(2024, 6, 1))
    counts = {r["table_name"]: r["row_count"] for r in report.collect()}
    assert counts["invoice_lines"] == 9 and len(counts) == 5
    assert {name: target.read(name).count() for name in counts} == counts
    # A line without an invoice stops the next run; readers keep the tables of the first.
    broken = source["invoice_items"].selectExpr(
        "id", "nullif(invoice_id, 12) AS invoice_id", "user_project_rate_id", "units_of_work_completed",
        "start_date", "end_date").where("id > 4")
    with pytest.raises(payments.UnassignedLines):
        payments.refresh_invoicing(target, Source(source, invoice_items=broken))
    assert {name: target.read(name).count() for name in counts} == counts
