"""Data-quality checks that return a count of offending rows, not the rows.

Every check gives a one-row DataFrame ``(check, table_name, column_name,
failures)``; zero passes.  Only that count ever reaches the driver, however
large the table.  ``violations_*`` helpers return the offending rows where a
caller wants to inspect them.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewlens.functions.dates import ts_literal

RESULT_COLUMNS = ("check", "table_name", "column_name", "failures")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _result(agg_df: DataFrame, check: str, table: str, column: str) -> DataFrame:
    """Label a one-row frame holding ``failures``."""
    return agg_df.select(F.lit(check).alias("check"), F.lit(table).alias("table_name"),
                         F.lit(column).alias("column_name"),
                         F.col("failures").cast("long").alias("failures"))


def combine(results: list[DataFrame]) -> DataFrame:
    """Stack check results into one report."""
    return reduce(DataFrame.unionByName, results)


def _filtered(df: DataFrame, where) -> DataFrame:
    return df.where(where) if where is not None else df


def not_null(df: DataFrame, table: str, cols: list[str], where=None) -> DataFrame:
    """NULL count per column, all columns in a single scan."""
    src = _filtered(df, where)
    counts = src.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stack = counts.unpivot([], cols, "column_name", "failures")
    return stack.select(F.lit("not_null").alias("check"), F.lit(table).alias("table_name"),
                        "column_name", F.col("failures").cast("long").alias("failures"))


def unique(df: DataFrame, table: str, column: str, where=None) -> DataFrame:
    """Distinct non-NULL values occurring more than once."""
    src = _filtered(df, where).where(F.col(column).isNotNull())
    dup = src.groupBy(column).count().where(F.col("count") > 1)
    return _result(dup.agg(F.count(F.lit(1)).alias("failures")), "unique", table, column)


def unique_combination(df: DataFrame, table: str, cols: list[str], where=None) -> DataFrame:
    """Distinct tuples occurring more than once; NULLs group together."""
    dup = _filtered(df, where).groupBy(*cols).count().where(F.col("count") > 1)
    return _result(dup.agg(F.count(F.lit(1)).alias("failures")),
                   "unique_combination", table, ",".join(cols))


def accepted_values(df: DataFrame, table: str, column: str, values: list, where=None) -> DataFrame:
    """Rows whose non-NULL value is outside ``values`` (exact match)."""
    c = F.col(column)
    agg = _filtered(df, where).agg(F.count_if(c.isNotNull() & ~c.isin(values)).alias("failures"))
    return _result(agg, "accepted_values", table, column)


def not_accepted_values(df: DataFrame, table: str, column: str, values: list,
                        where=None) -> DataFrame:
    """Distinct forbidden values present."""
    c = F.col(column)
    agg = _filtered(df, where).where(c.isin(values)).agg(
        F.count_distinct(c).alias("failures"))
    return _result(agg, "not_accepted_values", table, column)


def accepted_range(df: DataFrame, table: str, column: str, lo=None, hi=None,
                   inclusive: bool = True, where=None) -> DataFrame:
    """Values outside [lo, hi] (or the open range); NULL passes; bounds optional."""
    c = F.col(column)
    bad = F.lit(False)
    if lo is not None:
        bad = bad | ((c < F.lit(lo)) if inclusive else (c <= F.lit(lo)))
    if hi is not None:
        bad = bad | ((c > F.lit(hi)) if inclusive else (c >= F.lit(hi)))
    agg = _filtered(df, where).agg(F.count_if(F.coalesce(bad, F.lit(False))).alias("failures"))
    return _result(agg, "accepted_range", table, column)


def expression_is_true(df: DataFrame, table: str, name: str, expr, where=None) -> DataFrame:
    """Rows where ``expr`` is false; NULL passes.  ``where`` limits the rows checked."""
    e = F.expr(expr) if isinstance(expr, str) else expr
    agg = _filtered(df, where).agg(F.count_if(~e).alias("failures"))
    return _result(agg, "expression_is_true", table, name)


def at_least_one(df: DataFrame, table: str, column: str) -> DataFrame:
    """Fails (1) when the column has no non-NULL value."""
    agg = df.agg(F.when(F.count(column) == 0, 1).otherwise(0).alias("failures"))
    return _result(agg, "at_least_one", table, column)


def not_constant(df: DataFrame, table: str, column: str) -> DataFrame:
    """Fails (1) when the column has exactly one distinct non-NULL value."""
    agg = df.agg(F.when(F.count_distinct(column) == 1, 1).otherwise(0).alias("failures"))
    return _result(agg, "not_constant", table, column)


def not_null_proportion(df: DataFrame, table: str, column: str, at_least: float,
                        at_most: float = 1.0) -> DataFrame:
    """Fails (1) when the non-NULL share is outside the bounds; empty passes."""
    share = F.try_divide(F.count(column).cast("double"), F.count(F.lit(1)).cast("double"))
    bad = F.coalesce((share < at_least) | (share > at_most), F.lit(False))
    agg = df.agg(F.when(bad, 1).otherwise(0).alias("failures"))
    return _result(agg, "not_null_proportion", table, column)


def recency(df: DataFrame, table: str, column: str, as_of, window: dt.timedelta) -> DataFrame:
    """Fails (1) when the latest value is before ``as_of - window``; empty passes."""
    threshold = ts_literal(as_of - window)
    latest = F.max(F.col(column).cast("timestamp_ntz"))
    agg = df.agg(F.when(latest < threshold, 1).otherwise(0).alias("failures"))
    return _result(agg, "recency", table, column)


def _both_counts(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row ``(a, b)`` with both row counts, from one union and one aggregate."""
    marks = (a.select(F.lit(1).alias("in_a"), F.lit(0).alias("in_b"))
             .unionByName(b.select(F.lit(0).alias("in_a"), F.lit(1).alias("in_b"))))
    return marks.agg(F.coalesce(F.sum("in_a"), F.lit(0)).cast("long").alias("a"),
                     F.coalesce(F.sum("in_b"), F.lit(0)).cast("long").alias("b"))


def equal_rowcount(a: DataFrame, b: DataFrame, table: str, column: str) -> DataFrame:
    """Absolute difference of the two row counts."""
    both = _both_counts(a, b)
    return _result(both.select(F.abs(F.col("a") - F.col("b")).alias("failures")),
                   "equal_rowcount", table, column)


def fewer_rows_than(a: DataFrame, b: DataFrame, table: str, column: str) -> DataFrame:
    """0 when ``a`` has strictly fewer rows than ``b``, else the excess plus 1."""
    both = _both_counts(a, b)
    score = F.when(F.col("a") < F.col("b"), 0).otherwise(F.col("a") - F.col("b") + 1)
    return _result(both.select(score.alias("failures")), "fewer_rows_than", table, column)


def relationships(child: DataFrame, table: str, column: str, parent: DataFrame,
                  field: str, child_where=None, parent_where=None) -> DataFrame:
    """Child rows whose non-NULL ``column`` has no equal ``parent.field``."""
    kids = _filtered(child, child_where).where(F.col(column).isNotNull()).select(
        F.col(column).alias("__k"))
    keys = _filtered(parent, parent_where).select(F.col(field).alias("__k")).distinct()
    orphans = kids.join(keys, on="__k", how="left_anti")
    return _result(orphans.agg(F.count(F.lit(1)).alias("failures")), "relationships",
                   table, column)


def sequential_values(df: DataFrame, table: str, column: str, step: int = 1,
                      unit: str | None = None, partition_by: list[str] | None = None) -> DataFrame:
    """Distinct values per partition that are not the previous one plus ``step``.

    With a ``unit`` ('day' or 'week') the values are dates.  The window is
    partitioned, so no single task sees the whole table.
    """
    parts = partition_by or []
    vals = df.select(*parts, column).where(F.col(column).isNotNull()).distinct()
    w = Window.partitionBy(*parts).orderBy(column)
    prev = F.lag(column).over(w)
    if unit is None:
        expected = prev + F.lit(step)
    else:
        days = {"day": 1, "week": 7}[unit] * step
        expected = F.date_add(prev, days)
    flagged = vals.withColumn("__prev", prev).withColumn("__exp", expected)
    bad = flagged.where(F.col("__prev").isNotNull() & (F.col(column) != F.col("__exp")))
    return _result(bad.agg(F.count(F.lit(1)).alias("failures")), "sequential_values",
                   table, column)


def exclusive_ranges(df: DataFrame, table: str, column: str, lo: str, hi: str,
                     partition_by: list[str] | None = None, gaps: str = "allowed") -> DataFrame:
    """Rows with a NULL bound, ``lo > hi``, or overlapping the next range.

    With gaps 'allowed' the next range must start after this end; 'not_allowed'
    needs it to start exactly at the end; 'required' strictly after.
    """
    parts = partition_by or []
    w = Window.partitionBy(*parts).orderBy(F.col(lo), F.col(hi))
    nxt = F.lead(lo).over(w)
    ok_next = {"allowed": F.col(hi) < F.col("__next"),
               "not_allowed": F.col(hi) == F.col("__next"),
               "required": F.col(hi) < F.col("__next")}[gaps]
    flagged = df.select(*parts, lo, hi).withColumn("__next", nxt)
    bad = (F.col(lo).isNull() | F.col(hi).isNull() | (F.col(lo) > F.col(hi))
           | (F.col("__next").isNotNull() & ~F.coalesce(ok_next, F.lit(False))))
    agg = flagged.agg(F.count_if(bad).alias("failures"))
    return _result(agg, "exclusive_ranges", table, column)


def equality(a: DataFrame, b: DataFrame, table: str, cols: list[str] | None = None) -> DataFrame:
    """Rows in one table and not the other (set difference both ways)."""
    cols = cols or a.columns
    left, right = a.select(*cols), b.select(*cols)
    diff = left.subtract(right).unionByName(right.subtract(left))
    return _result(diff.agg(F.count(F.lit(1)).alias("failures")), "equality", table,
                   ",".join(cols))


def cardinality_equality(a: DataFrame, column: str, b: DataFrame, field: str,
                         table: str) -> DataFrame:
    """Value frequencies of ``a.column`` and ``b.field`` differ (rows differing)."""
    ca = a.groupBy(F.col(column).alias("v")).count()
    cb = b.groupBy(F.col(field).alias("v")).count()
    diff = ca.subtract(cb).unionByName(cb.subtract(ca))
    return _result(diff.agg(F.count(F.lit(1)).alias("failures")), "cardinality_equality",
                   table, column)


def expected_event_counts(events: DataFrame, expected: DataFrame, user_col: str,
                          kind_col: str, ts_col: str, kinds: list[str]) -> DataFrame:
    """Expectation rows whose per-kind event counts in their date range differ.

    ``expected`` has ``user_col``, ``start_date``, ``end_date`` and one column per
    kind with the expected count; events count when strictly inside the range.
    A kind with no events counts as 0.  Returns the differing expectation rows
    with ``actual_<kind>`` columns beside the expected ones.
    """
    keys = expected.columns
    ev = events.select(F.col(user_col).alias("__u"), F.col(kind_col).alias("__k"),
                       F.col(ts_col).alias("__t"))
    cond = ((expected[user_col] == ev["__u"]) & (ev["__t"] > expected["start_date"])
            & (ev["__t"] < expected["end_date"]))
    counted = (expected.join(ev, cond, "left")
               .groupBy(*[expected[c] for c in keys])
               .agg(*[F.count_if(F.col("__k") == k).alias(f"actual_{k}") for k in kinds]))
    differs = reduce(lambda x, y: x | y,
                     [~F.col(k).eqNullSafe(F.col(f"actual_{k}")) for k in kinds])
    return counted.where(differs)
