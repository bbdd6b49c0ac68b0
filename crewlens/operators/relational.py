"""Join and aggregate forms that need more than one Spark call to state exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def not_in(left: DataFrame, right: DataFrame, key: str, right_key: str | None = None
           ) -> DataFrame:
    """SQL ``key NOT IN (SELECT right_key FROM right)`` with its NULL rules.

    A NULL left key never passes, and a single NULL in the right column empties
    the result.  The NULL test is one scalar count; the rest is an anti join,
    never a null-aware nested loop.
    """
    rk = right_key or key
    values = right.select(F.col(rk).alias("__k"))
    if not values.where(F.col("__k").isNull()).isEmpty():
        return left.where(F.lit(False))
    return (left.where(F.col(key).isNotNull())
            .join(values.where(F.col("__k").isNotNull()).distinct(),
                  left[key] == F.col("__k"), "left_anti"))


def join_case_insensitive(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                          how: str = "inner") -> DataFrame:
    """Equi-join on upper-cased, trimmed text keys; still a hash join."""
    lk = F.upper(F.trim(F.col(left_key))).alias("__lk")
    rk = F.upper(F.trim(F.col(right_key))).alias("__rk")
    l2 = left.select("*", lk)
    r2 = right.select("*", rk)
    return l2.join(r2, l2["__lk"] == r2["__rk"], how).drop("__lk", "__rk")


def listagg(col: str, separator: str = ",", order_by: str | None = None,
            limit: int | None = None, distinct: bool = False) -> Column:
    """Aggregate joining ``col``'s values in ``order_by`` order (default the
    values themselves), optionally distinct and limited to the first ``limit``."""
    if order_by:
        pairs = F.array_sort(F.collect_list(F.struct(F.col(order_by).alias("o"),
                                                     F.col(col).cast("string").alias("v"))))
        values = F.transform(pairs, lambda p: p["v"])
    else:
        values = F.array_sort(F.collect_list(F.col(col).cast("string")))
    if distinct:
        values = F.array_distinct(values)
    if limit:
        values = F.slice(values, 1, limit)
    return F.array_join(values, separator)
