"""Compare two tables through a tree of row hashes.

Rows are dealt to leaves by their key, and each leaf keeps the number of its rows and
the sums of their hashes, which do not depend on the order of rows.  Sums of leaves
give branches.  Equal branches need no further look, and rows are compared only in
leaves that differ.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.session import new_work_dir

#: Leaves of a tree, and leaves below one branch.
LEAVES, FANOUT = 1 << 16, 1 << 8

_SUMS = ("rows", "low", "high")


def _leaf(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(LEAVES)).cast("int")


def _row_hash(columns: list[str]) -> Column:
    """Hash of a row; which values are NULL counts, as hashing itself skips them."""
    missing = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return F.xxhash64(*columns, missing)


def hash_tree(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The leaves of a table: number of rows and sums of both halves of their hashes.

    It has at most ``LEAVES`` rows whatever the table holds, so it can be stored beside
    the table and compared without reading the table again.
    """
    value = _row_hash([key, *columns])
    return df.select(_leaf(key).alias("leaf"), value.alias("hash")).groupBy("leaf").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("hash").bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"),
        F.sum(F.shiftright("hash", 32)).alias("high"))


def differing_leaves(left: DataFrame, right: DataFrame) -> DataFrame:
    """Leaves on which two hash trees differ; branches that agree are skipped as a whole."""
    minus = right.select("leaf", *[(-F.col(c)).alias(c) for c in _SUMS])
    both = left.select("leaf", *_SUMS).unionByName(minus)
    differs = reduce(lambda a, b: a | b, [F.col(c) != 0 for c in _SUMS])

    def unequal(rows: DataFrame, place: Column) -> DataFrame:
        return rows.groupBy(place.alias("place")).agg(*[F.sum(c).alias(c) for c in _SUMS]).where(differs).select("place")

    branch = F.floor(F.col("leaf") / FANOUT).cast("int")
    branches = [row["place"] for row in unequal(both, branch).collect()]  # at most LEAVES / FANOUT
    return unequal(both.where(branch.isin(branches)), F.col("leaf")).withColumnRenamed("place", "leaf")


def table_differences(spark: SparkSession, source: DataFrame, copy: DataFrame, key: str,
                      columns: list[str]) -> DataFrame:
    """One row per key on which ``copy`` differs from ``source``; none if the tables are equal.

    ``outcome`` is the first that applies: ``missing`` (no copy row), ``extra`` (no source
    row), ``repeated`` (several copy rows) or ``changed``, for which ``changed_columns``
    names the columns.  ``source`` and ``copy`` hold the values of a single row on that
    side.  NULL equals NULL only.  The order of rows does not matter.
    """
    work = new_work_dir(spark, "hash_trees")
    trees = []
    for name, table in (("source", source), ("copy", copy)):
        hash_tree(table, key, columns).write.parquet(f"{work}/{name}")
        trees.append(spark.read.parquet(f"{work}/{name}"))
    leaves = differing_leaves(*trees)

    def side(df: DataFrame, is_copy: bool) -> DataFrame:
        return (df.select(F.col(key).alias("key"), F.struct(*columns).alias("row"), _leaf(key).alias("leaf"),
                          _row_hash([key, *columns]).alias("hash"), F.lit(is_copy).alias("is_copy"))
                .join(leaves, "leaf", "left_semi"))

    sign = F.when(F.col("is_copy"), -1).otherwise(1)
    halves = [F.sum(sign * half) for half in (F.col("hash").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftright("hash", 32))]
    keys = side(source, False).unionByName(side(copy, True)).groupBy("key").agg(
        F.count_if(~F.col("is_copy")).alias("source_rows"), F.count_if("is_copy").alias("copy_rows"),
        F.min(F.when(~F.col("is_copy"), F.col("row"))).alias("source"),
        F.min(F.when(F.col("is_copy"), F.col("row"))).alias("copy"), *[h.alias(f"half{k}") for k, h in enumerate(halves)])
    changed = F.concat_ws(",", *[F.when(~F.col(f"source.{c}").eqNullSafe(F.col(f"copy.{c}")), F.lit(c)) for c in columns])
    outcome = (F.when(F.col("copy_rows") == 0, "missing").when(F.col("source_rows") == 0, "extra")
               .when(F.col("copy_rows") > 1, "repeated").otherwise("changed"))
    return (keys.where("source_rows <> copy_rows or half0 <> 0 or half1 <> 0").withColumn("outcome", outcome)
            .select(F.col("key").alias(key), "outcome", "source_rows", "copy_rows",
                    F.when(F.col("outcome") == "changed", changed).alias("changed_columns"),
                    F.when(F.col("source_rows") == 1, F.col("source")).alias("source"),
                    F.when(F.col("copy_rows") == 1, F.col("copy")).alias("copy")))
