"""Watch over the activity log itself: long silences point to outages or lost rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crewlens.operators.tables import previous_row, top_values
from crewlens.sources.tables import Tables

#: Columns of free text and addresses in which a frequent value is often a placeholder or a shared source.
VARIED_COLUMNS = (("contributors", "email"), ("contributors", "last_name"), ("activity_log", "ip_address"),
                  ("invoice_items", "description"), ("special_items", "description"), ("access_changes", "reason"))


def common_values(t: Tables, columns=VARIED_COLUMNS, n: int = 20) -> DataFrame:
    """The ``n`` most frequent values of each column, with their share of the table's rows.

    In columns that should hardly repeat, they show placeholders, test accounts and shared
    addresses.  NULL does not count as a value.
    """
    tops = []
    for table, column in columns:
        found = top_values(t[table], column, n, F.col(column).isNotNull())
        tops.append(found.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                                 F.col(column).alias("value"), F.col("n").alias("rows"),
                                 (F.col("n") / F.lit(t[table].count())).alias("share")))
    place = Window.partitionBy("table_name", "column_name").orderBy(F.desc("rows"), "value")  # n rows each
    return reduce(DataFrame.unionByName, tops).select(
        "table_name", "column_name", F.row_number().over(place).alias("rank"), "value", "rows", "share")


def quiet_times(spark: SparkSession, activity: DataFrame) -> DataFrame:
    """Per UTC day on which a gap between two actions of anyone ends: the day's longest gap, and its actions.

    A gap across days without activity shows in full on the next day that has some.
    """
    rows = previous_row(spark, activity.select("id", "date_created"), ["date_created", "id"], ["date_created"])
    gap = F.timestamp_diff("MICROSECOND", F.col("prev_date_created"), F.col("date_created"))
    longest = F.max_by(F.struct("prev_date_created", "date_created", gap.alias("gap")),
                       F.when(gap.isNotNull(), F.struct(gap, -F.timestamp_diff(
                           "MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("prev_date_created")))))
    days = rows.groupBy(F.to_date("date_created").alias("day")).agg(longest.alias("w"), F.count(F.lit(1)).alias("events"))
    return days.where("w.gap is not null").select(
        "day", F.col("w.prev_date_created").alias("quiet_from"), F.col("w.date_created").alias("quiet_until"),
        (F.col("w.gap") / 1e6).alias("quiet_seconds"), "events")


def quiet_times_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quiet_times(spark, Tables(spark, tables_dir).activity_log)


def common_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return common_values(Tables(spark, tables_dir))


# --- DuckDB statements of the same results, for tests --------------------------------

COMMON_VALUES_SQL = " UNION ALL ".join([f"""
SELECT * FROM (
  SELECT '{table}' AS table_name, '{column}' AS column_name, ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, {column}) AS rank,
         {column} AS value, COUNT(*) AS rows, COUNT(*) / (SELECT COUNT(*) FROM {table}) AS share
  FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}
) WHERE rank <= 20""" for table, column in VARIED_COLUMNS])

QUIET_TIMES_SQL = """
WITH g AS (
  SELECT date_created AS until, LAG(date_created) OVER (ORDER BY date_created, id) AS since FROM activity_log
), r AS (
  SELECT CAST(until AS DATE) AS day, since, until, epoch_us(until) - epoch_us(since) AS gap,
         COUNT(*) OVER (PARTITION BY CAST(until AS DATE)) AS events FROM g
)
SELECT day, since AS quiet_from, until AS quiet_until, gap / 1e6 AS quiet_seconds, events FROM r
WHERE gap IS NOT NULL QUALIFY ROW_NUMBER() OVER (PARTITION BY day ORDER BY gap DESC, since) = 1
"""
