"""Table-reshaping operators: dedupe, union by name, pivot, unpivot, spines.

Each takes and returns DataFrames and adds no Python to the row path.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from crewlens.session import new_work_dir

#: Hash groups in which the values of a column are counted before the frequent ones are counted singly.
VALUE_GROUPS = 1 << 16


def _cols(cols) -> list[Column]:
    if cols is None:
        return []
    if isinstance(cols, (str, Column)):
        cols = [cols]
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def deduplicate(df: DataFrame, partition_by, order_by) -> DataFrame:
    """First row per key by ``order_by``; rows holding NULLs are kept.

    Planned as a window group-limit, so each key's rows are cut to one before
    the window sorts them.  Ties should be broken in ``order_by``.
    """
    w = Window.partitionBy(*_cols(partition_by)).orderBy(*_cols(order_by))
    return (df.withColumn("__rn", F.row_number().over(w))
              .where(F.col("__rn") == 1).drop("__rn"))


latest_per_key = deduplicate


def union_tables(frames: list[DataFrame], column_override: dict[str, str] | None = None,
                 include: list[str] | None = None, exclude: list[str] | None = None,
                 source_column: str | None = "_source", source_names: list[str] | None = None,
                 where: Column | str | None = None) -> DataFrame:
    """Union by column name over all columns, NULL-filling missing ones.

    Column order and type follow first appearance unless ``column_override``
    names a type; other tables' columns are cast to it.  ``include`` and
    ``exclude`` (case-insensitive) cannot both be given.  With ``source_column``
    each row carries its table's name from ``source_names``.
    """
    if include and exclude:
        raise ValueError("give include or exclude, not both")
    if not frames:
        raise ValueError("nothing to union")
    names = source_names or [f"table_{i}" for i in range(len(frames))]
    inc = {c.lower() for c in include} if include else None
    exc = {c.lower() for c in exclude} if exclude else set()
    override = {k.lower(): v for k, v in (column_override or {}).items()}
    order: list[str] = []
    types: dict[str, object] = {}
    for frame in frames:
        for field in frame.schema.fields:
            key = field.name.lower()
            if (inc is not None and key not in inc) or key in exc:
                continue
            if key not in types:
                order.append(field.name)
                types[key] = override.get(key, field.dataType)
    parts = []
    for frame, name in zip(frames, names):
        present = {f.name.lower(): f.name for f in frame.schema.fields}
        cols = []
        if source_column:
            cols.append(F.lit(name).cast(StringType()).alias(source_column))
        for col_name in order:
            key = col_name.lower()
            src = F.col(present[key]) if key in present else F.lit(None)
            cols.append(src.cast(types[key]).alias(col_name))
        part = frame.select(*cols)
        if where is not None:
            part = part.where(where)
        parts.append(part)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def pivot(df: DataFrame, keys, column: str, values: list, agg: str = "sum",
          then_value=1, else_value=0, prefix: str = "", suffix: str = "",
          distinct: bool = False,
          names: list[str] | None = None) -> DataFrame:
    """One conditional aggregate column per listed value, grouped by ``keys``.

    By default counts rows per value, so an empty cell is 0.  Values are
    compared exactly; columns are named after the values unless ``names`` is given.
    """
    fns = {"sum": F.sum, "max": F.max, "min": F.min, "count": F.count, "avg": F.avg}
    fn = fns[agg]
    aggs = []
    for i, v in enumerate(values):
        cell = F.when(F.col(column) == F.lit(v), F.lit(then_value)).otherwise(F.lit(else_value))
        if distinct:
            cell = F.count_distinct(cell) if agg == "count" else fn(cell)
        else:
            cell = fn(cell)
        name = names[i] if names else str(v)
        aggs.append(cell.alias(f"{prefix}{name}{suffix}"))
    return df.groupBy(*_cols(keys)).agg(*aggs)


def unpivot(df: DataFrame, keep: list[str] | None = None, remove: list[str] | None = None,
            cast_to: str = "string", field_name: str = "field_name",
            value_name: str = "value") -> DataFrame:
    """Columns to rows: one row per kept row and unpivoted column, NULLs kept.

    Columns named in ``keep`` stay as identifiers; those in ``remove`` are
    dropped; all others become rows.  Names match case-insensitively.
    """
    keep_l = {c.lower() for c in (keep or [])}
    remove_l = {c.lower() for c in (remove or [])}
    ids = [c for c in df.columns if c.lower() in keep_l]
    values = [c for c in df.columns if c.lower() not in keep_l and c.lower() not in remove_l]
    casted = df.select(*ids, *[F.col(c).cast(cast_to).alias(c) for c in values])
    return casted.unpivot(ids, values, field_name, value_name)


def select_except(df: DataFrame, drop: list[str], prefix: str = "", suffix: str = "") -> DataFrame:
    """All columns but ``drop`` (case-insensitive), in order, optionally renamed."""
    gone = {c.lower() for c in drop}
    return df.select(*[F.col(c).alias(f"{prefix}{c}{suffix}")
                       for c in df.columns if c.lower() not in gone])


def blank_to_null(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """'' becomes NULL in the listed (or all) string columns; blanks stay."""
    targets = set(cols) if cols else {f.name for f in df.schema.fields
                                      if isinstance(f.dataType, StringType)}
    return df.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if c in targets else F.col(c)
                       for c in df.columns])


def with_safe_sum(df: DataFrame, cols: list[str], name: str) -> DataFrame:
    """Add the row-wise sum of ``cols`` with NULL as zero."""
    from crewlens.functions.numbers import safe_sum

    return df.withColumn(name, safe_sum(*cols))


def series(spark: SparkSession, n: int) -> DataFrame:
    """Integers 1..n in column ``generated_number``; n must be positive."""
    if n < 1:
        raise ValueError("n must be positive")
    return spark.range(1, n + 1).withColumnRenamed("id", "generated_number")


def date_spine(spark: SparkSession, unit: str, start, end) -> DataFrame:
    """One row per ``unit`` from ``start`` up to, not including, ``end``.

    ``start`` and ``end`` are dates or datetimes; the column is ``date_<unit>``.
    """
    if unit == "day":
        days = (end - start).days if isinstance(start, dt.date) else None
        n = max(days, 0)
        return (spark.range(n).select(
            F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias("date_day")))
    if unit == "month":
        months = (end.year * 12 + end.month) - (start.year * 12 + start.month)
        return spark.range(max(months, 0)).select(
            F.add_months(F.lit(start).cast("date"), F.col("id").cast("int")).alias("date_month"))
    if unit in ("hour", "minute"):
        seconds = {"hour": 3600, "minute": 60}[unit]
        n = int((end - start).total_seconds() // seconds)
        base = F.lit(start).cast("timestamp_ntz")
        return spark.range(max(n, 0)).select(
            F.timestamp_add(unit.upper(), F.col("id"), base).alias(f"date_{unit}"))
    raise ValueError(f"unsupported unit {unit!r}")


def date_spine_between(df_bounds: DataFrame, lo: str, hi: str, name: str = "day") -> DataFrame:
    """Every calendar day from ``lo`` to ``hi`` inclusive, for a one-row bounds frame.

    Built on the executors with ``sequence``/``explode``: nothing is collected.
    """
    return df_bounds.select(F.explode(F.sequence(F.col(lo).cast("date"),
                                                 F.col(hi).cast("date"))).alias(name))


def top_values(df: DataFrame, column: str, n: int | None = None,
               where: Column | str | None = None) -> DataFrame:
    """Distinct values of ``column`` with their number of rows ``n``, most frequent first (ties by value).

    With a limit, rare values are not shuffled.  The rows are first counted per hash
    group: a value has no more rows than its group.  The fullest groups are then
    counted by value, and every group with fewer rows than the last value found there is
    left out.  The result is exact for any data; the fewer values stand out, the more groups are counted.
    """
    src = (df.where(where) if where is not None else df).select(column)
    order = [F.col("n").desc(), F.col(column).asc_nulls_last()]
    if not n:
        return src.groupBy(column).agg(F.count(F.lit(1)).alias("n")).orderBy(*order)
    group = F.pmod(F.xxhash64(column), F.lit(VALUE_GROUPS)).alias("_group")
    groups = (src.groupBy(group).agg(F.count(F.lit(1)).alias("_rows")).orderBy(F.desc("_rows"), "_group")
              .toArrow())  # at most VALUE_GROUPS rows

    def top_of(fullest: int) -> DataFrame:
        chosen = df.sparkSession.createDataFrame(groups.slice(0, fullest).select(["_group"]))
        rows = src if fullest >= groups.num_rows else src.withColumn("_group", group).join(
            F.broadcast(chosen), "_group", "left_semi")
        return rows.groupBy(column).agg(F.count(F.lit(1)).alias("n")).orderBy(*order).limit(n)

    if groups.num_rows <= n:
        return top_of(groups.num_rows)
    least = top_of(n).agg(F.min("n")).first()[0]  # n groups hold at least n values
    return top_of(sum(rows >= least for rows in groups.column("_rows").to_pylist()))


def or_join(left: DataFrame, right: DataFrame, a: tuple[str, str], b: tuple[str, str],
            left_id: str, how: str = "inner") -> DataFrame:
    """Join on ``left.a0 = right.a1 OR left.b0 = right.b1`` as two equi-joins.

    A single OR condition plans as a nested loop; two hash joins (the second
    skipping pairs the first already matched) scale instead.  ``how='left'``
    brings back left rows that matched neither way, found by their unique
    ``left_id`` column.
    """
    l_alias, r_alias = left.alias("l"), right.alias("r")
    first = l_alias.join(r_alias, F.col(f"l.{a[0]}") == F.col(f"r.{a[1]}"))
    second = l_alias.join(
        r_alias,
        (F.col(f"l.{b[0]}") == F.col(f"r.{b[1]}"))
        & ~(F.col(f"l.{a[0]}") == F.col(f"r.{a[1]}")).eqNullSafe(F.lit(True)))
    matched = first.unionByName(second)
    if how == "inner":
        return matched
    if how == "left":
        hit = matched.select(F.col(f"l.{left_id}").alias(left_id)).distinct()
        unmatched = left.join(hit, on=left_id, how="left_anti")
        return matched.unionByName(unmatched, allowMissingColumns=True)
    raise ValueError("how must be 'inner' or 'left'")


def previous_row(spark: SparkSession, df: DataFrame, order_by: list[str], cols: list[str],
                 prefix: str = "prev_") -> DataFrame:
    """Add the ``cols`` of the row before, in the order of the whole table.

    An unpartitioned window would pull every row into one task.  Here the table is cut
    into ranges of about equal size, however the values are spread, and written once;
    the first row of each range takes the last one of the range before from a summary with
    one row per range.  ``order_by`` should tell rows apart, as equal rows share a range.
    """
    order = [F.col(c) for c in order_by]
    path = new_work_dir(spark, "ranges")
    df.repartitionByRange(*order).withColumn("__range", F.spark_partition_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    own = Window.partitionBy("__range").orderBy(*order)
    last = rows.groupBy("__range").agg(F.max(F.struct(*order, F.struct(*cols).alias("__cols"))).alias("__last")).select(
        "__range", F.lag("__last.__cols").over(Window.orderBy("__range")).alias("__before"))
    first = F.row_number().over(own) == 1
    out = rows.withColumns({"__first": first} | {f"{prefix}{c}": F.lag(c).over(own) for c in cols})
    out = out.join(last, on="__range", how="left")
    return out.withColumns({f"{prefix}{c}": F.when(F.col("__first"), F.col(f"__before.{c}")).otherwise(F.col(f"{prefix}{c}"))
                            for c in cols}).drop("__range", "__first", "__before")


def with_current(events: DataFrame, marks: DataFrame, key: str, at: str, value: str) -> DataFrame:
    """Add to every event the ``value`` of its key's latest mark at or before it; NULL before the first.

    Both tables have the columns ``key`` and ``at``; a key's marks have different times.
    Events and marks are ordered together per key and day, and the last mark of earlier days
    comes from a summary with one row per key and day, so the work grows with the rows
    alone and a very busy key is spread over its days.
    """
    rows = (events.withColumn("__mark", F.lit(False))
            .unionByName(marks.select(key, at, value, F.lit(True).alias("__mark")), allowMissingColumns=True)
            .withColumn("__day", F.to_date(at)))
    found = F.when(F.col("__mark"), F.struct(at, value))
    within = Window.partitionBy(key, "__day").orderBy(F.col(at), F.col("__mark").desc())
    earlier = Window.partitionBy(key).orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(key, "__day").agg(F.max(found).alias("__end")).select(
        key, "__day", F.last("__end", ignorenulls=True).over(earlier).alias("__before"))
    return (rows.withColumn("__same_day", F.last(found, ignorenulls=True).over(within)).where(~F.col("__mark"))
            .join(days, [key, "__day"], "left")
            .withColumn(value, F.coalesce("__same_day", "__before")[value])
            .drop("__mark", "__day", "__same_day", "__before"))


def lag_within(df: DataFrame, keys: list[str], order_by: list[str], cols: list[str],
               bucket: Column, prefix: str = "prev_", direction: str = "previous") -> DataFrame:
    """Previous (or next) row's ``cols`` within each key, ordered by ``order_by``.

    A plain ``lag`` over ``partitionBy(keys)`` sends each key to one task, so a
    key holding a third of the table would stall the job.  Here rows are
    windowed per key and ``bucket`` (a coarse value that never decreases along
    ``order_by``, such as the day), and the edge row of each bucket takes the
    nearest row of the key's adjacent non-empty bucket from a small per-bucket
    summary.  Results equal the plain ``lag``/``lead``; keys must not be NULL.
    """
    forward = direction == "next"
    order = [F.col(c) for c in order_by]
    staged = df.withColumn("__b", bucket)
    w = Window.partitionBy(*keys, "__b").orderBy(*order)
    out = staged
    for c in cols:
        shifted = F.lead(c).over(w) if forward else F.lag(c).over(w)
        out = out.withColumn(f"{prefix}{c}", shifted)
    edge_w = Window.partitionBy(*keys, "__b").orderBy(*[o.desc() for o in order]) if forward else w
    out = out.withColumn("__edge", F.row_number().over(edge_w) == 1)
    row = F.struct(*[F.col(c) for c in cols])
    pick = F.min_by(row, F.struct(*order)) if forward else F.max_by(row, F.struct(*order))
    summary = staged.groupBy(*keys, "__b").agg(pick.alias("__end"))
    over_b = Window.partitionBy(*keys).orderBy("__b")
    adjacent = F.lead("__end").over(over_b) if forward else F.lag("__end").over(over_b)
    summary = summary.withColumn("__adj", adjacent).select(*keys, "__b", "__adj")
    out = out.join(summary, on=[*keys, "__b"], how="left")
    for c in cols:
        out = out.withColumn(f"{prefix}{c}", F.when(F.col("__edge"), F.col(f"__adj.{c}"))
                             .otherwise(F.col(f"{prefix}{c}")))
    return out.drop("__b", "__edge", "__adj")
