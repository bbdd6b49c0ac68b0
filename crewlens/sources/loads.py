"""Writing target tables: full replacement, clustered layout and incremental loads.

Parquet has no in-place merge, and a path must never be overwritten while a
plan still reads it.  Loads therefore only add files below the table's folder and
then publish them; readers always see the newest published state.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crewlens.functions.dates import literal
from crewlens.sources.tables import list_names, path_exists

COMMIT_MARKER = "_SUCCESS"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` in full."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_clustered(df: DataFrame, path: str, distribute_by: list[str],
                    sort_by: list[str], partitions: int | None = None) -> None:
    """Replace the table, clustered by ``distribute_by`` and sorted in each file.

    Rows are range-partitioned on the clustering keys followed by the sort
    keys, so each file holds a contiguous key range (range filters skip files
    and row groups) and a clustering value holding a large share of the rows
    is spread over several files by its sort keys instead of one task.
    """
    keys = list(dict.fromkeys([*distribute_by, *sort_by]))
    cols = [F.col(c) for c in keys]
    spread = (df.repartitionByRange(partitions, *cols) if partitions
              else df.repartitionByRange(*cols))
    spread.sortWithinPartitions(*keys).write.mode("overwrite").parquet(path)


def write_bucketed(df: DataFrame, table: str, path: str, by: str, buckets: int,
                   sort_by: tuple[str, ...] = ()) -> DataFrame:
    """Write a new catalog table at ``path`` with its rows in ``buckets`` by a hash of ``by``; return it.

    Tables with the same number of buckets join on ``by`` without a shuffle.  One
    task holds all rows of a key, so tables in which a key can have very many rows
    are reduced to one row per key first.
    """
    (df.repartition(buckets, by).write.bucketBy(buckets, by).sortBy(by, *sort_by)
     .option("path", path).saveAsTable(table))
    return df.sparkSession.table(table)


def upsert(existing: DataFrame, batch: DataFrame, keys: list[str],
           null_safe: bool = False) -> DataFrame:
    """Batch rows replace target rows with the same key; other target rows stay.

    Keys that vanish from the source stay in the target.  By default a NULL
    key never matches, so NULL-keyed rows accumulate (as a delete-then-insert
    merge does); with ``null_safe`` NULL key parts match each other, for keys
    where NULL is a group of its own.
    """
    batch = batch.select(*existing.columns) if set(existing.columns) == set(batch.columns) else batch
    incoming = batch.select(*keys).dropDuplicates()
    if null_safe:
        renamed = incoming.select(*[F.col(k).alias(f"__k_{k}") for k in keys])
        cond = [existing[k].eqNullSafe(renamed[f"__k_{k}"]) for k in keys]
        kept = existing.join(renamed, on=cond, how="left_anti")
    else:
        kept = existing.join(incoming, on=keys, how="left_anti")
    return kept.unionByName(batch)


def max_value(df: DataFrame, column: str):
    """Largest value of ``column``: one scalar, the only thing brought to the driver."""
    return df.agg(F.max(column).alias("m")).first()["m"]


def append_new(existing: DataFrame, batch: DataFrame, ts: str) -> DataFrame:
    """Rows of ``batch`` strictly newer than the target's latest ``ts``.

    Late and tied rows are not loaded.  An empty target takes the whole batch.
    The high-water mark becomes a literal filter, which Parquet scans push down.
    """
    high = max_value(existing, ts)
    return batch if high is None else batch.where(F.col(ts) > literal(high))


def since_high_water(existing: DataFrame, batch: DataFrame, ts: str) -> DataFrame:
    """Rows of ``batch`` at or after the target's latest ``ts`` (all if empty)."""
    high = max_value(existing, ts)
    return batch if high is None else batch.where(F.col(ts) >= literal(high))


def upsert_since(existing: DataFrame, batch: DataFrame, keys: list[str], ts: str) -> DataFrame:
    """Upsert the batch rows at or after the target's latest ``ts``."""
    return upsert(existing, since_high_water(existing, batch, ts), keys)


class VersionedTable:
    """A table kept as numbered versions ``v000001``, ``v000002``... under one folder.

    A version counts once its write committed (Spark's ``_SUCCESS`` marker).  A
    merge reads the current version and writes the next, so no plan ever reads
    a path that is being overwritten, and a failed write leaves the previous
    version in place.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self) -> list[int]:
        out = []
        for name in list_names(self.spark, self.root):
            if name.startswith("v") and name[1:].isdigit():
                if path_exists(self.spark, f"{self.root}/{name}/{COMMIT_MARKER}"):
                    out.append(int(name[1:]))
        return sorted(out)

    def current_path(self) -> str | None:
        versions = self._versions()
        return f"{self.root}/v{versions[-1]:06d}" if versions else None

    def read(self, schema=None) -> DataFrame | None:
        path = self.current_path()
        if path is None:
            if schema is None:
                return None
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(path)

    def commit(self, df: DataFrame, write: Callable[[DataFrame, str], None] = write_table) -> DataFrame:
        versions = self._versions()
        nxt = (versions[-1] + 1) if versions else 1
        path = f"{self.root}/v{nxt:06d}"
        write(df, path)
        return self.spark.read.parquet(path)


class TableSet:
    """Tables published together: readers see all tables of one run, never a mix.

    A run writes its tables below a folder of its own.  Publishing writes one
    small file that names this folder, so a run that fails or stops before
    leaves readers with the tables of the run before.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.runs = f"{root.rstrip('/')}/runs"
        self.published = VersionedTable(spark, f"{root.rstrip('/')}/published")

    def start(self) -> str:
        """Folder for the tables of a new run."""
        return f"{self.runs}/{uuid.uuid4().hex}"

    def write(self, folder: str, name: str, df: DataFrame) -> DataFrame:
        write_table(df, f"{folder}/{name}")
        return self.spark.read.parquet(f"{folder}/{name}")

    def publish(self, folder: str) -> None:
        self.published.commit(self.spark.createDataFrame([(folder,)], "folder string").coalesce(1))

    def read(self, name: str) -> DataFrame | None:
        """Table ``name`` of the newest published run, None before the first."""
        current = self.published.read()
        if current is None:
            return None
        return self.spark.read.parquet(f"{current.first()['folder']}/{name}")


def merge_into(table: VersionedTable, batch: DataFrame, keys: list[str],
               since: str | None = None) -> DataFrame:
    """Upsert ``batch`` into a versioned table (optionally only rows at or after
    the target's latest ``since``), write the result as a new version, return it."""
    existing = table.read(schema=batch.schema)
    merged = (upsert_since(existing, batch, keys, since) if since
              else upsert(existing, batch, keys))
    return table.commit(merged.select(*batch.columns))


def append_into(spark: SparkSession, path: str, batch: DataFrame, ts: str,
                partition_by: list[str] | None = None) -> DataFrame:
    """Append the rows of ``batch`` newer than the target's latest ``ts`` to ``path``."""
    if path_exists(spark, f"{path}/{COMMIT_MARKER}"):
        existing = spark.read.parquet(path)
        rows = append_new(existing, batch, ts)
    else:
        rows = batch
    writer = rows.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


PERIODS = {"day": dt.timedelta(days=1), "week": dt.timedelta(weeks=1),
           "hour": dt.timedelta(hours=1)}


def resume_point(spark: SparkSession, path: str, ts: str, start):
    """The latest ``ts`` of the table at ``path``, or ``start`` if it has no rows yet."""
    if any(not n.startswith((".", "_")) for n in list_names(spark, path)):
        high = max_value(spark.read.parquet(path), ts)
        return start if high is None else high
    return start


def backfill_by_period(spark: SparkSession, build: Callable[[object, object], DataFrame],
                       path: str, ts: str, start, stop, period: str = "week",
                       partition_column: str | None = None,
                       max_slices: int | None = None) -> int:
    """Load ``build(lo, hi)`` one slice ``(lo, hi]`` at a time, committing each.

    The load resumes from the target's latest ``ts`` when the target has rows,
    else from ``start``; the last slice is cut at ``stop``.  Each slice is its
    own append job, so a stop after any slice loses nothing and reloads nothing.
    ``max_slices`` stops early (to resume later).  Returns slices loaded.
    """
    step = PERIODS[period]
    lo = resume_point(spark, path, ts, start)
    loaded = 0
    while lo < stop:
        if max_slices is not None and loaded >= max_slices:
            break
        hi = min(lo + step, stop)
        rows = build(lo, hi)
        writer = rows.write.mode("append")
        if partition_column:
            writer = writer.partitionBy(partition_column)
        writer.parquet(path)
        loaded += 1
        lo = hi
    return loaded


def newest_load(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of each key that came with the newest load holding it; NULL key parts match each other."""
    newest = F.max("load").over(Window.partitionBy(*keys))
    return rows.withColumn("_newest", newest).where("load = _newest").drop("_newest")


def write_load(batch: DataFrame, path: str, load: int, part_by: tuple[str, ...] = ()) -> None:
    """Write ``batch`` as partition ``load`` of the table at ``path``, below those of ``part_by``.

    Spark replaces just the partitions that the batch has rows for, once all its
    tasks are done.  Writing a load again therefore replaces it, and a load that stops
    halfway leaves nothing behind.
    """
    (batch.withColumn("load", F.lit(load)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*part_by, "load").parquet(path))


def load_numbers(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the loads that a table partitioned by load alone holds, in order."""
    return sorted(int(n.removeprefix("load=")) for n in list_names(spark, path) if n.startswith("load="))


def read_loads(spark: SparkSession, path: str, keys: list[str],
               latest: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame | None:
    """Current rows of the table that ``upsert_load`` keeps at ``path``; None before the first row.

    A key's rows come from the newest load that holds it, or are chosen among all its
    rows by ``latest``, where the rows themselves tell which one counts.
    """
    loads = load_numbers(spark, path)
    if not loads:
        return None
    rows = spark.read.parquet(path)
    if latest is not None:
        rows = latest(rows)
    elif len(loads) > 1:
        rows = newest_load(rows, keys)
    return rows.drop("load")


def upsert_load(spark: SparkSession, path: str, batch: DataFrame, keys: list[str], load: int | None = None,
                since: str | None = None, latest: Callable[[DataFrame], DataFrame] | None = None,
                check: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Upsert ``batch`` by ``keys`` into the table at ``path`` and return the table.

    The batch becomes a partition of its own, so existing files stay as they are and
    a small batch costs little on a large table.  Streams pass their batch number as
    ``load``, which makes a repeated batch replace itself.  ``since`` leaves only rows at or
    after the table's latest value of that column.  ``check`` sees the table as it would
    be; if it raises, nothing is written.
    """
    existing = read_loads(spark, path, keys, latest)
    if existing is not None and since:
        batch = since_high_water(existing, batch, since)
    if load is None:
        load = max(load_numbers(spark, path), default=0) + 1
    if check is not None:
        check(batch if existing is None else upsert(existing, batch, keys, null_safe=True))
    write_load(batch, path, load)
    current = read_loads(spark, path, keys, latest)
    return batch.limit(0) if current is None else current
