"""Source tables stored as Parquet under one folder, one ``<name>.parquet`` each."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The operational extracts the jobs read.
SOURCE_TABLES = (
    "contributors", "memberships", "rates", "status_changes", "access_changes",
    "activity_log", "ip_quality", "invoices", "invoice_items", "special_items",
    "projects", "locales",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one source table; Catalyst prunes columns and pushes filters into it."""
    return spark.read.parquet(table_path(base, name))


class Tables:
    """Lazy accessor for the source tables under one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        """The table's DataFrame; the file listing and schema are resolved once."""
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.base, name)
        return self._frames[name]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly below ``folder``."""
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath))


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def files_stamp(spark: SparkSession, paths: list[str]) -> str:
    """A short text that changes when a file below ``paths`` is added, replaced or removed.

    Spark lists the files; their contents are not read.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
             .select(F.xxhash64("path", "length", "modificationTime").alias("file")))
    row = files.agg(F.bit_xor("file").alias("files"), F.count("file").alias("n")).first()
    return f"{row['n']}-{(row['files'] or 0) % 2 ** 64:016x}"


def like_to_regex(pattern: str) -> re.Pattern:
    """Case-insensitive regex for a SQL LIKE pattern (``%`` and ``_`` wildcards)."""
    out = []
    for ch in pattern:
        if ch == "%":
            out.append(".*")
        elif ch == "_":
            out.append(".")
        else:
            out.append(re.escape(ch))
    return re.compile("^" + "".join(out) + "$", re.IGNORECASE)


def matching_shards(spark: SparkSession, folder: str, pattern: str,
                    exclude: str | list[str] | None = None) -> list[str]:
    """Shard names (without ``.parquet``) in ``folder`` matching ``pattern``."""
    include = like_to_regex(pattern)
    excludes = [exclude] if isinstance(exclude, str) else list(exclude or [])
    excluded = [like_to_regex(e) for e in excludes]
    names = []
    for entry in list_names(spark, folder):
        if entry.startswith(("_", ".")):
            continue
        name = entry[:-len(".parquet")] if entry.endswith(".parquet") else entry
        if include.match(name) and not any(x.match(name) for x in excluded):
            names.append(name)
    return names


def read_matching(spark: SparkSession, folder: str, pattern: str,
                  exclude: str | list[str] | None = None,
                  source_column: str = "shard") -> DataFrame:
    """One scan over every shard whose name matches ``pattern``.

    Shards are unioned by column name, missing columns NULL, and each row is
    labelled with its shard name.  Matching is case-insensitive.
    """
    from crewlens.operators.tables import union_tables

    names = matching_shards(spark, folder, pattern, exclude)
    if not names:
        raise ValueError(f"no table in {folder} matches {pattern!r}")
    frames = [read_table(spark, folder, n) for n in names]
    return union_tables(frames, source_column=source_column, source_names=names)


__all__ = ["SOURCE_TABLES", "Tables", "read_table", "read_matching", "matching_shards",
           "files_stamp", "list_names", "path_exists", "table_path", "like_to_regex"]
