"""Stream sources over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crewlens.sources.tables import path_exists, read_table, table_path

#: A stored table is read in about so many micro-batches, as each of them may have to look at what came before.
BACKLOG_BATCHES = 4
#: Smaller micro-batches cost more to start than to work through.
LEAST_BATCH_BYTES = 128 * 2 ** 20


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as an append-only stream of Parquet files.

    A table stored as a folder streams its files as they land; a table stored
    as one ``<name>.parquet`` file beside others streams that file.  The schema
    is taken from the current files, as file streams need one up front.
    """
    schema = read_table(spark, tables_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    path = table_path(tables_dir, name)
    fs_dir = path_exists(spark, path + "/_SUCCESS") or _is_dir(spark, path)
    if fs_dir:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def stream_backlog(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` as a stream whose micro-batches are measured in bytes.

    Their number does not follow the number of files, and stays about the same however large the table is.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    share = fs.getContentSummary(path).getLength() // BACKLOG_BATCHES + 1
    return stream_table(spark, tables_dir, name, max_bytes_per_trigger=max(share, LEAST_BATCH_BYTES))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())
