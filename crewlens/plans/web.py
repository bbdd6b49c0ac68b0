"""Campaign tracking from page URLs: host, path and chosen query parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crewlens.functions.text import url_host, url_parameter, url_path
from crewlens.sources.tables import Tables

# Query parameters extracted by default.
DEFAULT_PARAMETERS = ("utm_source", "utm_campaign")


def url_parts(pages: DataFrame, parameters=DEFAULT_PARAMETERS) -> DataFrame:
    """Per page: host, path and each listed query parameter, by plain string cuts."""
    return pages.select("page_id", "url", url_host("url").alias("host"),
                        url_path("url").alias("path"),
                        *[url_parameter("url", p).alias(p) for p in parameters])


def url_parts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return url_parts(Tables(spark, tables_dir).pages)


URL_PARTS_SQL = """
WITH s AS (SELECT page_id, url, replace(replace(url, 'http://', ''), 'https://', '') AS st FROM pages)
SELECT page_id, url,
  split_part(split_part(replace(replace(replace(url, 'android-app://', ''), 'http://', ''), 'https://', ''), '/', 1), '?', 1) AS host,
  split_part(right(st, CAST(length(st) - COALESCE(NULLIF(strpos(st, '/'), 0), strpos(st, '?') - 1) AS BIGINT)), '?', 1) AS path,
  NULLIF(split_part(split_part(url, 'utm_source=', 2), '&', 1), '') AS utm_source,
  NULLIF(split_part(split_part(url, 'utm_campaign=', 2), '&', 1), '') AS utm_campaign
FROM s
"""
