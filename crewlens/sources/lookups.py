"""Small lookups that no source table holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def country_names(spark: SparkSession) -> DataFrame:
    """English names of all ISO countries by their three-letter code, as Java knows them."""
    locale = spark.sparkContext._jvm.java.util.Locale
    countries = [locale("", code) for code in locale.getISOCountries()]
    return spark.createDataFrame([(c.getISO3Country(), c.getDisplayCountry(locale.ENGLISH)) for c in countries],
                                 "country_3 string, country_full string")


__all__ = ["country_names"]
