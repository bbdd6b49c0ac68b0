"""From raw documents to packed training sequences.

Each stage reads what its predecessor kept and all but the last hand on the
columns of ``documents``: texts without any letter go, one document of each group of
near duplicates stays, documents with benchmark items go, secrets are masked,
and the rest is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.llm.common import staged, text_key
from crewlens.llm.decontaminate import find_leaks
from crewlens.llm.jobs import held_out, vocabulary_file
from crewlens.llm.language_id import identify_language
from crewlens.llm.ngram_join import ngram_jaccard_join
from crewlens.llm.packing import pack_sequences
from crewlens.llm.secret_scan import scan_secrets
from crewlens.sources.tables import read_table

#: Put in the place of every secret.
MASK = "<secret>"


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop missing texts and those without any letter; a missing language is filled in.

    Without labelled texts to learn from, a missing language becomes ``und``.
    """
    found = identify_language(docs.where(F.col("text").rlike(r"\p{L}")).withColumnRenamed("lang", "_lang"),
                              docs.where(~held_out("doc_id")))
    return found.withColumn("lang", F.coalesce("_lang", "lang_pred")).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each group; of documents without an id, each text once."""
    rows = ngram_jaccard_join(spark, docs)
    kept = (rows.where(F.col("doc_id").eqNullSafe(F.col("class_id")))
            .groupBy("class_id", F.when(F.col("class_id").isNull(), F.col("text_key")).alias("own"))
            .agg(F.min("text_key").alias("_key")).select(F.col("class_id").alias("_id"), "_key"))
    keyed = docs.withColumn("_text", text_key("text"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("_text").eqNullSafe(F.col("_key"))
    return keyed.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_text"]).select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item or an edited copy of one."""
    leaks = (find_leaks(spark, docs, read_table(spark, sf_dir, "benchmark"))
             .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct())
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (text_key("text") == F.col("_key"))
    return docs.join(leaks, same, "left_anti")


def masked_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; all documents stay."""
    masked = scan_secrets(docs, vocabulary_file("byte_bpe_50k.tiktoken"), mask=MASK)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of at most 1024 ids."""
    return pack_sequences(docs, vocabulary_file("byte_bpe_50k.json"))


STAGES = [
    ("language", known_languages),
    ("near_duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("secrets", masked_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``; each result is stored before the next begins."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(spark, stage(spark, docs, sf_dir), name)
    return docs
