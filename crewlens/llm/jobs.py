"""Text operators applied to a folder of source tables, one query each."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.llm.decontaminate import find_leaks
from crewlens.llm.html_text import extract_main_text
from crewlens.llm.kd_sharding import shard_documents
from crewlens.llm.language_id import identify_language, labelled_sample
from crewlens.llm.ngram_join import ngram_jaccard_join
from crewlens.llm.packing import pack_sequences
from crewlens.llm.quality_rules import adaptive_quality
from crewlens.llm.secret_scan import scan_secrets
from crewlens.llm.token_files import read_tokens, write_tokens
from crewlens.llm.toxicity import score_toxicity
from crewlens.llm.warc import read_warc, write_warc
from crewlens.llm.whitening import whiten
from crewlens.session import new_work_dir
from crewlens.sources.tables import read_table


def vocabulary_file(name: str) -> str:
    """A vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(id_col: str) -> Column:
    """Whether a quarter of all ids, chosen by checksum, is kept from learning; null ids are neither."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of all documents packed into sequences of 1024 tokens, with a checksum of their ids."""
    pieces = pack_sequences(read_table(spark, tables_dir, "documents"), vocabulary_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class and number of links of every document under five-word Jaccard similarity 0.8."""
    return ngram_jaccard_join(spark, read_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return (extract_main_text(read_table(spark, tables_dir, "pages"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return adaptive_quality(spark, read_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in 40 shards of nearly equal bytes."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    return shard_documents(spark, docs, shards=40).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets found in every document; the digest covers the spans of known shapes."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return scan_secrets(docs, vocabulary_file("byte_bpe_50k.tiktoken")).select(
        "doc_id", "n_assign", "n_access", "n_hex",
        F.sha2(F.col("known_spans").cast("binary"), 256).alias("base_sha256"), "spans", "n_random")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all web pages as WARC archives and list the records read back from them."""
    path = new_work_dir(spark, "warc")
    write_warc(read_table(spark, tables_dir, "pages"), path, dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    return read_warc(spark, path).select(
        F.col("page").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items or edited copies of them."""
    return find_leaks(spark, read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    return identify_language(docs.select("doc_id", "text"), docs.where(~held_out("doc_id"))).select(
        "doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, tables_dir: str, per_label: int = 800) -> DataFrame:
    """Toxicity of every document, learned from about ``per_label`` labelled documents of either kind."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = labelled_sample(read_table(spark, tables_dir, "labels").where(~held_out("doc_id")),
                             "doc_id", "toxic", per_label, 2).select("doc_id", F.col("toxic").cast("int"))
    labels = spark.createDataFrame(labels.toArrow())  # bounded by per_label, so it may be broadcast
    sample = docs.where("text is not null").join(F.broadcast(labels), "doc_id").select("text", "toxic").toArrow()
    return score_toxicity(docs, sample).select(
        "doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to files and list the documents read back from them."""
    path = new_work_dir(spark, "tokens")
    write_tokens(read_table(spark, tables_dir, "documents"), path, vocabulary_file("word_bpe_49k.json"))
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First four whitened components of every embedding, one row for each."""
    found = whiten(spark, read_table(spark, tables_dir, "embeddings"), components=4)
    return found.select("vec_id", "n", F.col("deviation").cast("long").alias("deviation"), "identity_error",
                        F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "one")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "one.whitened", "one.explained",
        "identity_error")
