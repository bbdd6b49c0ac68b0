"""Find benchmark items that leaked into training documents, edited copies included.

Runs of four words are the seeds.  An item is searched for by its rare ones: those
that few different items hold, and the rarest of every stretch of it.  A phrase that
many items share thus ties no passage to all of them, while any six seeds in a row that
an edit left alone still hold one that counts.  How often documents hold a seed plays no
part, so copies of a leak never hide one another.  Pairs of a passage and an item with
enough words in common are aligned word by word (Smith-Waterman), so changed,
missing and added words lower the score instead of hiding the copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crewlens.llm.common import (PUNCTUATION, Words, bit_table, in_bit_table, shingles_of, slices, staged,
                                 text_key, words_of)

#: Words of a seed; shorter items are one seed as a whole.
SEED = 4
#: A seed in at most ``RARE`` different items counts; of the others, the rarest of ``STRETCH`` in a row.
RARE, STRETCH = 4, 6
#: Bits of the table that tells tasks which seeds the benchmark holds.
BITS = 1 << 23
#: Scores of equal words, different words, and words without a counterpart.
EQUAL, DIFFERENT, GAP = 1, -1, -1


def align(passage: np.ndarray, item: np.ndarray) -> tuple[int, int]:
    """Best local alignment score, and the end of the aligned part in ``passage``."""
    row, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    climb = GAP * np.arange(len(passage) + 1)
    for word in item:
        match = np.where(passage == word, EQUAL, DIFFERENT)
        new = np.maximum(row + GAP, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + match)
        row = np.maximum.accumulate(new - climb) + climb  # gaps along the passage
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best, end


def _seeds(words: Words, sizes: set[int], exact: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of the given numbers of words: hashes, rows and first words, in order.

    ``exact`` leaves out the shorter runs of rows that have longer ones.
    """
    found, lengths = [], np.diff(words.first)
    for size in sorted(sizes):
        grams, rows, first = shingles_of(words, size)
        keep = (lengths[rows] == size) | (size == SEED) & (lengths[rows] > size) if exact else lengths[rows] >= size
        found.append((grams[keep] + np.uint64(size), rows[keep], first[keep]))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams, rows, first = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(first, kind="stable")
    return grams[order], rows[order], first[order]


def rare_seeds(items: DataFrame) -> DataFrame:
    """The seeds by which each item is searched for: ``item`` and ``gram``.

    ``items`` holds ``item``, its words and its ``grams`` in order.  Items with the same
    words count once in a seed's number of items.
    """
    places = items.select("item", F.xxhash64("item_words").alias("text"), F.posexplode("grams").alias("place", "gram"))
    common = places.groupBy("gram").agg(F.countDistinct("text").alias("held"))
    row = Window.partitionBy("item", "text").orderBy("place")
    rarest = F.min("held")
    return (places.join(common, "gram")
            # The least number in the stretches that begin at each place, then the greatest of those a seed lies in.
            .withColumn("least", rarest.over(row.rowsBetween(0, STRETCH - 1)))
            .withColumn("whole", F.lead("place", STRETCH - 1).over(row).isNotNull() | (F.col("place") == 0))
            .withColumn("bar", F.max(F.when(F.col("whole"), F.col("least"))).over(row.rowsBetween(1 - STRETCH, 0)))
            .where(f"held <= {RARE} or held <= bar").select("item", "gram").distinct())


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            words = words_of(pc.utf8_lower(part.column("text").fill_null("")), PUNCTUATION)
            spans = list(zip(words.first, words.first[1:]))
            grams, rows = _seeds(words, {min(SEED, int(b - a)) for a, b in spans} - {0}, exact=True)[:2]
            cuts = np.searchsorted(rows, np.arange(part.num_rows + 1))
            yield pa.record_batch({
                "item": part.column("item"),
                "item_words": pa.array([words.hash[a:b].tobytes() for a, b in spans], pa.binary()),
                "length": pa.array([b - a for a, b in spans], pa.int64()),
                "grams": pa.array([grams[a:b].view(np.int64) for a, b in zip(cuts, cuts[1:])], pa.list_(pa.int64()))})


def _passages(seeds: np.ndarray, reach: int, sizes: set[int]):
    """Arrow function: the stretches of each text around runs that the benchmark holds too."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = words_of(pc.utf8_lower(part.column("text").fill_null("")), PUNCTUATION)
                grams, rows, first = _seeds(words, sizes)
                hit = np.flatnonzero(in_bit_table(seeds, grams))
                if not hit.size:
                    continue
                grams, rows, first = grams[hit], rows[hit], first[hit]
                apart = (np.diff(first) > 2 * reach) | (np.diff(rows) > 0)
                cuts = [0, *(np.flatnonzero(apart) + 1), len(hit)]
                row = rows[cuts[:-1]]
                begin = np.maximum(first[cuts[:-1]] - reach, words.first[row])
                end = np.minimum(first[np.array(cuts[1:]) - 1] + SEED + reach, words.first[row + 1])
                yield pa.record_batch({
                    "doc": part.column("doc").take(pa.array(row)), "key": part.column("key").take(pa.array(row)),
                    "begin": begin - words.first[row],
                    "words": pa.array([words.hash[a:b].tobytes() for a, b in zip(begin, end)], pa.binary()),
                    "grams": pa.array([np.unique(grams[a:b]).view(np.int64) for a, b in zip(cuts, cuts[1:])],
                                      pa.list_(pa.int64()))})
    return run


def _aligned(least: float):
    """Arrow function: pairs whose alignment reaches the wanted share of the item."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, share, start, length = [], [], [], []
            for k, (words, item) in enumerate(zip(batch.column("words"), batch.column("item_words"))):
                words, item = [np.frombuffer(x.as_py(), np.uint64) for x in (words, item)]
                if EQUAL * np.isin(item, words).sum() < least * EQUAL * len(item):
                    continue  # no alignment scores more than the item's words that the passage holds
                score, end = align(words, item)
                if score >= least * EQUAL * len(item):
                    _, back = align(words[:end][::-1], item[::-1])
                    keep.append(k)
                    share.append(score / (EQUAL * len(item)))
                    start.append(end - back)
                    length.append(back)
            chosen = batch.take(pa.array(keep, pa.int64()))
            yield pa.record_batch({
                "doc": chosen.column("doc"), "key": chosen.column("key"), "item": chosen.column("item"),
                "similarity": pa.array(share, pa.float64()),
                "start_word": pc.add(chosen.column("begin"), pa.array(start, pa.int64())),
                "n_words": pa.array(length, pa.int64())})
    return run


def find_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
               text_col: str = "text", item_col: str = "item_id", least: float = 0.5) -> DataFrame:
    """Documents that hold a benchmark item, or an edited copy of at least ``least`` of it.

    Returns one row per document and item: the document's id and ``text_key``,
    the item's id, ``similarity`` (alignment score over the score of a full copy),
    and where the best copy lies (``start_word``, ``n_words``).  Words are runs
    of letters and digits, regardless of case.  Items of fewer than four words must
    occur as they are; items without words and null texts hold and match nothing; repeated rows give one row.
    """
    doc_kind, item_kind = docs.schema[id_col].dataType.simpleString(), benchmark.schema[item_col].dataType.simpleString()
    items = staged(spark, benchmark.select(F.col(item_col).alias("item"), F.col(text_col).alias("text"))
                   .mapInArrow(_item_words, f"item {item_kind}, item_words binary, length long, grams array<long>")
                   .where("length > 0"), "benchmark")
    seeds = staged(spark, rare_seeds(items), "seeds")
    longest = items.agg(F.max("length")).first()[0] or 0
    sizes = {row[0] for row in items.select(F.least("length", F.lit(SEED))).distinct().collect()}
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"), text_key(text_col).alias("key"))
    passages = staged(spark, texts.mapInArrow(
        _passages(bit_table(seeds, "gram", BITS), int(longest), sizes),
        f"doc {doc_kind}, key long, begin long, words binary, grams array<long>")
        .withColumn("passage", F.monotonically_increasing_id()), "passages")

    hits = passages.select("passage", F.explode("grams").alias("gram"))
    pairs = hits.join(seeds, "gram").select("passage", "item").distinct()
    found = (pairs.join(passages.drop("grams"), "passage").join(items.select("item", "item_words"), "item")
             .select("doc", "key", "begin", "words", "item", "item_words")
             .mapInArrow(_aligned(least), f"doc {doc_kind}, key long, item {item_kind}, similarity double, "
                                          "start_word long, n_words long"))
    best = F.max(F.struct("similarity", -F.col("start_word"), "n_words")).alias("best")
    return (found.groupBy("doc", "key", "item").agg(best)
            .select(F.col("doc").alias(id_col), F.col("key").alias("text_key"), F.col("item").alias(item_col),
                    "best.similarity", (-F.col("best.col2")).alias("start_word"), "best.n_words"))


__all__ = ["align", "find_leaks"]
