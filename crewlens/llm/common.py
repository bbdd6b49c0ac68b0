"""Helpers shared by the text operators: staged tables and vectorised word hashing."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.session import new_work_dir

#: Text handled at once inside a task; keeps the numpy work arrays in cache and memory bounded.
SLICE_BYTES = 1 << 20

_PRIME = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def staged(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it from there.

    Cuts the lineage: a lost executor rereads files instead of recomputing, and
    several later reads share one computation.
    """
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bounded_sample(df: DataFrame, key: str, rows: int, where: str = "true") -> DataFrame:
    """About ``rows`` rows that satisfy ``where``, chosen by a hash of ``key``; all, if there are fewer.

    The hash makes the choice repeatable and independent of the row order.
    """
    df = df.where(where)
    share = min(1.0, rows / max(df.count(), 1))
    return df.where(F.abs(F.xxhash64(key, F.lit(11)) % 1_000_000) < int(share * 1_000_000 + 1))


def text_key(text: str) -> Column:
    """64-bit key of a text; equal texts share it, a missing text has none."""
    return F.when(F.col(text).isNotNull(), F.xxhash64(F.col(text), F.length(text)))


def bit_table(df: DataFrame, key: str, bits: int) -> np.ndarray:
    """Bloom filter over the 64-bit hashes in ``key``: two bits each, ``bits`` / 64 words.

    The table has the same size whatever the input holds, so it can be sent to
    every task; set bits only say "maybe", and callers join on the key after.
    """
    slots = F.explode(F.array(F.col(key), F.shiftrightunsigned(key, 32)))
    words = (df.select(slots.alias("slot")).where("slot is not null")
             .select(F.shiftright(F.pmod("slot", F.lit(bits)), 6).alias("word"),
                     F.expr("shiftleft(1L, cast(pmod(slot, 64) as int))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bit")))
    table = np.zeros(bits // 64, np.int64)
    found = words.toArrow()
    table[found["word"].to_numpy()] = found["bit"].to_numpy()
    return table.view(np.uint64)


def in_bit_table(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which unsigned 64-bit ``keys`` may be in the table (its size is a power of two)."""
    def has(slot: np.ndarray) -> np.ndarray:
        slot = slot & np.uint64(table.size * 64 - 1)
        return (table[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) != 0

    found = has(keys)
    found[found] = has(keys[found] >> np.uint64(32))
    return found


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``limit`` bytes of text each, one row at least."""
    _, offsets = utf8_bytes(batch.column(text))
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and where each begins; a null text has no bytes."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if offsets is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


class Words(NamedTuple):
    """Words of a batch in order: 64-bit hash, row in the batch, byte range, and words before each row."""

    hash: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(length, _PRIME, np.uint64)
    down = np.full(length, pow(_PRIME, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_PRIME)) | np.uint64(1)

#: ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
#: Everything in ASCII but letters and digits.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def words_of(texts: pa.Array, separators: np.ndarray = SPACES) -> Words:
    """Hash every run of non-separator bytes, for all rows at once."""
    data, offsets = utf8_bytes(texts)
    if not data.size:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, none, np.zeros(len(texts) + 1, np.int64))
    up, down = _powers(max(2 * SLICE_BYTES, 1 << int(data.size).bit_length()))
    inside = ~separators[data]
    edge = np.zeros(data.size + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]])
    after = np.concatenate([inside[1:], [False]])
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_CODES[data] * up[:data.size])])
    hashes = mixed((total[end] - total[start]) * down[start])
    return Words(hashes, np.searchsorted(offsets, start, "right") - 1, start, end,
                 np.searchsorted(start, offsets))


def shingles_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, their rows, and the first word of each.

    A row with fewer words gives one run of all its words; one without words gives none.
    """
    count = len(words.hash)
    total = np.zeros(max(count - size + 1, 0), np.uint64)
    for k in range(size):
        total += mixed(words.hash[k:count - size + 1 + k] + np.uint64(k + 1)) if total.size else total
    whole = words.row[:total.size] == words.row[size - 1:size - 1 + total.size]
    first = np.flatnonzero(whole)
    hashes = mixed(total[whole])
    lengths = np.diff(words.first)
    short = np.flatnonzero((lengths > 0) & (lengths < size))
    if short.size:
        own = np.zeros(short.size, np.uint64)
        for k in range(size - 1):
            has = lengths[short] > k
            own[has] += mixed(words.hash[words.first[short[has]] + k] + np.uint64(k + 1))
        hashes = np.concatenate([hashes, mixed(own + np.uint64(size))])
        first = np.concatenate([first, words.first[short]])
        order = np.argsort(first, kind="stable")
        hashes, first = hashes[order], first[order]
    return hashes, words.row[first], first


def complete_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that each table holds all rows of the keys in it.

    Input must be partitioned and sorted by ``keys``; only the rows of the last,
    possibly unfinished group are held back.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        changed = np.zeros(batch.num_rows, bool)
        for key in keys:
            values = batch.column(key).to_numpy(zero_copy_only=False)
            changed[1:] |= values[1:] != values[:-1]
            changed[0] |= bool(held) and held[-1].column(key)[-1].as_py() != values[0]
        cuts = np.flatnonzero(changed)
        if cuts.size:
            head = batch.slice(0, int(cuts[-1]))
            done = [b for b in [*held, head] if b.num_rows]
            if done:
                yield pa.Table.from_batches(done)
            held = [batch.slice(int(cuts[-1]))]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def block_pairs(df: DataFrame, group: str, member: str, size: str, block: int) -> DataFrame:
    """Deal the members of each group out to blocks so that every pair meets in one block.

    A group of ``size`` members is cut by hash into parts of about ``block``;
    each pair of parts is a block of its own, so a huge group becomes many tasks'
    work of bounded size.  Adds ``part``, ``low`` and ``high``.
    """
    parts = F.ceil(F.col(size) / F.lit(float(block))).cast("int")
    part = F.pmod(F.xxhash64(F.col(member), F.lit(7)), parts).cast("int")
    other = F.explode(F.sequence(F.lit(0), parts - 1))
    return (df.withColumn("part", part).withColumn("other", other)
            .withColumn("low", F.least("part", "other"))
            .withColumn("high", F.greatest("part", "other")).drop("other"))


def local_roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each of ``count`` items over the given links."""
    root = np.arange(count)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        new = new[new]
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


__all__ = ["BYTE_CODES", "PUNCTUATION", "SLICE_BYTES", "SPACES", "Words", "bit_table", "block_pairs",
           "bounded_sample",
           "complete_groups", "in_bit_table", "local_roots", "mixed", "shingles_of", "slices",
           "staged", "text_key", "utf8_bytes", "words_of"]
