"""Token ids in binary files that give any token without decoding its neighbours.

An id is split into chunks of eight bits.  The first level holds the lowest chunk
of every id and one bit that says whether more chunks follow; the next level holds
only the ids that go on, in the same order, and so forth.  A directory of set bits
before each block of a level tells where an id goes on, so a single token costs one
lookup per level, and frequent tokens, which have small ids, take little room.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.llm.common import slices
from crewlens.llm.word_vocabulary import WordEncoder

#: Tokens after which a file is closed; a longer document still has one file.
FILE_TOKENS = 4 << 20

_MAGIC = b"TOKENS1\n"
# Writing task, tokens of that task before the file, documents, documents without id, tokens, levels.
_HEAD, _HEAD_BYTES = "<8s6q", 56
_WORDS = 8  # 64-bit words of a block in the directory


def packed_levels(ids: np.ndarray) -> list[bytes]:
    """The levels of unsigned 32-bit ids, each as its size, chunks, bits and directory."""
    levels, rest = [], ids
    while len(rest) or not levels:
        goes_on = rest > 0xFF
        blocks = -(-len(rest) // (64 * _WORDS))
        bits = np.zeros(blocks * _WORDS * 8, np.uint8)
        packed = np.packbits(goes_on, bitorder="little")
        bits[:len(packed)] = packed
        set_bits = np.bitwise_count(bits.view(np.uint64)).reshape(blocks, _WORDS).sum(axis=1, dtype=np.int64)
        levels.append(b"".join([struct.pack("<q", len(rest)), (rest & 0xFF).astype(np.uint8).tobytes(), bits.tobytes(),
                                (np.cumsum(set_bits) - set_bits).astype(np.uint32).tobytes()]))
        rest = rest[goes_on] >> 8
    return levels


class _Level:
    """Chunks of one level, the bits of the ids that go on, and how many are set before each block."""

    def __init__(self, data: bytes, at: int):
        count = struct.unpack_from("<q", data, at)[0]
        blocks = -(-count // (64 * _WORDS))
        at += 8
        self.chunks = np.frombuffer(data, np.uint8, count, at)
        at += count
        self.bits = np.frombuffer(data, np.uint8, blocks * _WORDS * 8, at)
        self.words = np.frombuffer(data, np.uint64, blocks * _WORDS, at).reshape(blocks, _WORDS)
        at += blocks * _WORDS * 8
        self.before = np.frombuffer(data, np.uint32, blocks, at)
        self.end = at + blocks * 4

    def rank(self, places: np.ndarray) -> np.ndarray:
        """Set bits before each place."""
        if not len(self.before):
            return np.zeros(len(places), np.int64)
        block = np.minimum(places // (64 * _WORDS), len(self.before) - 1)
        inside = np.clip((places - block * (64 * _WORDS))[:, None] - 64 * np.arange(_WORDS), 0, 64)
        mask = np.where(inside == 64, ~np.uint64(0),
                        (np.uint64(1) << np.minimum(inside, 63).astype(np.uint64)) - np.uint64(1))
        return self.before[block] + np.bitwise_count(self.words[block] & mask).sum(axis=1, dtype=np.int64)


class TokenFile:
    """The documents and tokens of one file, read from its bytes as they are asked for.

    ``docs`` holds the ids of the documents after the first ``nulls``, which have none;
    ``ends`` the tokens up to the end of each document.
    """

    def __init__(self, data: bytes):
        magic, self.task, self.before, count, self.nulls, self.tokens, levels = struct.unpack_from(_HEAD, data)
        if magic != _MAGIC:
            raise ValueError("not a token file")
        self.docs = np.frombuffer(data, np.int64, count, _HEAD_BYTES)
        self.ends = np.frombuffer(data, np.int64, count, _HEAD_BYTES + 8 * count)
        self.levels, at = [], _HEAD_BYTES + 16 * count
        for _ in range(levels):
            self.levels.append(_Level(data, at))
            at = self.levels[-1].end

    def at(self, places: np.ndarray) -> np.ndarray:
        """The tokens at any places, in the order asked for."""
        places = np.asarray(places, np.int64)
        out, open_ids = np.zeros(len(places), np.uint32), np.arange(len(places))
        for depth, level in enumerate(self.levels):
            out[open_ids] |= level.chunks[places].astype(np.uint32) << np.uint32(8 * depth)
            goes_on = level.bits[places >> 3] >> (places & 7).astype(np.uint8) & 1 != 0
            places, open_ids = level.rank(places[goes_on]), open_ids[goes_on]
        return out

    def span(self, start: int, stop: int) -> np.ndarray:
        """The tokens from ``start`` up to ``stop``."""
        out, open_ids = np.zeros(stop - start, np.uint32), np.arange(stop - start)
        for depth, level in enumerate(self.levels):
            out[open_ids] |= level.chunks[start:stop].astype(np.uint32) << np.uint32(8 * depth)
            bits = np.unpackbits(level.bits[start >> 3:(stop + 7) >> 3], bitorder="little")
            open_ids = open_ids[bits[start & 7:(start & 7) + stop - start] != 0]
            if not len(open_ids):
                break
            start = int(level.rank(np.array([start]))[0])
            stop = start + len(open_ids)
        return out


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, id_col: str = "doc_id",
                 text_col: str = "text", end: int = 1, file_tokens: int = FILE_TOKENS) -> None:
    """Write the token ids of all documents below ``path``, in ascending order of their ids.

    Each document's ids are followed by ``end``; a null or empty text has only that.
    Ids of documents are whole numbers.  Documents without one come first; documents
    that share an id, repeated rows among them, all stay, side by side.  Other columns are
    not read.  A task sorts and encodes one range of ids and closes a file after about
    ``file_tokens`` tokens, so it holds one file and one document at a time.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = WordEncoder.of(tokenizer_file), TaskContext.get().partitionId()
        closing, before = end.to_bytes(4, "little"), 0
        names, encoded, held = [], [], 0

        def closed() -> pa.RecordBatch:
            ends = np.cumsum([len(e) // 4 for e in encoded], dtype=np.int64)
            levels = packed_levels(np.frombuffer(b"".join(encoded), np.uint32))
            known = np.array([n or 0 for n in names], np.int64)
            head = struct.pack(_HEAD, _MAGIC, task, before, len(names), names.count(None), int(ends[-1]), len(levels))
            return pa.record_batch({"file": pa.array([b"".join([head, known.tobytes(), ends.tobytes(), *levels])],
                                                      pa.binary())})

        for batch in batches:
            for part in slices(batch, "text"):
                for name, text in zip(part.column("doc").to_pylist(), part.column("text")):
                    names.append(name)
                    encoded.append(encoder.encode(text.as_py() or "") + closing)
                    held += len(encoded[-1]) // 4
                    if held >= file_tokens:
                        yield closed()
                        before, names, encoded, held = before + held, [], [], 0
        if names:
            yield closed()

    tie = F.xxhash64("text")
    (docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
     .repartitionByRange("doc", tie).sortWithinPartitions("doc", tie)
     .mapInArrow(run, "file binary").select(F.col("file").cast("string").alias("value"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", 1).text(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of all files below ``path``, written in one go by ``write_tokens``.

    Columns: ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens``
    and ``ids`` (little-endian unsigned 32-bit).  Only the number of tokens that each
    writing task wrote passes through the driver.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 1").select("content")

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [struct.unpack(_HEAD, head.as_py()) for head in batch.column("head")]
            yield pa.record_batch({"task": pa.array([r[1] for r in rows], pa.int64()),
                                   "tokens": pa.array([r[5] for r in rows], pa.int64())})

    written = (files.select(F.substring("content", 1, _HEAD_BYTES).alias("head"))
               .mapInArrow(heads, "task long, tokens long").groupBy("task").agg(F.sum("tokens").alias("tokens"))
               .orderBy("task").toArrow())
    starts = np.zeros(1 + max(written["task"].to_pylist(), default=0), np.int64)
    tokens = written["tokens"].to_numpy()
    starts[written["task"].to_numpy()] = np.cumsum(tokens) - tokens

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                file = TokenFile(content.as_py())
                begin, low = np.concatenate([[0], file.ends]), 0
                while low < len(file.docs):
                    high = max(low + 1, int(np.searchsorted(begin, begin[low] + (1 << 18), "right")) - 1)
                    ids = file.span(int(begin[low]), int(begin[high]))
                    cuts = pa.py_buffer(4 * (begin[low:high + 1] - begin[low]))
                    yield pa.record_batch({
                        "doc_id": pa.array(file.docs[low:high], mask=np.arange(low, high) < file.nulls),
                        "start": starts[file.task] + file.before + begin[low:high],
                        "n_tokens": np.diff(begin[low:high + 1]),
                        "ids": pa.Array.from_buffers(pa.large_binary(), high - low, [None, cuts, pa.py_buffer(ids)])
                        .cast(pa.binary())})
                    low = high

    return files.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


__all__ = ["TokenFile", "packed_levels", "read_tokens", "write_tokens"]
