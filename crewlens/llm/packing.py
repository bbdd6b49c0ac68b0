"""Pack token streams into training windows with next to no padding.

Each document becomes token ids and a closing separator.  Whole windows are cut
off long documents; what remains of every document is shorter than a window and
waits in a pool.  For each window, subset sums over the pool's lengths, held as
the bits of one integer, tell which multiset of lengths comes closest to the
capacity; walking the sums back gives how many of each length to take.  Every
task packs its own rows and needs no exchange: only the few pieces that no
longer fill a window at a task's end are laid end to end and cut.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.llm.common import slices
from crewlens.llm.vocabulary import rank_encoding

#: Pieces waiting in a task before windows are filled.
POOL = 20_000

# Where a blank is certain to start a new token.
_WORD_START = re.compile(r"(?= [!-~]| \w)")
_BEYOND_LATIN = re.compile("[^\x00-\u024f]")
# Ranks are applied by a pattern that gives up on longer runs of white space.
_MOST_BLANKS = 50_000
_LONG_BLANKS = re.compile(rf"(?<!\s)\s{{{_MOST_BLANKS}}}")


def _needs_file(text: str) -> bool:
    """Whether a text has to be encoded by the vocabulary file itself."""
    return bool(_BEYOND_LATIN.search(text) or len(text) >= _MOST_BLANKS and _LONG_BLANKS.search(text))


class TextEncoder:
    """Token ids of texts, as little-endian unsigned 32-bit bytes.

    Text of Latin letters, digits and signs goes through the same vocabulary as
    ranks (``.tiktoken`` beside the ``.json`` file, where there is one), which
    gives the same ids several times faster.  Byte-level vocabularies never merge
    across a blank that precedes a visible character, so other text is cut there
    and only the words with other characters, or with very long runs of white
    space behind them, take the slow way.
    """

    _loaded: dict[str, "TextEncoder"] = {}

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        ranks = path.removesuffix(".json") + ".tiktoken"
        self.plain = rank_encoding(ranks).encode_ordinary if os.path.exists(ranks) else self._any

    @classmethod
    def of(cls, path: str) -> "TextEncoder":
        """The encoder of this process for a vocabulary file."""
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def _any(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, text: str) -> bytes:
        if not _needs_file(text):
            return array("I", self.plain(text)).tobytes()
        ids = array("I")
        for other, words in groupby(_WORD_START.split(text), _needs_file):
            ids.extend((self._any if other else self.plain)("".join(words)))
        return ids.tobytes()


def closest_fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The multiset of available lengths whose sum is closest to, and at most, ``capacity``.

    The longest length that fits is always part of it, so long pieces are not
    left for last.  ``counts`` gives how many pieces of each length there are.
    """
    lengths = sorted((n for n, c in counts.items() if c and n <= capacity), reverse=True)
    if not lengths:
        return {}
    free = capacity - lengths[0]
    taken = {lengths[0]: 1}
    within, sums, steps = (1 << free + 1) - 1, 1, []
    for length in lengths:
        for _ in range(min(counts[length] - (length == lengths[0]), free // length)):
            more = sums | sums << length & within
            if more == sums:
                break
            steps.append((length, sums))
            sums = more
        if sums >> free:
            break
    at = sums.bit_length() - 1
    for length, before in reversed(steps):
        if not before >> at & 1:
            taken[length] = taken.get(length, 0) + 1
            at -= length
    return taken


class _Packer:
    """Fills windows from one task's pieces: (doc id, start, ids, tokens in the document)."""

    def __init__(self, window: int, first_sequence: int):
        self.window, self.sequence = window, first_sequence
        self.pool: dict[int, list] = {}
        self.waiting = 0
        self.rows: list[tuple] = []

    def _emit(self, pieces: list) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            self.rows.append((doc, start, len(ids) // 4, total, ids, self.sequence, offset))
            offset += len(ids) // 4
        self.sequence += 1

    def add(self, doc, ids: bytes) -> None:
        total, step = len(ids) // 4, self.window * 4
        cut = len(ids) - len(ids) % step
        for at in range(0, cut, step):
            self._emit([(doc, at // 4, ids[at:at + step], total)])
        if cut < len(ids):
            self.pool.setdefault((len(ids) - cut) // 4, []).append((doc, cut // 4, ids[cut:], total))
            self.waiting += 1

    def fill(self) -> None:
        """Emit full windows; lengths that no longer complete one stay in the pool."""
        counts = {n: len(p) for n, p in self.pool.items()}
        while counts:
            taken = closest_fill(counts, self.window)
            if sum(n * c for n, c in taken.items()) < self.window:
                counts.pop(max(counts))  # the longest length has no exact partner left
                continue
            for _ in range(min(counts[n] // c for n, c in taken.items())):
                self._emit([self.pool[n].pop() for n, c in taken.items() for _ in range(c)])
            counts.update((n, len(self.pool[n])) for n in taken)
            counts = {n: c for n, c in counts.items() if c}
        self.pool = {n: p for n, p in self.pool.items() if p}
        self.waiting = sum(map(len, self.pool.values()))

    def finish(self) -> None:
        """Lay the rest end to end, cut it into windows, and the tail into powers of two."""
        self.fill()
        rest = [p for n in sorted(self.pool, reverse=True) for p in self.pool[n]]
        left = sum(len(p[2]) // 4 for p in rest)
        room, pieces = 0, []
        for doc, start, ids, total in rest:
            while ids:
                if not room:
                    room = min(self.window, 1 << left.bit_length() - 1)
                part = ids[:room * 4]
                pieces.append((doc, start, part, total))
                size = len(part) // 4
                room, left, start, ids = room - size, left - size, start + size, ids[size * 4:]
                if not room:
                    self._emit(pieces)
                    pieces = []
        self.pool, self.waiting = {}, 0


def pack_sequences(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
                   text_col: str = "text", window: int = 1024, separator: int = 0) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens.

    Returns one row per piece: the document's id, ``start`` (tokens of the
    document before the piece), ``length``, ``doc_tokens`` (with the separator),
    ``ids`` (little-endian unsigned 32-bit), ``sequence_id`` and ``offset`` (the
    piece's place in its sequence).  All sequences are full but for a few per
    task whose lengths are powers of two, so none needs padding.  A null or empty text is
    its separator alone; repeated rows and null ids are packed like any others.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder.of(tokenizer_file)
        packer = _Packer(window, TaskContext.get().partitionId() << 36)
        end = separator.to_bytes(4, "little")

        def flush(doc_type: pa.DataType) -> pa.RecordBatch:
            columns = list(zip(*packer.rows))
            packer.rows = []
            kinds = [doc_type, pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)], names=[
                "doc", "start", "length", "doc_tokens", "ids", "sequence_id", "offset"])

        doc_type = None
        for batch in batches:
            doc_type = batch.column("doc").type
            for part in slices(batch, "text"):
                for doc, text in zip(part.column("doc").to_pylist(), part.column("text").to_pylist()):
                    packer.add(doc, encoder.encode(text or "") + end)
                if packer.waiting > POOL:
                    packer.fill()
                if packer.rows:
                    yield flush(doc_type)
        packer.finish()
        if packer.rows:
            yield flush(doc_type)

    return (docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"doc {kind}, start long, length long, doc_tokens long, ids binary, "
                             "sequence_id long, offset long")
            .withColumnRenamed("doc", id_col))


__all__ = ["TextEncoder", "closest_fill", "pack_sequences"]
