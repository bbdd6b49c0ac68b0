"""Find credentials in text: known shapes first, then strings a tokenizer cannot compress.

A byte-pair vocabulary spends one token on several characters of any language
or identifier it has seen, but nearly one per character on random keys.  Long
strings with a low ratio of characters to tokens are therefore reported, unless
they are digests, UUIDs or plain numbers.  A key behind a path or a name is
tested without them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from crewlens.llm.common import slices
from crewlens.llm.vocabulary import rank_encoding

#: Kinds of spans, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")

#: Fewest characters of a string that is tested, and the characters per token below which it counts as random.
LEAST_LENGTH, RANDOM_RATIO = 20, 1.7

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ASSIGN_WORDS = ("passw", "secret", "token", "key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_LONG = re.compile(r"[A-Za-z0-9+/_=-]+")
_UUID = re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
_PART = re.compile(r"[A-Za-z0-9]+|[+/_=-]")
_DIGEST = re.compile(r"[0-9a-f]+|[0-9A-F]+")
#: Hexadecimal lengths of MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512.
DIGEST_LENGTHS = (32, 40, 56, 64, 96, 128)


def is_random(text: str, encode) -> bool:
    """Whether a string of key characters looks random and is no known digest or identifier."""
    if not re.search(r"[A-Za-z]", text) or _UUID.fullmatch(text):
        return False
    if len(text) in DIGEST_LENGTHS and _DIGEST.fullmatch(text):
        return False
    return len(text) < RANDOM_RATIO * len(encode(text))


def random_parts(text: str, encode) -> list[tuple[int, int]]:
    """The whole of ``text`` if it looks random, or else the stretches between separators that do.

    Each part scores by how many tokens it needs beyond those of readable text.
    Neighbouring parts are joined as long as that raises their sum, since keys may
    hold separators themselves.
    """
    if len(text) < LEAST_LENGTH:
        return []
    if is_random(text, encode):
        return [(0, len(text))]
    found: list[tuple[float, float, int, int, int]] = []  # sums before and after, start, end, last one with a lower start
    total = 0.0
    for part in _PART.finditer(text):
        before, total = total, total + RANDOM_RATIO * len(encode(part[0])) - len(part[0])
        if total <= before or not part[0].isalnum():
            continue
        start, last = part.start(), len(found) - 1
        while True:
            while last >= 0 and found[last][0] >= before:
                last = found[last][4]
            if last < 0 or found[last][1] >= total:
                break
            before, _, start, _, below = found[last]
            del found[last:]
            last = below
        found.append((before, total, start, part.end(), last))
    return [(a, b) for _, _, a, b, _ in found if b - a >= LEAST_LENGTH and is_random(text[a:b], encode)]


def find_secrets(text: str, encode) -> list[tuple[int, int, int]]:
    """Spans as (start, kind number, end) in code points, sorted; ``end`` is exclusive."""
    spans = []
    lower = text.lower()
    if any(word in lower for word in _ASSIGN_WORDS):
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if max(map(len, text.split()), default=0) >= LEAST_LENGTH:
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
        spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
        known = sorted([(a, b) for a, _, b in spans] + [m.span() for m in _UUID.finditer(text)], reverse=True)
        done = 0  # end of the known spans passed so far
        for m in _LONG.finditer(text):
            if m.end() - m.start() < LEAST_LENGTH:
                continue
            at = max(m.start(), min(done, m.end()))
            while known and known[-1][0] < m.end():
                a, b = known.pop()
                if a > at:
                    spans += [(at + x, 3, at + y) for x, y in random_parts(text[at:a], encode)]
                done = max(done, b)
                at = max(at, min(b, m.end()))
            spans += [(at + x, 3, at + y) for x, y in random_parts(text[at:m.end()], encode)]
    return sorted(spans)


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join([f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans])


def redacted(text: str, spans: list[tuple[int, int, int]], mask: str) -> str:
    """The text with every span, or run of overlapping spans, replaced by ``mask``."""
    out, at = [], 0
    for start, _, end in spans:
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join([*out, text[at:]])


def scan_secrets(docs: DataFrame, rank_file: str, text_col: str = "text",
                 mask: str | None = None) -> DataFrame:
    """Add the secrets found in each whole text.

    New columns: ``n_assign``, ``n_access``, ``n_hex``, ``n_random`` (spans of each
    kind), ``known_spans`` and ``spans`` (``kind:start:end``, comma-joined; the former
    without random strings).  They replace columns of the same names.  With ``mask``,
    the spans in the text are replaced by it.  A null text has no spans and stays null.
    """
    added = ["n_assign", "n_access", "n_hex", "n_random", "known_spans", "spans"]
    docs = docs.drop(*[c for c in added if c != text_col])
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields]
                       + [f"{c} long" for c in added[:4]] + [f"{c} string" for c in added[4:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = rank_encoding(rank_file).encode_ordinary
        for batch in batches:
            for part in slices(batch, text_col):
                texts = part.column(text_col).to_pylist()
                found = [find_secrets(t, encode) if t else [] for t in texts]
                columns = {n: part.column(n) for n in part.schema.names}
                if mask is not None:
                    columns[text_col] = pa.array([redacted(t, s, mask) if s else t
                                                  for t, s in zip(texts, found)], part.column(text_col).type)
                for kind, name in enumerate(added[:4]):
                    columns[name] = pa.array([sum(k == kind for _, k, _ in s) for s in found], pa.int64())
                columns["known_spans"] = pa.array([_joined([x for x in s if x[1] < 3]) for s in found], pa.string())
                columns["spans"] = pa.array([_joined(s) for s in found], pa.string())
                yield pa.record_batch(columns)

    return docs.mapInArrow(run, schema)


__all__ = ["find_secrets", "is_random", "random_parts", "redacted", "scan_secrets"]
