"""Write web pages as WARC archives and read archives back.

Every record is a gzip member of its own.  A reader cannot know from a few bytes
whether a member begins there or whether a payload merely holds the same bytes,
so every candidate is noted together with the offset at which its successor
would begin.  Pointer jumping from the start of each file then keeps exactly the
records on the chain.  Pages with equal payloads are stored once; the others
become revisit records.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Compressed bytes of an archive file; one task reads a file as a whole.
ARCHIVE_BYTES = 8 << 20
#: Payloads shorter than this are always stored, as a revisit record would save nothing.
LEAST_REVISIT = 1000

_STEP = 1 << 13
_MEMBER = b"\x1f\x8b\x08"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(page, uri: str | None, refers_to, payload: bytes, digest: str, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if refers_to is not None else payload)
    fields = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
              f"WARC-Record-ID: <urn:page:{'' if page is None else page}>", f"WARC-Date: {date}",
              f"WARC-Target-URI: {' '.join((uri or '').split())}",
              f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
              "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        fields += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join([*fields, "", ""]).encode() + block + b"\r\n\r\n"


def write_warc(pages: DataFrame, path: str, date: str, id_col: str = "page_id", uri_col: str = "url",
               html_col: str = "html") -> None:
    """Write one record per page below ``path``; a null page has an empty payload.

    Of pages with equal payloads of at least 1000 bytes, the one with the largest
    id is stored as a response (rows that repeat that id too) and the others
    refer to it.  Files hold one archive each, ended by a zero byte, which gzip
    readers skip as padding.
    """
    pages = pages.select(F.col(id_col).alias("id"), F.col(uri_col).alias("uri"),
                         F.coalesce(html_col, F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    large = pages.where(F.length("payload") >= LEAST_REVISIT).select("id", "digest")
    stored = large.groupBy("digest").agg(F.max("id").alias("refers_to"), F.min("id").alias("least")).where(
        "least < refers_to").drop("least")
    revisits = (large.join(stored, "digest").where("id < refers_to").distinct())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, size = [], 0
        for batch in batches:
            for row in zip(*[batch.column(n) for n in ("id", "uri", "refers_to", "payload", "digest")]):
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                members += [packer.compress(_record(*[v.as_py() for v in row], date)), packer.flush()]
                size += len(members[-1]) + len(members[-2])
                if size >= ARCHIVE_BYTES:
                    yield pa.record_batch({"archive": pa.array([b"".join(members)], pa.binary())})
                    members, size = [], 0
        if members:
            yield pa.record_batch({"archive": pa.array([b"".join(members)], pa.binary())})

    (pages.join(revisits, ["id", "digest"], "left").mapInArrow(run, "archive binary")
     .select(F.col("archive").cast("string").alias("value"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", 1).text(path))


def _unpacked(archive: bytes, at: int) -> tuple[int, bytes] | None:
    """End and content of the gzip member at ``at``, if it is one and its content begins like a record."""
    unpacker, content, end = zlib.decompressobj(31), [], at
    try:
        while not unpacker.eof and end < len(archive):  # in steps: what is left over gets copied
            content.append(unpacker.decompress(archive[end:end + _STEP]))
            end = min(end + _STEP, len(archive))
            if not content[0].startswith(b"WARC/"[:len(content[0])]):
                return None
    except zlib.error:
        return None
    found = b"".join(content)
    return (end - len(unpacker.unused_data), found) if unpacker.eof and found.startswith(b"WARC/") else None


def candidates(archive: bytes) -> Iterator[tuple[int, int]]:
    """Places where a record seems to begin, each with the offset of its successor."""
    at = archive.find(_MEMBER)
    while at >= 0:
        if found := _unpacked(archive, at):
            yield at, found[0]
        at = archive.find(_MEMBER, at + 1)


def on_chain(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Which candidates are reached from offset 0 by going from successor to successor."""
    order = np.argsort(offsets)
    place = np.searchsorted(offsets[order], successors)
    end = len(offsets)
    known = np.append(offsets[order], -1)
    jump = np.append(np.where(known[place] == successors, place, end)[order], end)
    reached = np.zeros(end + 1, bool)
    if end and offsets[order[0]] == 0:
        reached[0] = True
    for _ in range(end.bit_length() + 1):  # each round doubles the length of the jumps
        reached[jump[reached]] = True
        jump = jump[jump]
    out = np.zeros(end, bool)
    out[order] = reached[:end]
    return out


def _header(lines: bytes) -> dict[str, str]:
    pairs = [line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:]]
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _number(text: str | None) -> int | None:
    return int(text) if text and text.isdecimal() else None


def _digest(label: str) -> str | None:
    """Hexadecimal form of a labelled base32 digest."""
    try:
        return base64.b32decode(label.partition(":")[2]).hex() or None
    except ValueError:
        return None


def _parsed(content: bytes) -> tuple:
    """Type, page, uri, referred page, payload length, payload digest in hex, payload."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = _header(head)
    payload, http = rest[:_number(fields.get("content-length"))], b""
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
    if fields.get("warc-type") == "revisit":
        digest, length = _digest(fields.get("warc-payload-digest", "")), _number(_header(http).get("content-length"))
    else:
        digest, length = hashlib.sha1(payload).hexdigest(), len(payload)
    page, other = [fields.get(n, "").removeprefix("<urn:page:").removesuffix(">") or None
                   for n in ("warc-record-id", "warc-refers-to")]
    return fields.get("warc-type"), page, fields.get("warc-target-uri"), other, length, digest, payload


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all archives below ``path``.

    Columns: ``file``, ``offset``, ``record_type``, ``page``, ``uri``, ``refers_to``,
    ``payload_bytes``, ``payload_digest`` (hexadecimal SHA-1) and ``payload``
    (empty for revisits, whose length and digest are those of the full payload).
    Fields that a record lacks are null.  A task holds one archive as a whole, which
    must be smaller than 2 GB, and unpacks the records on its chain one at a time.
    """
    names = ["record_type", "page", "uri", "refers_to", "payload_bytes", "payload_digest", "payload"]
    kinds = [pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content")):
                archive = content.as_py()
                links = np.array(list(candidates(archive)), np.int64).reshape(-1, 2)
                offsets = links[on_chain(links[:, 0], links[:, 1]), 0].tolist()
                rows, size = [], 0
                for k, at in enumerate(offsets, 1):
                    rows.append((name.as_py(), at, *_parsed(_unpacked(archive, at)[1])))
                    size += len(rows[-1][-1])
                    if size >= ARCHIVE_BYTES or k == len(offsets):
                        yield pa.record_batch([pa.array(c, t) for c, t in zip(
                            zip(*rows), [pa.string(), pa.int64(), *kinds])], names=["file", "offset", *names])
                        rows, size = [], 0

    return (spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(
        run, "file string, offset long, record_type string, page string, uri string, refers_to string, "
             "payload_bytes long, payload_digest string, payload binary"))


__all__ = ["candidates", "on_chain", "read_warc", "write_warc"]
