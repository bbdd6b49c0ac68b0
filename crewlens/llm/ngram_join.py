"""Find documents that share most of their word n-grams.

Documents are linked when the Jaccard similarity of their sets of five-word
runs reaches a threshold.  Copies of a text count once until the very end.
MinHash bands propose candidates; inside each band bucket the MinHash values are
compared a few at a time, and a pair is dropped as soon as the posterior
probability that it reaches the threshold falls below a tolerance.  The pairs
left tie documents into families.  Inside every family the pairs are pruned in the same
way, those that share no bucket included, and the real n-gram sets decide on the pairs left.
Buckets and families of any size are cut into blocks of bounded size,
and only counts and one link per document leave a block, never its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crewlens.llm.common import (block_pairs, complete_groups, local_roots, mixed, shingles_of,
                                 slices, staged, text_key, words_of)
from crewlens.operators.graph import connected_components

#: MinHash values per document, and how many make up one band.
HASHES, BAND = 80, 4
#: MinHash values compared before each look at the posterior.
STEP = 16
#: Members of a bucket or family that are compared in one go.
BLOCK = 512
#: N-grams looked up in one go.
LOOKUPS = 1 << 22


def least_matches(threshold: float, tolerance: float, step: int = STEP,
                  hashes: int = HASHES) -> list[int]:
    """Matches needed after 1, 2, ... steps for a pair to stay a candidate.

    With a uniform prior, the similarity after ``m`` matches in ``n`` values is
    Beta(m + 1, n - m + 1) distributed; a pair stays while the probability that
    it is at least ``threshold`` is no less than ``tolerance``.
    """
    needed = []
    for n in range(step, hashes + 1, step):
        tail = 0.0
        for m in range(n + 1):  # P(Beta(m+1, n-m+1) >= t) = P(Binomial(n+1, t) <= m)
            tail += math.comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
            if tail >= tolerance:
                break
        needed.append(m)
    return needed


def signatures(text: str, size: int):
    """Arrow function: MinHash bytes and band hashes of each text; none without words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = mixed(np.arange(1, 2 * HASHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        seeds = seeds.astype(np.uint32) | np.uint32(1)
        for batch in batches:
            for part in slices(batch, text):
                grams, rows, _ = shingles_of(words_of(part.column(text)), size)
                values = (grams >> np.uint64(32)).astype(np.uint32) ^ grams.astype(np.uint32)
                found, begin = np.unique(rows, return_index=True)
                low = np.empty((HASHES, len(found)), np.uint32)
                for k in range(HASHES if len(found) else 0):
                    x = (values ^ seeds[k]) * seeds[HASHES + k]
                    x ^= x >> np.uint32(15)
                    x *= np.uint32(0x2C1B3C6D)
                    low[k] = np.minimum.reduceat(x, begin)
                bands = np.zeros((HASHES // BAND, len(found)), np.uint64)
                for k in range(HASHES):
                    bands[k // BAND] = mixed(bands[k // BAND] + low[k] + np.uint64(k + 1))
                signature = np.ascontiguousarray((low >> np.uint32(16)).astype(np.uint8).T)
                at = np.full(part.num_rows, -1)
                at[found] = np.arange(len(found))
                place = pa.array(at, mask=at < 0)
                yield pa.record_batch({
                    **{n: part.column(n) for n in part.schema.names if n != text},
                    "signature": pa.FixedSizeBinaryArray.from_buffers(
                        pa.binary(HASHES), len(found),
                        [None, pa.py_buffer(signature)]).cast(pa.binary()).take(place),
                    "bands": pa.FixedSizeListArray.from_arrays(
                        pa.array(np.ascontiguousarray(bands.T).view(np.int64).ravel()),
                        HASHES // BAND).cast(pa.list_(pa.int64())).take(place)})
    return run


def survivors(signature: np.ndarray, left: np.ndarray, right: np.ndarray,
              needed: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of rows that stay candidates while their MinHash values are compared step by step."""
    matches = np.zeros(len(left), np.int64)
    for k, least in enumerate(needed):
        at = slice(k * STEP, (k + 1) * STEP)
        matches += (signature[left, at] == signature[right, at]).sum(axis=1)
        keep = matches >= least
        left, right, matches = left[keep], right[keep], matches[keep]
    return left, right


def _signature_rows(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), HASHES)


def _bucket_stars(needed: list[int]):
    """Arrow function: within each bucket block, tie each node to the least one it may resemble."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in complete_groups(batches, ["bucket", "low", "high"]):
            table = table.combine_chunks()
            node = table["node"].to_numpy()
            signature = _signature_rows(table["signature"])
            bucket, part = table["bucket"].to_numpy(), table["part"].to_numpy()
            low, high = table["low"].to_numpy(), table["high"].to_numpy()
            new = np.ones(len(node), bool)
            new[1:] = (bucket[1:] != bucket[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])
            group = np.cumsum(new)
            begin = np.flatnonzero(new)
            left_all, right_all = [], []
            row = np.arange(len(node))
            for apart in range(1, int(np.diff([*begin, len(node)]).max())):
                row = row[row < len(node) - apart]
                row = row[group[row] == group[row + apart]]
                left, right = row, row + apart
                # Two different parts: pairs within a part belong to that part's own block.
                keep = (low[left] == high[left]) | (part[left] != part[right])
                left, right = survivors(signature, left[keep], right[keep], needed)
                left_all.append(left)
                right_all.append(right)
            if not left_all:
                continue
            root = local_roots(len(node), np.concatenate(left_all), np.concatenate(right_all))
            linked = np.isin(root, root[root != np.arange(len(node))])
            star = np.unique(np.stack([node[linked], node[root[linked]]], axis=1), axis=0)
            yield pa.record_batch({"node": star[:, 0], "star": star[:, 1]})
    return run


def _gram_sets(text: str, size: int):
    """Arrow function: the sorted set of n-gram hashes of each text, as bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                grams, rows, _ = shingles_of(words_of(part.column(text)), size)
                cuts = np.searchsorted(rows, np.arange(part.num_rows + 1))
                sets = [np.unique(grams[a:b]).tobytes() for a, b in zip(cuts, cuts[1:])]
                yield pa.record_batch({**{n: part.column(n) for n in part.schema.names if n != text},
                                       "grams": pa.array(sets, pa.binary())})
    return run


def common_counts(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of the given pairs of arrays without repeats; ``left`` is sorted."""
    place = np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int32)
    size = np.array([len(x) for x in sets])
    first = np.cumsum(size) - size
    held = np.zeros(len(place), bool)
    counts = np.zeros(len(left), np.int64)
    for pairs in np.split(np.arange(len(left)), np.flatnonzero(np.diff(left)) + 1) if len(left) else ():
        own = place[first[left[pairs[0]]]:][:size[left[pairs[0]]]]
        held[own] = True
        full = np.flatnonzero(np.diff(np.cumsum(size[right[pairs]]) // LOOKUPS)) + 1
        for some in np.split(pairs, full):
            lengths = size[right[some]]
            begin = np.cumsum(lengths) - lengths
            at = np.arange(lengths.sum()) + np.repeat(first[right[some]] - begin, lengths)
            counts[some] = np.add.reduceat(held[place[at]], begin, dtype=np.int64)
        held[own] = False
    return counts


def _verified(threshold: float, needed: list[int]):
    """Arrow function: exact links within each family block, as counts and one root per node.

    Only pairs whose MinHash values leave them a chance are compared by their n-grams.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in complete_groups(batches, ["family", "low", "high"]):
            table = table.combine_chunks()
            keys = np.stack([table[k].to_numpy() for k in ("family", "low", "high")], axis=1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
            out = []
            for a, b in zip(cuts, cuts[1:]):
                block = table.slice(a, b - a)
                node, at = np.unique(block["node"].to_numpy(), return_index=True)
                sets = [np.frombuffer(block["grams"][int(i)].as_py(), np.uint64) for i in at]
                copies, part = block["copies"].to_numpy()[at], block["part"].to_numpy()[at]
                left, right = np.triu_indices(len(node), 1)
                if keys[a, 1] != keys[a, 2]:
                    left, right = (x[part[left] != part[right]] for x in (left, right))
                left, right = survivors(_signature_rows(block["signature"])[at], left, right, needed)
                size = np.array([len(s) for s in sets])
                common = common_counts(sets, left, right)
                linked = common >= threshold * (size[left] + size[right] - common) - 1e-9
                left, right = left[linked], right[linked]
                links = (np.bincount(left, copies[right], len(node)) + np.bincount(right, copies[left], len(node)))
                root = local_roots(len(node), left, right)
                out.append((node, node[root], links))
            node, root, count = (np.concatenate(x) for x in zip(*out))
            yield pa.record_batch({"node": node, "root": root, "links": count.astype(np.int64)})
    return run


def ngram_jaccard_join(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text", words: int = 5, threshold: float = 0.8,
                       tolerance: float = 1e-5) -> DataFrame:
    """Link documents whose sets of ``words``-word runs have Jaccard similarity >= ``threshold``.

    Returns one row per input row: the id, ``text_key`` (shared by equal texts),
    ``class_id`` (least id among all documents tied to it by links) and
    ``n_links`` (other documents it is linked to, copies of its own text included).
    Words are divided by ASCII white space; a text of fewer words has one run
    made of all of them.  A null text or one without words has no links and is its own class.
    Repeated rows count as copies; a null id never names a class unless all ids in it are null.
    """
    needed = least_matches(threshold, tolerance)
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"),
                       text_key(text_col).alias("node"))
    rows = staged(spark, rows.mapInArrow(
        signatures("text", words),
        f"doc {rows.schema['doc'].dataType.simpleString()}, node long, signature binary, bands array<long>"),
        "signatures")
    nodes = staged(spark, rows.where("signature is not null").groupBy("node").agg(
        F.min("doc").alias("doc"), F.count(F.lit(1)).alias("copies"),
        F.first("signature").alias("signature"), F.first("bands").alias("bands")), "texts")

    shared = (nodes.select("node", F.explode("bands").alias("bucket"))
              .withColumn("members", F.count(F.lit(1)).over(Window.partitionBy("bucket")))
              .where("members > 1"))
    stars = (block_pairs(shared.join(nodes.select("node", "signature"), "node"),
                         "bucket", "node", "members", BLOCK)
             .repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
             .select("bucket", "low", "high", "part", "node", "signature")
             .mapInArrow(_bucket_stars(needed), "node long, star long"))
    families = connected_components(spark, stars, "node", "star")
    families = (families.withColumnRenamed("component_id", "family")
                .withColumn("members", F.count(F.lit(1)).over(Window.partitionBy("family")))
                .join(nodes.select("node", "doc", "copies", "signature"), "node"))

    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"),
                        text_key(text_col).alias("key"))
    families = families.withColumnRenamed("doc", "first_doc")
    sets = (texts.join(families, (F.col("key") == F.col("node")) & F.col("doc").eqNullSafe(F.col("first_doc")))
            .select("text", "node", "family", "members", "copies", "signature")
            .mapInArrow(_gram_sets("text", words),
                        "node long, family long, members long, copies long, signature binary, grams binary"))
    links = staged(spark, block_pairs(sets, "family", "node", "members", BLOCK)
                   .repartition("family", "low", "high").sortWithinPartitions("family", "low", "high")
                   .select("family", "low", "high", "part", "node", "copies", "signature", "grams")
                   .mapInArrow(_verified(threshold, needed), "node long, root long, links long"), "links")

    classes = connected_components(spark, links.select("node", "root"), "node", "root")
    linked = (links.groupBy("node").agg(F.sum("links").alias("links")).join(classes, "node")
              .join(nodes.select("node", "doc"), "node"))
    least = linked.groupBy("component_id").agg(F.min("doc").alias("class"))
    linked = linked.join(least, "component_id").select("node", "links", "class")
    known = (nodes.select("node", "doc", "copies").join(linked, "node", "left")
             .select("node", F.coalesce("class", "doc").alias("class"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    return (rows.select("doc", "node").join(known, "node", "left")
            .select(F.col("doc").alias(id_col), F.col("node").alias("text_key"),
                    F.coalesce("class", "doc").alias("class_id"),
                    F.coalesce("links", F.lit(0)).alias("n_links")))


__all__ = ["common_counts", "least_matches", "ngram_jaccard_join", "signatures", "survivors"]
