"""Hard negatives: rows of another label that are nearly as similar to an anchor as its positives.

Rows are dealt out by label and first component, and every part is packed into an
R-tree by sort-tile-recursive cuts.  From the bounding box of a node follow the
least and greatest inner product that an anchor can have with any row below it.
A best-first queue opens the most promising boxes and drops those whose interval
misses the wanted range of scores or stays strictly below the results found so far.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.llm.common import staged
from crewlens.llm.vectors import finite, matrix, whole

#: Rows of a part, which a task holds as a whole; rows of a leaf; children of a node.
PART_ROWS, LEAF, FANOUT = 1 << 17, 256, 8
#: Anchors that walk through a tree together.
BLOCK = 1024

_LOWEST, _HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def tile_order(values: np.ndarray, leaf: int) -> np.ndarray:
    """Order of rows in which runs of ``leaf`` rows lie close together.

    The rows are sorted by one column and cut into slabs, each slab by the next
    column, and so forth, until a slab is one leaf.
    """
    out, open_slabs = [], [(np.arange(len(values)), 0)]
    while open_slabs:
        rows, column = open_slabs.pop()
        leaves = -(-len(rows) // leaf)
        if leaves <= 1 or column == values.shape[1]:
            out.append(rows)
            continue
        rows = rows[np.argsort(values[rows, column], kind="stable")]
        slabs = int(np.ceil(leaves ** (1 / (values.shape[1] - column)) - 1e-9))
        size = -(-leaves // slabs) * leaf
        open_slabs += [(rows[at:at + size], column + 1) for at in range(0, len(rows), size)][::-1]
    return np.concatenate(out) if out else np.zeros(0, np.int64)


class Tree:
    """An R-tree over rows in tile order; ``levels`` go from the root's children to the leaves."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.peak = float(np.abs(vectors.astype(float)).max(initial=0))
        starts = np.arange(0, len(ids), LEAF)
        boxes = [np.minimum.reduceat(vectors, starts), np.maximum.reduceat(vectors, starts),
                 np.minimum.reduceat(labels, starts), np.maximum.reduceat(labels, starts)]
        self.levels = [boxes]
        while len(boxes[0]) > FANOUT:
            starts = np.arange(0, len(boxes[0]), FANOUT)
            boxes = [(np.minimum, np.maximum)[k % 2].reduceat(box, starts) for k, box in enumerate(boxes)]
            self.levels.insert(0, boxes)

    def nearest(self, anchors: np.ndarray, names: np.ndarray, labels: np.ndarray, lows: np.ndarray,
                highs: np.ndarray, same_label: bool, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``count`` rows with the highest scores in every window of every anchor.

        ``lows`` and ``highs`` hold the windows, one row for each anchor.  Rows share the
        anchor's label or have another, and never its id; ties go to the smaller id.
        Returns the window (anchor * windows + place in its row), score and id of each.
        """
        size = self.vectors.shape[1] * self.peak * float(np.abs(anchors.astype(float)).max(initial=0))
        kind = np.float32 if size < 2 ** 24 else np.float64 if size < 2 ** 53 else np.int64  # sums stay exact
        anchors, windows = anchors.astype(kind), lows.shape[1]
        above, below = np.maximum(anchors, 0), np.minimum(anchors, 0)
        floors = lows.copy()  # rises to the last score kept, once a window is full
        keys, scores, ids = (np.zeros(0, np.int64) for _ in range(3))
        queue, pushed = [], 0

        def push(depth: int, first: int, last: int) -> None:
            nonlocal pushed
            low, high, least, most = (box[first:last] for box in self.levels[depth])
            low, high = low.astype(kind).T, high.astype(kind).T
            upper, lower = above @ high + below @ low, above @ low + below @ high
            inside = (least <= labels[:, None]) & (labels[:, None] <= most) if same_label else \
                (least != most) | (least != labels[:, None])
            for k in np.flatnonzero(inside.any(axis=0)):
                pushed += 1
                heapq.heappush(queue, (-float(upper[inside[:, k], k].max()), pushed, depth, first + int(k),
                                       upper[:, k], lower[:, k], inside[:, k]))

        push(0, 0, len(self.levels[0][0]))
        while queue:
            _, _, depth, node, upper, lower, inside = heapq.heappop(queue)
            inside = inside & ((upper[:, None] >= floors) & (lower[:, None] <= highs) & (lows <= highs)).any(axis=1)
            if not inside.any():
                continue
            if depth + 1 < len(self.levels):
                push(depth + 1, node * FANOUT, (node + 1) * FANOUT)
                continue
            here, rows = np.flatnonzero(inside), slice(node * LEAF, (node + 1) * LEAF)
            found = anchors[here] @ self.vectors[rows].astype(kind).T
            fits = ((self.labels[rows] == labels[here, None]) == same_label) & (self.ids[rows] != names[here, None])
            fits &= (found >= floors[here].min(axis=1)[:, None]) & (found <= highs[here].max(axis=1)[:, None])
            row, column = np.nonzero(fits)
            score, row = found[row, column].astype(np.int64), here[row]
            new = [(keys, scores, ids)]
            for k in range(windows):
                held = (score >= floors[row, k]) & (score <= highs[row, k])
                new.append((row[held] * windows + k, score[held], self.ids[rows][column[held]]))
            keys, scores, ids = (np.concatenate(x) for x in zip(*new))
            order = np.lexsort([ids, -scores, keys])
            keys, scores, ids = keys[order], scores[order], ids[order]
            place = np.arange(len(keys)) - np.searchsorted(keys, keys)
            full = keys[place == count - 1]
            floors.ravel()[full] = scores[place == count - 1]
            keys, scores, ids = (x[place < count] for x in (keys, scores, ids))
        return keys, scores, ids


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function: one packed tree for each task."""
    held = [(batch.column("id").to_numpy(), batch.column("label").to_numpy(), _small(matrix(batch.column("x"))))
            for batch in batches if batch.num_rows]
    if not held:
        return
    ids, labels, vectors = (np.concatenate(x) for x in zip(*held))
    spread = np.argsort(-np.ptp(vectors.astype(float), axis=0), kind="stable")
    order = tile_order(np.column_stack([labels, vectors[:, spread]]), LEAF)
    yield pa.record_batch({
        "part": [TaskContext.get().partitionId()], "labels": pa.array([np.unique(labels)], pa.list_(pa.int64())),
        "rows": pa.array([np.stack([ids, labels])[:, order].tobytes()], pa.binary()),
        "vectors": pa.array([vectors[order].tobytes()], pa.binary()), "bits": [vectors.itemsize * 8]})


def _small(values: np.ndarray) -> np.ndarray:
    """Whole numbers in the narrowest type that holds them."""
    return values.astype(np.result_type(np.min_scalar_type(values.min(initial=0)),
                                        np.min_scalar_type(-values.max(initial=0) - 1)))


def _search(same_label: bool, count: int, low: int, high: int):
    """Arrow function: anchors behind each tree, and the best rows of that tree for each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = None
        for batch in batches:
            is_tree = batch.column("rows").is_valid().to_numpy(zero_copy_only=False)
            cuts = [0, *np.flatnonzero(np.diff(is_tree.astype(np.int8)) | is_tree[1:]) + 1, batch.num_rows]
            for start, stop in zip(cuts, cuts[1:]):
                if start == stop:
                    continue
                if is_tree[start]:
                    row = {name: batch.column(name)[start].as_py() for name in ("rows", "vectors", "bits")}
                    ids, labels = np.frombuffer(row["rows"], np.int64).reshape(2, -1)
                    vectors = np.frombuffer(row["vectors"], f"i{row['bits'] // 8}").reshape(len(ids), -1)
                    tree = Tree(ids, labels, vectors)
                    continue
                for at in range(start, stop, BLOCK):
                    yield from answers(tree, batch.slice(at, min(BLOCK, stop - at)))

    def answers(tree: Tree, anchors: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        names, labels = anchors.column("id").to_numpy(), anchors.column("label").to_numpy()
        positives = anchors.column("positives")
        if same_label:
            lows, highs = np.full((len(names), 1), _LOWEST), np.full((len(names), 1), _HIGHEST)
        else:
            counts = np.diff(positives.offsets.to_numpy())
            slot = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            score = positives.flatten().field("score").to_numpy()
            lows = np.ones((len(names), counts.max()), np.int64)
            highs = np.zeros_like(lows)  # a window that no score fits
            at = np.repeat(np.arange(len(names)), counts), slot
            hundreds, rest = np.divmod(score, 100)  # so that no product leaves 64 bits
            lows[at], highs[at] = low * hundreds - (-low * rest // 100), high * hundreds + high * rest // 100
        keys, scores, ids = tree.nearest(matrix(anchors.column("x")), names, labels, lows, highs, same_label, count)
        if len(keys):
            windows, begin = np.unique(keys, return_index=True)
            found = pa.StructArray.from_arrays([pa.array(-scores), pa.array(ids)], ["cost", "id"])
            yield pa.record_batch({
                "anchor": names[windows // lows.shape[1]], "slot": windows % lows.shape[1],
                "found": pa.ListArray.from_arrays(np.append(begin, len(keys)).astype(np.int32), found)})
    return run


def _nearest(trees: DataFrame, anchors: DataFrame, parts: int, same_label: bool, count: int, low: int = 0,
             high: int = 0) -> DataFrame:
    """The best rows over all trees for each anchor and window: anchor, slot and found (cost, id)."""
    layout = "part long, rows binary, vectors binary, bits long, id long, label long, x array<long>, " \
             "positives array<struct<score:long,id:long>>"
    names = [field.split()[0] for field in layout.split(", ")]
    stream = (trees.unionByName(anchors, allowMissingColumns=True).select(*names)
              .repartition(parts, "part").sortWithinPartitions("part", F.col("rows").isNull()))
    best = F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, count)
    return (stream.mapInArrow(_search(same_label, count, low, high),
                              "anchor long, slot long, found array<struct<cost:long,id:long>>")
            .groupBy("anchor", "slot").agg(best.alias("found")))


def mine_hard_negatives(spark: SparkSession, rows: DataFrame, anchors: Column, id_col: str = "vec_id",
                        vector_col: str = "embedding", label_col: str = "label", scale: int = 256,
                        positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """Hard negatives for every row that satisfies ``anchors`` and each of its positives.

    The score of a row is its inner product with the anchor, after components are
    multiplied by ``scale`` and rounded down, and must fit 64 bits.  Positives are
    the ``positives`` other rows of the anchor's label with the highest scores.
    For each, the ``negatives`` best rows of other labels are returned whose score is
    from ``low`` to ``high`` per cent of the positive's.  Ties go to the smaller id.

    Columns: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.  Ids and labels are whole numbers.  Rows
    without id, label or vector, or with null or infinite entries, take no part;
    of rows that share an id, the one with the least label and vector does.
    All vectors must have the same number of components.
    """
    usable = (rows.where(finite(vector_col) & F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
              .select(F.col(id_col).cast("long").alias("id"), F.struct(
                  F.col(label_col).cast("long").alias("label"), whole(vector_col, scale).alias("x"),
                  anchors.alias("is_anchor")).alias("row")))
    usable = staged(spark, usable.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "vectors")
    parts = max(-(-usable.count() // PART_ROWS), spark.sparkContext.defaultParallelism)
    trees = staged(spark, usable.select("id", "label", "x")
                   .repartitionByRange(parts, "label", F.try_element_at("x", F.lit(1)), "id")
                   .mapInArrow(_trees, "part long, labels array<long>, rows binary, vectors binary, bits long"), "trees")
    asked = usable.where("is_anchor").select("id", "label", "x")

    reached = trees.select("part", F.explode("labels").alias("label"))
    unknown = F.lit(None).cast("array<struct<score:long,id:long>>")
    similar = _nearest(trees, asked.join(reached, "label").withColumn("positives", unknown), parts, True, positives)
    scored = F.transform("found", lambda f: F.struct((-f["cost"]).alias("score"), f["id"].alias("id")))
    asked = staged(spark, asked.join(similar.select(F.col("anchor").alias("id"), scored.alias("positives")), "id"), "anchors")

    last = trees.agg(F.max("part")).first()[0] or 0
    every = asked.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last).cast("long"))))
    found = _nearest(trees, every, parts, False, negatives, low, high)
    return (asked.select(F.col("id").alias("anchor"), F.posexplode("positives").alias("slot", "positive"))
            .join(found, ["anchor", "slot"])
            .select("anchor", "positive", F.posexplode("found").alias("place", "negative"))
            .select(F.col("anchor").alias("anchor_id"), F.col("positive.id").alias("positive_id"),
                    (F.col("place") + 1).alias("rank"), F.col("negative.id").alias("negative_id"),
                    F.col("positive.score").alias("positive_score"), (-F.col("negative.cost")).alias("negative_score")))


__all__ = ["Tree", "mine_hard_negatives", "tile_order"]
