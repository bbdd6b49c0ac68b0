"""Divide documents into shards of equal bytes, each a box in the space of their metadata.

A k-d tree is grown from the top: every node is cut along its widest metadata
dimension at the point that parts its bytes in proportion to the shards on either
side.  The cuts of all nodes of a level are found together from histograms, so
only bin totals reach the driver, and the finished tree is one expression that
each task evaluates for its own rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crewlens.llm.common import staged, text_key

#: Bins per node and pass, and the share of a shard's bytes within which a cut is exact enough.
BINS, EXACT = 1024, 0.0005
#: Bits of a key: the dimension's value, then the text's hash, then the row's.
_VALUE, _TIE = 16, 20


@dataclass
class Node:
    """A box of the tree: shards ``first`` to ``first + shards - 1``, cut at ``cut`` of ``dimension``."""

    first: int
    shards: int
    dimension: str = ""
    cut: int = 0
    low: "Node | None" = None
    high: "Node | None" = None

    def leaves(self) -> list["Node"]:
        return [self] if self.low is None else [*self.low.leaves(), *self.high.leaves()]

    def expression(self) -> Column:
        """First shard of the leaf that a row falls into."""
        if self.low is None:
            return F.lit(self.first)
        return F.when(F.col(self.dimension) < self.cut, self.low.expression()).otherwise(self.high.expression())


def _key(value: Column, text: str, row: str) -> Column:
    """Sortable 56-bit key: rows that share a value stay apart, equal texts side by side."""
    return (F.shiftleft(value.cast("long"), 2 * _TIE)
            + F.shiftleft(F.pmod(F.coalesce(text_key(text), F.lit(0)), F.lit(1 << _TIE)), _TIE)
            + F.pmod(F.xxhash64(row), F.lit(1 << _TIE)))


def _grow(rows: DataFrame, root: Node, dimensions: list[str], tolerance: float) -> None:
    """Cut all leaves that still stand for several shards; one level per round."""
    while nodes := {n.first: n for n in root.leaves() if n.shards > 1}:
        here = rows.withColumn("node", root.expression()).where(F.col("node").isin(list(nodes)))
        spread = here.groupBy("node").agg(F.sum("size").alias("size"), *[
            f(d).alias(f"{f.__name__}_{d}") for d in dimensions for f in (F.min, F.max)]).collect()
        open_cuts, axis = {}, {}
        for row in spread:
            node = nodes.pop(row["node"])
            axis[node.first] = max(dimensions, key=lambda d: row[f"max_{d}"] - row[f"min_{d}"])
            low, high = row[f"min_{axis[node.first]}"], row[f"max_{axis[node.first]}"] + 1
            # Node, range that holds the cut, bytes wanted below the cut.
            open_cuts[node.first] = [node, low, high, row["size"] * (node.shards // 2) / node.shards]
        for node in nodes.values():  # no rows: any cut will do
            open_cuts[node.first] = [node, 0, 1, 0.0]
            axis[node.first] = dimensions[0]
        done = {k: c for k, c in open_cuts.items() if c[3] == 0}
        open_cuts = {k: c for k, c in open_cuts.items() if k not in done}
        while open_cuts:
            bins = F.lit(None).cast("long")
            for first, (_, low, high, _) in open_cuts.items():
                width = -(-(high - low) // BINS)
                key = F.col(axis[first])
                bins = F.when((F.col("node") == first) & key.between(low, high - 1),
                              F.floor((key - low) / F.lit(width)).cast("long")).otherwise(bins)
            found: dict[int, list] = {first: [] for first in open_cuts}
            for row in (here.withColumn("bin", bins).where("bin is not null")
                        .groupBy("node", "bin").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()):
                found[row["node"]].append((row["bin"], row["size"], row["n"]))
            for first, cut in list(open_cuts.items()):
                _, low, high, wanted = cut
                width = -(-(high - low) // BINS)
                for place, size, count in sorted(found[first]):
                    if size >= wanted:
                        break
                    wanted -= size
                begin = low + place * width
                if width == 1 or count == 1 or size <= tolerance:
                    near = begin if wanted < size / 2 else begin + width
                    done[first] = [cut[0], near, near, 0]
                    del open_cuts[first]
                else:
                    open_cuts[first] = [cut[0], begin, begin + width, wanted]
        for first, (node, cut, _, _) in done.items():
            node.dimension, node.cut = axis[first], cut
            half = node.shards // 2
            node.low, node.high = Node(first, half), Node(first + half, node.shards - half)


def shard_documents(spark: SparkSession, docs: DataFrame, shards: int, text_col: str = "text",
                    categories: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` to every row; shards hold nearly equal bytes.

    ``size`` is the text's UTF-8 bytes plus 16 (a null text has none), ``slot``
    counts the rows of a shard without gaps from 0.  Dimensions are the size and
    the given categories, laid out by hash; null is a category.  Equal texts lie
    side by side, so at most a few cuts part them.  Columns named like the added
    ones are replaced.
    """
    docs = docs.drop("size", "shard", "slot")
    marked = (docs.withColumn("size", F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 16)
              .withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id()))
    top = (1 << _VALUE) - 1
    values = {"_size": F.least(F.floor(F.log2("size") * (top / 32)), F.lit(top))}
    values |= {f"_{c}": F.pmod(F.xxhash64(F.coalesce(F.col(c).cast("string"), F.lit("\0"))), F.lit(top + 1))
               for c in categories}
    rows = staged(spark, marked.withColumns({n: _key(v, text_col, "_row") for n, v in values.items()}), "boxes")
    total = rows.agg(F.sum("size")).first()[0] or 0
    tree = Node(0, shards)
    _grow(rows.select("size", *values), tree, list(values), EXACT * total / shards)

    rows = rows.withColumn("shard", tree.expression()).drop(*values)
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("n"))
               .select("shard", "_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before")))
    place = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("_row"))
    return (rows.join(offsets, ["shard", "_part"])
            .withColumn("slot", F.col("_before") + place - 1)
            .select(*docs.columns, "size", F.col("shard").cast("int").alias("shard"), "slot"))


__all__ = ["Node", "shard_documents"]
