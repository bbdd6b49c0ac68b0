"""Connected components of a bipartite entity-attribute graph, by label propagation.

Entities (e.g. users) linked through shared attributes (e.g. IP addresses) get
the smallest entity id of their component.  Each round is two grouped minimum
aggregates and joins plus one pointer-jumping join; labels are written to the
shared checkpoint folder after every round, so lineage stays short and a lost
executor recomputes one round.
Only a changed-label count returns to the driver per round.  An attribute that very many
entities share is cut into parts, so no task has to send its label to all of them.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.session import new_work_dir


#: Entities of an attribute that are labelled in one go.
PART = 1000


def _parted_edges(spark: SparkSession, edges: DataFrame, work: str) -> DataFrame:
    """Store the edges with the number of parts of their attribute, and the part they are in."""
    edges.write.parquet(f"{work}/pairs")
    pairs = spark.read.parquet(f"{work}/pairs")
    # Few attributes are that large, so Spark can see that they fit a broadcast; else it splits the skewed join.
    (pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / PART).cast("int").alias("parts")).where("parts > 1")
     .write.parquet(f"{work}/large"))
    parts = F.coalesce("parts", F.lit(1))
    (pairs.join(spark.read.parquet(f"{work}/large"), "a", "left")
     .select("e", "a", parts.alias("parts"), F.pmod(F.xxhash64("e"), parts).cast("int").alias("part"))
     .write.parquet(f"{work}/edges"))
    return spark.read.parquet(f"{work}/edges")


def connected_components(spark: SparkSession, memberships: DataFrame, entity: str,
                         attribute: str) -> DataFrame:
    """Component of every entity in ``memberships`` (entity, attribute) pairs.

    Returns ``(entity, component_id)`` where ``component_id`` is the smallest
    entity id reachable through shared attributes.  Labels only ever fall, so the
    rounds end by themselves.
    """
    edges = memberships.select(F.col(entity).alias("e"), F.col(attribute).alias("a")).distinct()
    work = new_work_dir(spark, "components")
    edges = _parted_edges(spark, edges, work)
    labels = edges.select("e").distinct().withColumn("label", F.col("e"))
    for rnd in count():
        attr_min = (edges.join(labels, on="e").groupBy("a", "parts").agg(F.min("label").alias("al"))
                    .select("a", "al", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")))
        proposed = edges.join(attr_min, on=["a", "part"]).groupBy("e").agg(F.min("al").alias("pl"))
        hop = (labels.join(proposed, on="e", how="left")
               .select("e", F.col("label").alias("old"),
                       F.least(F.col("label"), F.coalesce(F.col("pl"), F.col("label")))
                       .alias("label")))
        # Pointer jumping: adopt the stored label of one's new label, which
        # shortens the remaining paths each round instead of advancing one hop.
        jump = labels.select(F.col("e").alias("label"), F.col("label").alias("jl"))
        nxt = (hop.join(jump, on="label", how="left")
               .select("e", F.least(F.col("label"), F.coalesce(F.col("jl"), F.col("label")))
                       .alias("label"), "old")
               .withColumn("moved", F.col("label") < F.col("old")).drop("old"))
        path = f"{work}/labels_{rnd:03d}"
        nxt.write.parquet(path)
        stored = spark.read.parquet(path)
        changed = stored.where(F.col("moved")).count()
        labels = stored.select("e", "label")
        if changed == 0:
            return labels.select(F.col("e").alias(entity), F.col("label").alias("component_id"))
