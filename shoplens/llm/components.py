"""Connected components of a graph given by its links, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 8


def _with_least(links: DataFrame) -> DataFrame:
    """Links (node, other) with ``least``, the smallest of the node and its others.

    A node may hold a large share of the links, so the minimum is summed up before
    the exchange and given back to several parts of each node's links.
    """
    least = (links.groupBy("node").agg(F.min("other").alias("least"))
             .select("node", F.least("node", "least").alias("least"),
                     F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    salted = links.withColumn("salt", F.pmod(F.xxhash64("other"), F.lit(SALTS)).cast("int"))
    return salted.join(least, ["node", "salt"]).drop("salt")


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked node can reach.

    ``links`` holds two bigint columns, in any order and with repeats; loops are
    ignored. Returns ``node`` and ``component``; an unlinked node has no row. Each
    round hangs larger neighbours on the smallest one, then smaller neighbours
    too, and ends as stars. Rounds grow with the logarithm of the longest path.
    Each round's links are checkpointed, so lineage stays short.
    """
    a, b = links.columns
    edges = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
             .distinct().checkpoint())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other")),
                        F.sum(F.col("other").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select("node", F.col("other").alias("component"))
        state = now
        both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = (_with_least(both).where("other > node")
                 .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        small = _with_least(large).select(
            F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
        edges = small.where("node != other").distinct().checkpoint()
