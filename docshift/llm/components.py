"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshift.llm.texts import settled


def connected_components(links: DataFrame) -> DataFrame:
    """Per node of `links` (a, b: bigint): `node` and `root`, the same for all nodes that links join.

    Every round each node moves to the smallest neighbour of its smallest neighbour and the links move along, until
    none is left between different nodes. Links stay in tables; the driver only asks whether any is left.
    """
    links = settled(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    roots = settled(links.select(F.explode(F.array("a", "b")).alias("node")).distinct().select("node", F.col("node").alias("root")))
    links = links.where("a <> b")
    while not links.isEmpty():
        ends = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = settled(ends.groupBy("a").agg(F.least("a", F.min("b")).alias("to")))
        onward = near.select(F.col("a").alias("to"), F.col("to").alias("end"))
        moves = settled(near.join(onward, "to").select(F.col("a").alias("root"), "end"))
        roots = settled(roots.join(moves, "root", "left").select("node", F.coalesce("end", "root").alias("root")))
        links = (links.join(moves.toDF("a", "to_a"), "a").join(moves.toDF("b", "to_b"), "b")
                 .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")))
        links = settled(links.where("a <> b").distinct())
    return roots
