"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traceframe.plans.stage import checkpoint_dir, materialize


def _linked_to_least(links: DataFrame, only_smaller: bool) -> DataFrame:
    """Link the neighbours of each node to the least node among it and them.

    Of each node's neighbours, either the larger ones are linked anew, or the
    node and the smaller ones.
    """
    if only_smaller:
        near = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = near.groupBy("a").agg(F.min("b").alias("least"))
        both = near.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return both.union(least).where("a <> b").distinct()
    near = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = near.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return near.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``; a component is named after its least node.

    Links are turned towards the least node of each neighbourhood until every
    node points straight at its component's least one.  Their number never
    grows, and a long chain takes a number of rounds that grows with the
    logarithm of its length.  Each round is written to the checkpoint folder;
    a cluster has to name one, as every round would repeat all before it otherwise.
    """
    if checkpoint_dir(links.sparkSession) is None:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    links = materialize(links.where("a <> b"))
    seen = None
    while True:
        links = materialize(_linked_to_least(_linked_to_least(links, False), True))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        seen = now
