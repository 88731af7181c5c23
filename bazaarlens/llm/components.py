"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.session import run_dir, stage


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node with a link to another one.

    ``links`` has two columns of ids; their order and repeats do not matter. A
    component is named by its smallest id. Nodes are hung on ever smaller
    neighbours (large-star and small-star steps in turn) until nothing changes,
    which takes a number of steps that grows with the logarithm of the size.
    Each step is a grouped minimum, combined before the shuffle, and a join; its
    table is written to the shared folder, so no step depends on the one before.
    """
    spark = links.sparkSession
    folder = run_dir(spark, "components")
    a, b = (F.col(c) for c in links.columns[:2])
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).where("node != to")
    last, step = None, 0
    while True:
        edges = stage(edges.distinct(), f"{folder}/{step}")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == last:
            return edges.select("node", F.col("to").alias("component")).union(
                edges.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct())
        last, step = state, step + 1
        both = edges.union(edges.select("to", "node"))
        least = both.groupBy("node").agg(F.min("to").alias("low")).withColumn(
            "low", F.least("node", "low"))
        large = both.join(least, "node").where("to > node").select(
            F.col("to").alias("node"), F.col("low").alias("to")).where("node != to").distinct()
        least = large.groupBy("node").agg(F.min("to").alias("low"))
        edges = large.join(least, "node").where("to != low").select(
            F.col("to").alias("node"), F.col("low").alias("to")).union(least)
