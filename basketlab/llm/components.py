"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.session import run_dir
from basketlab.sources.sinks import write_table


def _linked_to_least(edges: DataFrame, below: bool) -> DataFrame:
    """Link every neighbour of a node to the least of the node and its neighbours.

    With ``below`` only smaller neighbours move, and the node with them, else
    only larger ones. A node's least neighbour is an aggregate joined back, so
    the neighbours of a large node never meet in one task.
    """
    if below:
        sides = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    else:
        sides = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionAll(
            edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    least = sides.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    if not below:
        sides = sides.where("v > u")
    moved = sides.join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    if below:
        moved = moved.unionAll(least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """node and component (the smallest node reachable) of every node that has an edge.

    ``edges`` has two long columns, a and b; direction, repeated edges and
    loops do not matter, nulls are left out. Alternates between linking larger
    and smaller neighbours to the least one until every component is a star,
    which takes a number of rounds that grows with the logarithm of its size.
    Each round is a written table, so lost executors cost one round at most.
    """
    spark = edges.sparkSession
    def state(table: DataFrame):
        return table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()

    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = write_table(edges.where("a <> b").distinct(), run_dir(spark, "components"))
    before, now = None, state(edges)
    while now != before:  # the steps leave the edges as they are exactly when all components are stars
        for below in (False, True):
            edges = write_table(_linked_to_least(edges, below), run_dir(spark, "components"))
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
