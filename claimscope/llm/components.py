"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.sources.store import RunFolder


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    others = down.join(least, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.unionByName(least.withColumnRenamed("least", "b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with an edge in ``edges`` (a, b); the component is its smallest node.

    Alternates two star operations until nothing changes, which takes about
    the logarithm of the longest path in rounds.  Each round is written to the
    shared folder, so a lost executor repeats one round only.
    """
    run = RunFolder(edges.sparkSession)
    current = run.materialize(edges.filter("a <> b").select("a", "b").distinct(), "edges")
    state, rounds = None, 0
    while True:
        rounds += 1
        current = run.materialize(_small_star(_large_star(current)), f"stars_{rounds}")
        new = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state = new
    roots = current.select(F.col("b").alias("node")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
