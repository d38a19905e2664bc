"""Connected components of a graph held in a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dashlake.llm.storage import saved_and_measured


def _to_least(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of each node (all larger ones, or all smaller ones) to its least neighbour."""
    near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else edges
    least = near.groupBy("a").agg(F.min("b").alias("least"))
    linked = near.join(least, "a")
    if both_ways:
        out = linked.where("b > a").select(F.col("b").alias("a"), F.least("least", "a").alias("b"))
    else:
        out = linked.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return out.where("a <> b")


def component_of(edges: DataFrame) -> DataFrame:
    """The least node reachable from each node that has an edge: columns `node`, `component`.

    `edges` has integer columns `a` and `b`.  Every round links larger
    neighbours, then smaller ones, to the least node seen, until each node hangs
    on its component's least node.  Rounds grow with the logarithm of the
    longest chain, and the edges never leave the cluster.
    """
    # Count and hash sums tell whether a round changed any edge.
    measures = [F.count(F.lit(1)).alias("n"), *[F.sum(F.xxhash64(F.lit(k), "a", "b").cast("decimal(38,0)")).alias(f"sum_{k}") for k in (1, 2)]]
    now, state = saved_and_measured(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), *measures)
    while state["n"]:
        now, found = saved_and_measured(_to_least(_to_least(now, True), False).distinct(), *measures)
        if found == state:
            break
        state = found
    return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
