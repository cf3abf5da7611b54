"""Connected components by star contraction.

Each round hangs every node's larger neighbours, then its smaller ones, under
the smallest node it can see.  Paths shrink by a constant factor per round, so a
chain of n nodes needs about log n rounds, and the number of edges never
grows.  A node with very many neighbours only contributes a partially aggregated
minimum and a join that adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomgraph.session import stored

MAX_ROUNDS = 100


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node that has an edge to another node; the
    component is its smallest node.  Edges with a null end are ignored."""
    ends = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b")
    links = ends.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    links = stored(links.distinct(), "components")
    before = None
    for _ in range(MAX_ROUNDS):
        links = stored(_hang_smaller(_hang_larger(links)), "components")
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
        if now == before:
            return (links.select(F.col("high").alias("node"), F.col("low").alias("component"))
                    .unionByName(links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()))
        before = now
    raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")


def _hang_larger(links: DataFrame) -> DataFrame:
    """Join every larger neighbour of a node to the smallest node around it."""
    both = links.selectExpr("high as node", "low as other").unionByName(links.selectExpr("low as node", "high as other"))
    smallest = both.groupBy("node").agg(F.min("other").alias("least"))
    return (both.where("other > node").join(smallest, "node")
            .select(F.col("other").alias("high"), F.least("least", "node").alias("low")).distinct())


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Join a node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("high").agg(F.min("low").alias("least"))
    return (links.join(smallest, "high").where("low != least")
            .select(F.col("low").alias("high"), F.col("least").alias("low"))
            .unionByName(smallest.select("high", F.col("least").alias("low"))).distinct())
