"""Connected components of a graph of any size, by stars.

Each round links every node's neighbours to the smallest of them, first the larger neighbours,
then the smaller ones, until every node hangs on its component's smallest. The number of rounds
grows with the logarithm of the graph. Each round is checkpointed, so a lost executor costs one
round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenpulse.session import checkpoint_root


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    linked = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return linked.where("a > b").union(least)


def components(edges: DataFrame) -> DataFrame:
    """Map each node of a graph to the smallest node it is connected with, itself apart.

    ``edges`` has two whole-number columns, the ends of undirected edges. Loops, repeated edges and
    edges with a null end are ignored. Returns ``node`` and ``component``; nodes that are the
    smallest of their component, and nodes without edges, have no row.
    """
    checkpoint_root(edges.sparkSession)
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), F.col(a).isNotNull() & F.col(b).isNotNull())
    edges = edges.where(edges[2] & (F.col("a") > F.col("b"))).select("a", "b").distinct().checkpoint()
    before = None
    while True:
        # Equal sums of scrambled edges mean equal edges.
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
        edges = _small_star(_large_star(edges).distinct()).distinct().checkpoint()
