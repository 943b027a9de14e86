"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.lineage import materialize


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest one."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, of every node that isn't its own component.

    ``links`` has two columns of longs; rows with a null or with twice the same
    node say nothing. Two kinds of steps take turns until nothing changes; the
    number of rounds grows with the logarithm of the longest path. Sums are
    taken before rows meet, and joins can be split, so a node may have any
    number of neighbours.
    """
    first, second = (F.col(f"`{name}`") for name in links.columns[:2])
    ordered = links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
    current = materialize(ordered.filter((first != second)).distinct(), "links")
    before = None
    while True:
        digest = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if digest == before or not digest[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = digest
        current = materialize(_small_star(_large_star(current)), "links")
