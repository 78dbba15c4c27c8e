"""Groups of rows that links connect, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamtrail.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node but the root itself; the root is the smallest node of its component.

    ``edges`` has columns ``a`` and ``b`` of one orderable type.  Each round
    links every node's larger neighbours and then its smaller ones to the
    smallest, until only stars are left.  Links always lead from the larger node
    to the smaller one, so one grouping tells the smallest neighbours, and stars
    are recognised without another round: each round is a job of several shuffles
    that the driver has to plan and follow.  Minima are taken before the shuffle,
    so a node with very many neighbours is no bottleneck there.
    """
    def lowest(pairs: DataFrame, node: str) -> DataFrame:
        return pairs.groupBy(F.col("a").alias(node)).agg(F.min("b").alias("low"))

    def stars(pairs: DataFrame) -> DataFrame:
        large = pairs.join(lowest(pairs, "b"), "b", "left").select("a", F.coalesce("low", "b").alias("b")).distinct()
        links = F.array(*[F.struct(F.col(node).alias("a"), F.col("low").alias("b")) for node in ("a", "b")])
        return large.join(lowest(large, "a"), "a").select(F.inline(links)).where("a > b").distinct()

    def only_stars(pairs: DataFrame) -> bool:
        """Whether each node has one link, or none but those that lead to it."""
        ends = pairs.select(F.col("a").alias("node"), F.lit(1).alias("link")).union(pairs.select("b", F.lit(0)))
        return not ends.groupBy("node").agg((F.sum("link") > F.min("link")).alias("open")).agg(F.max("open")).first()[0]

    pairs = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while not only_stars(pairs):
        pairs = stored(stars(pairs), "edges")
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
