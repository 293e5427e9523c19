"""Connected components of a large link table, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftgraph.llm.tables import settle


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns ``a``, ``b``), where
    root is the smallest node reachable.

    Alternates two star steps until the links no longer change: every node
    hands its larger neighbours, then its smaller ones, to the smallest
    neighbour it knows. Links only ever point to smaller nodes, their number
    does not grow, and the rounds grow with the logarithm of the path length.
    """
    links = settle(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct())
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .distinct())
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a")
        links = settle(small.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                                      F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
                                    .alias("link")).select("link.a", "link.b").where("a <> b").distinct())
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            break
        seen = state
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
