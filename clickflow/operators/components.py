"""Connected components of a graph of links, by star contraction on DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _step(links: DataFrame, smaller: bool) -> DataFrame:
    """Link the neighbours of each node to the least of them.

    With ``smaller``, a node's smaller neighbours and itself; else its larger
    ones. The least neighbour comes from a plain aggregate joined back, so the
    neighbours of a node with very many links are never gathered.
    """
    both = links if smaller else links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("least")).withColumn("least", F.least("least", "high"))
    joined = both.join(least, "high")
    if smaller:
        moved = joined.select(F.col("low").alias("high"), F.col("least").alias("low"))
        moved = moved.unionByName(least.select("high", F.col("least").alias("low")))
    else:
        moved = joined.where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.where("high != low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: (node, component).

    ``links`` has columns ``high`` and ``low`` with high > low. Each round is
    checkpointed to shared storage, so a lost executor costs one round at most.
    The number of rounds grows with the logarithm of the longest chain.
    """
    links, before = links.distinct().checkpoint(), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        links = _step(_step(links, smaller=False), smaller=True).checkpoint()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
