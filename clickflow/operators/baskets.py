"""Products bought in the same session, and how often."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.model import PURCHASE

#: Products of one session that a task pairs with each other.
BASKET_BLOCK = 200


def products_bought_together(events: DataFrame, block: int = BASKET_BLOCK) -> DataFrame:
    """One row per pair of products bought in the same session at least once.

    Columns: product_a and product_b (the smaller id first), ``sessions`` with
    both, ``sessions_a`` and ``sessions_b`` with each. A product counts once per
    session; events without a session or product are left out.

    The pairs of a session grow with the square of its products. A session of
    more than about ``block`` products is therefore dealt to blocks by product,
    and each pair of blocks is joined on its own, so that the pairs of a very
    large basket are spread over many tasks. Pairs are counted where they are
    made, before anything is sent on.
    """
    bought = events.where((F.col("event_type") == PURCHASE) & F.col("session_id").isNotNull() & F.col("product_id").isNotNull())
    items = bought.select("session_id", "product_id").distinct()
    large = items.groupBy("session_id").count().where(F.col("count") > block)
    large = large.select("session_id", F.ceil(F.col("count") / block).alias("blocks"))
    items = items.join(large, "session_id", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("product_id"), F.col("blocks"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    first = items.select("session_id", F.col("product_id").alias("product_a"), own.alias("block_a"), every.alias("block_b"))
    second = items.select("session_id", F.col("product_id").alias("product_b"), every.alias("block_a"), own.alias("block_b"))
    pairs = first.join(second, ["session_id", "block_a", "block_b"]).where("product_a < product_b")
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("sessions"))
    # One row per product; adaptive execution broadcasts it while it is small.
    alone = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    for side in ("a", "b"):
        pairs = pairs.join(alone.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"sessions_{side}")), f"product_{side}")
    return pairs.select("product_a", "product_b", "sessions", "sessions_a", "sessions_b")
