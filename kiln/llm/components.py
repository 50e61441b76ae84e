"""Connected components of a large graph by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def toward_smallest(pairs: DataFrame) -> DataFrame:
    """Link the upper ends of every node's pairs, and the node itself, to the node's smallest neighbour."""
    least = pairs.groupBy("high").agg(F.min("low").alias("least"))
    others = pairs.join(least, "high").filter("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return others.union(least.select("high", F.col("least").alias("low")))


def away_from_smallest(pairs: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among it and its neighbours."""
    both = pairs.union(pairs.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    return both.join(least, "node").filter("other > node").select(F.col("other").alias("high"), F.col("least").alias("low"))


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``root`` for each node of the links; the root is the smallest node it is connected to.

    Each step hangs nodes under smaller neighbours until every component is a
    star, which takes a few steps even for long chains. Steps are written to
    the shared checkpoint folder, so a lost executor costs no earlier step.
    Links to NULL and of a node to itself connect nothing.
    """
    ends = links.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
    pairs = ends.filter("high != low").distinct().checkpoint()
    seen = None
    while True:
        mark = pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if mark == seen:
            break
        seen = mark
        pairs = toward_smallest(away_from_smallest(pairs).distinct()).distinct().checkpoint()
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("root")).union(pairs.select("low", "low").distinct())
