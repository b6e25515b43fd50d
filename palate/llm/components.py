"""Connected components of an edge table, by alternating large and small stars.

Each step links every node to the smallest node of its neighbourhood; the number
of steps grows with the logarithm of the longest chain.  Edges stay in tables, and
every step is written before the next, so that lost executors cost one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palate.llm.tables import saved


def _digest(edges: DataFrame) -> tuple:
    return tuple(
        edges.agg(
            F.count(F.lit(1)),
            F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")),
        ).first()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` (its smallest reachable node) for every node of
    ``edges`` (a, b) except the smallest of each component, which stands for itself."""
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    pairs = saved(pairs.distinct(), "links")
    before = _digest(pairs)
    while True:
        both = pairs.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            pairs.select(F.col("low").alias("node"), F.col("high").alias("other"))
        )
        lowest = both.groupBy("node").agg(F.min("other").alias("least"))
        large = (
            both.join(lowest, "node")
            .where("other > node")
            .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
            .distinct()
        )
        large = saved(large, "links")
        roots = large.groupBy("high").agg(F.min("low").alias("root"))
        linked = large.join(roots, "high")
        small = (
            linked.where("low <> root")
            .select(F.col("low").alias("high"), F.col("root").alias("low"))
            .unionByName(roots.select("high", F.col("root").alias("low")))
            .distinct()
        )
        pairs = saved(small, "links")
        after = _digest(pairs)
        if after == before:
            return pairs.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = after
