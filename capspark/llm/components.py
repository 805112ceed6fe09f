"""Connected components of a graph kept in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capspark.llm.storage import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (``a``, ``b`` long) can reach: columns ``node``, ``component``.

    Alternates two steps until nothing changes: every node hands its larger neighbours, then its smaller ones, to the
    smallest node next to it.  Paths shorten by half or more in each round, and the table never outgrows ``edges``.
    Self-loops and repeated edges are allowed; no edges give no rows.
    """
    pairs = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges")
    before = None
    while True:
        both = pairs.union(pairs.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        larger = (both.join(lowest.hint("rebalance"), "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
                  .union(lowest.where("low < u").select("u", F.col("low").alias("v"))).where("u <> v").distinct())
        lowest = larger.groupBy("u").agg(F.min("v").alias("low"))
        pairs = saved(larger.join(lowest.hint("rebalance"), "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
                      .union(lowest.select("u", F.col("low").alias("v"))).where("u <> v").distinct(), "edges")
        # A star forest, where every node points at its component's smallest, is the only table both steps keep.
        after = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    return (pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(pairs.select("v", "v").distinct()))
