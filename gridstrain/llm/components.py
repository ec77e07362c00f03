"""Connected components of a distributed link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstrain.llm.batches import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every linked node but the smallest.

    ``links`` has columns ``a`` and ``b``. Each round points every neighbour of
    a node at the smallest node next to it, first for larger neighbours, then
    for smaller ones, until nothing moves; rounds grow with the logarithm of a
    component's size. Minima are combined before the shuffle and the joins are
    plain equi-joins, so a node with very many links can be split.
    """
    links = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = (both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        joined = larger.join(low, "a")
        links = saved(joined.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                      .union(joined.select("a", F.col("low").alias("b"))).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
