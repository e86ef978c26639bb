"""Connected groups of linked items, found with joins and minimums only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionframe.llm.common import saved


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the least node of its group) for every linked node but the roots.

    ``links`` has the columns ``a`` and ``b`` of one ordered type; repeated links and loops
    do no harm. Each turn links every node to its least neighbour, first among the larger
    ones, then among the smaller ones, until nothing changes. Turns grow with the logarithm
    of a group's size. Minimums combine before the shuffle, so a hub with very many links
    is no heavier than others.
    """
    edges = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = saved(larger.where("a <> b").distinct(), "links")
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        smaller = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = saved(smaller.where("a <> b").union(least).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
