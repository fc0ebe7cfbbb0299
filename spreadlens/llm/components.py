"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadlens.llm.common import staged


def joined_to_least(links: DataFrame) -> DataFrame:
    """Tie every node of ``links (node, other)`` that is named as ``other`` to the least node around ``node``."""
    least = links.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return links.join(least, "node")


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for each node of ``links (a, b)``: the least node that can be reached.

    Large and small star steps by turns (Kiveris et al., 2014) until every node hangs on the
    least one of its component. Each step groups with partial minima and joins back, so a node
    with very many links is never in one task alone. Each round is written out.
    """
    stars, before = staged(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                           .where("low < high").distinct(), "links"), None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("high", "low") % 1_000_003)).first()
        if state == before:
            return stars.select(F.col("high").alias("node"), F.col("low").alias("component")) \
                .union(stars.select("low", "low").distinct())
        before = state
        both = stars.select(F.col("high").alias("node"), F.col("low").alias("other")) \
            .union(stars.select("low", "high"))
        large = joined_to_least(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")) \
            .where("node > other").distinct()
        around = joined_to_least(large)
        stars = staged(around.select("other", "least").union(around.select("node", "least")).toDF("high", "low")
                       .where("low < high").distinct(), "links")
