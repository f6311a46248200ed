"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.columns import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it reaches, for each node of ``links`` (``a``, ``b``).

    Large-star and small-star steps take turns: every node ties its larger, then its smaller
    neighbours to the smallest node it sees, until no tie changes.  Neighbours meet as minima, so
    a node with many links costs a row per link and no task holds them together.  Each step is
    written to the shared checkpoint folder.
    """
    ties = checkpointed(_ordered(links.select("a", "b")))
    seen = None
    while True:
        both = ties.unionByName(ties.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        ties = _ordered(larger)
        least = ties.groupBy("a").agg(F.min("b").alias("least"))
        smaller = ties.join(least, "a")
        ties = _ordered(
            smaller.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
        )
        ties = checkpointed(ties)
        state = ties.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head()
        if state == seen:
            return ties.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")).unionByName(
                ties.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        seen = state


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, its larger node first; links of a node to itself go."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
