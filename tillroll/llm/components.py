"""Connected components of a link table, by star contraction on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.scratch import Scratch

LINKS_A_TASK = 1 << 17


def _star_round(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step over links ``(node, low)``, node > low."""
    both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.min("low").alias("least"))
    large = (both.join(least, "node").where("low > node")
             .select(F.col("low").alias("node"), F.least("least", "node").alias("low"))
             .distinct())
    least = large.groupBy("node").agg(F.min("low").alias("least"))
    moved = (large.join(least, "node").where("low > least")
             .select(F.col("low").alias("node"), F.col("least").alias("low")))
    return moved.unionByName(least.withColumnRenamed("least", "low")).distinct()


def components(scratch: Scratch, links: DataFrame, tasks: int | None = None) -> DataFrame:
    """The smallest id reachable from each linked id.

    ``links`` has two id columns ``a`` and ``b``; order, repeats and self
    links don't matter. Returns ``(node, component)`` with one row for each
    id that is not itself the smallest of its component. An empty link table
    gives no rows. Every round is written out, and the driver sees only a
    row count and a checksum. At most ``tasks`` tasks write the links first,
    and each round as many as the links left need.
    """
    current = scratch.keep(links.where("a <> b")
                           .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
                           .distinct(), tasks)
    seen = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return current.withColumnRenamed("low", "component")
        seen, before = state, current
        current = scratch.keep(_star_round(before), state[0] // LINKS_A_TASK + 1)
        scratch.drop(before)
