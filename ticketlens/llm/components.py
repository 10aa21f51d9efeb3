"""Connected components of a graph of links, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.work import Workspace


def connected(links: DataFrame, work: Workspace) -> DataFrame:
    """(_node, _root) for every node of a link (_a, _b: long): ``_root`` is the least node it reaches.

    Each round hangs every node's neighbours on the least of them, first the greater neighbours, then
    the others; the links end as stars.  Nothing but two sums reaches the driver.
    """
    edges = work.save(links.where("_a <> _b").select(F.greatest("_a", "_b").alias("_a"), F.least("_a", "_b").alias("_b")).distinct(), "links-0")
    before, turn = None, 0
    while True:
        turn += 1
        both = edges.unionByName(edges.select(F.col("_b").alias("_a"), F.col("_a").alias("_b")))
        least = both.groupBy("_a").agg(F.least(F.min("_b"), F.col("_a")).alias("_least"))
        large = both.where("_b > _a").join(least, "_a").select(F.col("_b").alias("_a"), F.col("_least").alias("_b"))
        large = work.save(large.distinct(), f"large-{turn}")
        least = large.groupBy("_a").agg(F.min("_b").alias("_least"))
        small = large.join(least, "_a").select(F.when(F.col("_b") == F.col("_least"), F.col("_a")).otherwise(F.col("_b")).alias("_a"), F.col("_least").alias("_b"))
        edges = work.save(small.where("_a <> _b").distinct(), f"links-{turn}")
        after = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("_a", "_b").cast("decimal(38,0)"))).first()
        work.drop(f"large-{turn}", f"links-{turn - 1}")
        if after == before:
            break
        before = after
    roots = edges.select(F.col("_b").alias("_node"), F.col("_b").alias("_root")).distinct()
    return edges.select(F.col("_a").alias("_node"), F.col("_b").alias("_root")).unionByName(roots)
