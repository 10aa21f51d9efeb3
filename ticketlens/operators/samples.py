"""A sample of purchases weighted by money, from which the sales of any group can be estimated."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_ROWS = 10_000
SAMPLE_COLUMNS = ("purchase_id", "customer_id", "purchased_at", "route", "carrier", "channel", "tickets", "gmv")


def weighted_sample(clean: DataFrame, k: int = SAMPLE_ROWS, seed: int = 42) -> DataFrame:
    """``k`` different purchases drawn with a chance that grows with their gmv, and the money each stands for.

    Priority sampling: a purchase's priority is its gmv divided by a random number between 0 and 1, and
    the k highest are drawn.  A drawn row stands for its own gmv or, if that is less, for the priority of
    the first one left out.  Sums of ``estimated_gmv`` over any group are right on average.  The random
    numbers are hashes of purchase_id and seed, so a seed gives the same rows again.  Each task keeps its
    own k + 1 best, so no task ever holds more than k + 1 rows from each of the others.
    """
    draw = (F.shiftrightunsigned(F.xxhash64("purchase_id", F.lit(seed)), 11).cast("double") + 0.5) / F.lit(2.0**53)
    worth = F.col("gmv").cast("double")
    best = clean.where("gmv > 0").select(*SAMPLE_COLUMNS, (worth / draw).alias("_priority")).orderBy(F.desc("_priority"), "purchase_id").limit(k + 1)
    everything = Window.partitionBy()  # of k + 1 rows
    place = F.row_number().over(Window.partitionBy().orderBy(F.desc("_priority"), "purchase_id"))
    left_out = F.max(F.when(F.col("_place") == k + 1, F.col("_priority"))).over(everything)
    ranked = best.withColumn("_place", place).withColumn("_left_out", left_out)
    return ranked.where(F.col("_place") <= k).select(
        *SAMPLE_COLUMNS, F.greatest(worth, F.coalesce("_left_out", F.lit(0.0))).alias("estimated_gmv"))
