"""Lasting shifts in a carrier's share of a route, by cumulative sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions.cleaning import CLEAN_PURCHASES_SQL

LEAST_STRENGTH = 2.0


def carrier_days(clean: DataFrame) -> DataFrame:
    """Purchases per route, carrier and day."""
    return clean.groupBy("route", "carrier", F.to_date("purchased_at").alias("day")).agg(F.count(F.lit(1)).alias("k"))


def share_shifts(daily: DataFrame, least_strength: float = LEAST_STRENGTH) -> DataFrame:
    """Per route and carrier: the day after which its share of purchases changed most, and the share before and after.

    Up to each day, the carrier's purchases are compared with what its overall share of the route would
    give.  The day with the largest gap is where the change happened; ``strength`` relates that gap to what
    chance would bring, and ``shifted`` asks for at least ``least_strength``.  Routes with one carrier or one
    purchase date have no row.  Input: ``carrier_days``, so that a window holds one route's days and no purchases.
    """
    ordered = Window.partitionBy("route").orderBy("day")
    days = daily.groupBy("route", "day").agg(F.sum("k").alias("n")).select(
        "route", "day", F.sum("n").over(ordered).alias("n_upto"), F.sum("n").over(Window.partitionBy("route")).alias("n_all"),
        F.lead("day").over(ordered).isNotNull().alias("_more"))
    carriers = daily.groupBy("route", "carrier").agg(F.sum("k").alias("k_all"))
    running = Window.partitionBy("route", "carrier").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    grid = days.join(carriers, "route").where("_more AND k_all < n_all").join(daily, ["route", "carrier", "day"], "left")
    wide = {c: F.col(c).cast("decimal(19,0)") for c in ("k_upto", "n_upto", "k_all", "n_all")}  # products outgrow a long
    gap = F.abs(wide["k_upto"] * wide["n_all"] - wide["k_all"] * wide["n_upto"])
    gaps = grid.withColumn("k_upto", F.coalesce(F.sum("k").over(running), F.lit(0))).withColumn("gap", gap)
    best = F.max(F.struct("gap", (-F.unix_date("day")).alias("_early"), "day", "k_upto", "n_upto", "k_all", "n_all")).alias("at")
    at = gaps.groupBy("route", "carrier").agg(best).select("route", "carrier", "at.*")
    spread = F.col("n_all").cast("double") * (F.col("k_all").cast("double") * (F.col("n_all") - F.col("k_all")).cast("double"))
    strength = F.col("gap").cast("double") / F.sqrt(spread)
    return at.select(
        "route", "carrier", F.col("day").alias("last_old_day"), (F.col("k_upto") / F.col("n_upto")).alias("share_before"),
        ((F.col("k_all") - F.col("k_upto")) / (F.col("n_all") - F.col("n_upto"))).alias("share_after"),
        strength.alias("strength"), (strength >= least_strength).alias("shifted"))


SHARE_SHIFTS_SQL = (
    "WITH " + CLEAN_PURCHASES_SQL + f""",
p AS (SELECT route, carrier, purchased_at::DATE AS day FROM clean),
d AS (SELECT route, day, count(*) AS n FROM p GROUP BY 1, 2),
c AS (SELECT route, carrier, count(*) AS k_all FROM p GROUP BY 1, 2),
r AS (SELECT route, count(*) AS n_all, max(day) AS last FROM p GROUP BY 1),
g AS (SELECT c.route, c.carrier, d.day, k_all, n_all,
             (SELECT count(*) FROM p WHERE p.route = c.route AND p.carrier = c.carrier AND p.day <= d.day) AS k,
             (SELECT sum(n) FROM d AS e WHERE e.route = c.route AND e.day <= d.day) AS n
      FROM c JOIN d USING (route) JOIN r USING (route) WHERE d.day < last AND k_all < n_all)
SELECT route, carrier, day AS last_old_day, k / n AS share_before, (k_all - k) / (n_all - n) AS share_after,
       abs(k * n_all - k_all * n) / sqrt(n_all::DOUBLE * (k_all * (n_all - k_all))) AS strength, strength >= {LEAST_STRENGTH} AS shifted
FROM g QUALIFY row_number() OVER (PARTITION BY route, carrier ORDER BY abs(k * n_all - k_all * n) DESC, day) = 1"""
)
