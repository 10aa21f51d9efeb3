"""Customer journeys: purchases of one customer that follow each other within a week.

A journey is built from pieces.  The purchases of a customer on one day are one piece, and pieces that
overlap or lie at most a week apart belong together.  So pieces can be stored as purchases arrive and
merged on reading, in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions.cleaning import CLEAN_PURCHASES_SQL

# Raw columns the journeys read.
JOURNEY_INPUTS = ("customer_id", "purchased_at", "origin", "destination", "tickets", "gmv")

PIECE_KEYS = ["customer_id", "purchase_date"]


def piece_figures() -> dict[str, Column]:
    """What is kept of a customer's purchases of one day."""
    return {
        "started_at": F.min("purchased_at"), "ended_at": F.max("purchased_at"), "purchases": F.count(F.lit(1)),
        "tickets": F.sum("tickets"), "gmv": F.sum("gmv"), "routes": F.collect_set("route")}


def merge_pieces(pieces: DataFrame, gap_days: int = 7) -> DataFrame:
    """One row per customer and journey: first and last purchase, purchases, distinct routes, tickets and gmv.

    A purchase more than ``gap_days`` x 24 hours after the one before starts a new journey.  A customer
    has one piece a day for each time it was stored, however many purchases, so none holds up a task.
    """
    before = Window.partitionBy("customer_id").orderBy("started_at", "ended_at").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("customer_id").orderBy("started_at", "ended_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = F.max("ended_at").over(before)
    starts = F.coalesce(F.col("started_at") > latest + F.expr(f"INTERVAL '{gap_days}' DAY"), F.lit(True))
    numbered = pieces.withColumn("_starts", starts.cast("int")).withColumn("_journey", F.sum("_starts").over(upto))
    return numbered.groupBy("customer_id", "_journey").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("purchases").cast("long").alias("purchases"),
        F.size(F.array_distinct(F.flatten(F.collect_set("routes")))).cast("long").alias("routes"),
        F.sum("tickets").cast("long").alias("tickets"), F.sum("gmv").cast("double").alias("gmv")).drop("_journey")


def customer_journeys(clean: DataFrame, gap_days: int = 7) -> DataFrame:
    """All journeys in clean purchases."""
    days = clean.withColumn("purchase_date", F.to_date("purchased_at")).groupBy(*PIECE_KEYS)
    return merge_pieces(days.agg(*[c.alias(n) for n, c in piece_figures().items()]), gap_days)


CUSTOMER_JOURNEYS_SQL = (
    "WITH " + CLEAN_PURCHASES_SQL + """,
marked AS (SELECT *, coalesce(purchased_at > lag(purchased_at) OVER w + INTERVAL 7 DAY, TRUE) AS starts
           FROM clean WINDOW w AS (PARTITION BY customer_id ORDER BY purchased_at, purchase_id)),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY customer_id ORDER BY purchased_at, purchase_id ROWS UNBOUNDED PRECEDING) AS journey FROM marked)
SELECT customer_id, min(purchased_at) AS started_at, max(purchased_at) AS ended_at, count(*) AS purchases,
       count(DISTINCT route) AS routes, sum(tickets)::BIGINT AS tickets, sum(gmv)::DOUBLE AS gmv
FROM numbered GROUP BY customer_id, journey"""
)
