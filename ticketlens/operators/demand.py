"""Hourly demand per segment, peak hours and route demand inside the peak hours.

All of it is computed from one pre-aggregate, the *activity* table: clean
purchases summed per (customer, hour of day, route).  A customer who makes a
large share of all purchases (an agency account, say) collapses to at most
24 × routes rows there, and does so map-side before any customer-keyed shuffle,
so no later step sees a hot key.  The heavy-user flag and the segment are
customer attributes, so they can be attached to the activity rows instead of to
every purchase.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions.cleaning import hour_of_day, stand_in_segment
from ticketlens.operators.customers import HEAVY_FLAGS_SQL, SEGMENT_LABELS_CTE_SQL, purchase_count_threshold
from ticketlens.operators.joins import hot_key_split_join

# Raw columns the demand pipeline reads.


def customer_activity(clean: DataFrame) -> DataFrame:
    """Clean purchases summed per (customer_id, hour, route): purchases, tickets and gmv (decimal)."""
    return (
        clean.withColumn("hour", hour_of_day("purchased_at"))
        .groupBy("customer_id", "hour", "route")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.sum("tickets").alias("tickets"),
            F.sum("gmv").alias("gmv"),
        )
    )


def flag_activity(
    activity: DataFrame,
    quantile: float = 0.8,
    segments: DataFrame | None = None,
    min_purchases: int | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Add the customer's ``segment`` and ``is_heavy`` flag to activity rows.

    A customer is heavy when their clean purchase count reaches the exact
    ``quantile`` of all customers' counts (or ``min_purchases``).  Counts come
    from a window over the customer's activity rows; the threshold is one row
    and is broadcast.  A caller who can count purchases per customer with less
    work than from activity rows gives ``counts`` (customer_id, purchases) for
    it.  Segments come from a (customer_id, segment) table, or are the stand-in
    ``customer_id mod 8``.
    """
    by_customer = Window.partitionBy("customer_id")
    counted = activity.withColumn("customer_purchases", F.sum("purchases").over(by_customer))
    if min_purchases is not None:
        threshold = activity.sparkSession.range(1).select(F.lit(min_purchases).cast("long").alias("threshold"))
    else:
        if counts is None:
            counts = counted.groupBy("customer_id").agg(F.max("customer_purchases").alias("purchases"))
        threshold = purchase_count_threshold(counts, quantile)
    flagged = counted.crossJoin(F.broadcast(threshold)).withColumn(
        "is_heavy", F.col("customer_purchases") >= F.col("threshold")
    )
    if segments is None:
        return flagged.withColumn("segment", stand_in_segment("customer_id"))
    return flagged.join(segments.select("customer_id", F.col("segment").cast("int")), "customer_id")


def hourly_demand(flagged: DataFrame, heavy_boost: float = 0.5) -> DataFrame:
    """Per (segment, hour): purchases, tickets, gmv, heavy purchases, heavy ratio and demand score.

    ``heavy_ratio = heavy_purchases / purchases`` and
    ``score = tickets × (1 + heavy_boost × heavy_ratio)``.  Dates are pooled;
    only the hour of day matters.
    """
    agg = flagged.groupBy("segment", "hour").agg(
        F.sum("purchases").cast("long").alias("purchases"),
        F.sum("tickets").cast("long").alias("tickets"),
        F.sum("gmv").cast("double").alias("gmv"),
        F.sum(F.when(F.col("is_heavy"), F.col("purchases")).otherwise(0)).cast("long").alias("heavy_purchases"),
    )
    ratio = F.col("heavy_purchases") / F.col("purchases")
    return agg.withColumn("heavy_ratio", ratio).withColumn(
        "score", F.col("tickets") * (F.lit(1.0) + F.lit(heavy_boost) * F.col("heavy_ratio"))
    )


def rank_hours(hourly: DataFrame, n: int = 5) -> DataFrame:
    """Each segment's ``n`` best hours by score, highest first, ties to the lower hour, as ``hour_rank``.

    Rows with NULL hour or score are left out.  The input is an hourly table
    (at most 24 rows per segment), so the per-segment window is small; Spark
    applies the rank limit before the window sort.
    """
    order = Window.partitionBy("segment").orderBy(F.desc("score"), F.asc("hour"))
    return (
        hourly.where(F.col("hour").isNotNull() & F.col("score").isNotNull())
        .withColumn("hour_rank", F.row_number().over(order))
        .where(F.col("hour_rank") <= n)
    )


def peak_route_demand(flagged: DataFrame, peaks: DataFrame) -> DataFrame:
    """Per (segment, hour, route) inside the peak cells: tickets and the heavy-user share of purchases.

    The ratio is that of the route's own purchases in the cell, not the hour's.
    The peak cells are at most segments × n rows, so they are broadcast to a
    semi-join.
    """
    cells = peaks.select("segment", "hour").distinct()
    return (
        flagged.join(F.broadcast(cells), ["segment", "hour"], "left_semi")
        .groupBy("segment", "hour", "route")
        .agg(
            F.sum("tickets").cast("long").alias("peak_tickets"),
            (
                F.sum(F.when(F.col("is_heavy"), F.col("purchases")).otherwise(0)) / F.sum("purchases")
            ).alias("heavy_ratio"),
        )
    )


def enrich_purchases(clean: DataFrame, quantile: float = 0.8, segments: DataFrame | None = None) -> DataFrame:
    """Each clean purchase with its customer's segment and heavy flag, its hour of day and route.

    The customer flags are joined with ``hot_key_split_join``: customers holding
    more than a thousandth of all purchases are matched by a bounded broadcast,
    the rest by a balanced shuffle join.
    """
    counts = clean.groupBy("customer_id").agg(F.count(F.lit(1)).alias("purchases"))
    threshold = purchase_count_threshold(counts, quantile)
    flags = counts.crossJoin(F.broadcast(threshold)).select(
        "customer_id", "purchases", (F.col("purchases") >= F.col("threshold")).alias("is_heavy")
    )
    # The segment joins the flags, one row per customer, so the purchases are joined only once.
    if segments is None:
        flags = flags.withColumn("segment", stand_in_segment("customer_id"))
    else:
        flags = flags.join(segments.select("customer_id", F.col("segment").cast("int").alias("segment")), "customer_id")
    joined = hot_key_split_join(clean, flags, "customer_id", "purchases")
    return joined.select(
        "purchase_id",
        "customer_id",
        "segment",
        "is_heavy",
        hour_of_day("purchased_at").alias("hour"),
        "route",
        "carrier",
        "tickets",
        "gmv",
        "has_return",
    )


def stored_peak_ranks(hour_peaks: DataFrame, n: int = 5) -> DataFrame:
    """Recompute ranks from a stored hourly table and keep the stored rank beside them."""
    ranked = rank_hours(hour_peaks.withColumnRenamed("hour_rank", "stored_rank"), n)
    return ranked.select("segment", "hour", "tickets", "heavy_ratio", "score", "hour_rank", "stored_rank")


# ---------------------------------------------------------------- reference SQL

# Clean purchases with the stand-in segment, heavy flag and hour of day.
ENRICHED_SQL = (
    HEAVY_FLAGS_SQL
    + """,
enriched AS (
    SELECT c.purchase_id, c.customer_id, CAST(c.customer_id % 8 AS INTEGER) AS segment, f.is_heavy,
           CAST(hour(c.purchased_at) AS INTEGER) AS hour, c.route, c.carrier, c.tickets, c.gmv,
           c.has_return
    FROM clean c JOIN flags f USING (customer_id)),
hourly AS (
    SELECT segment, hour, count(*) AS purchases, sum(tickets)::BIGINT AS tickets,
           CAST(sum(gmv) AS DOUBLE) AS gmv, count(*) FILTER (WHERE is_heavy) AS heavy_purchases
    FROM enriched GROUP BY segment, hour),
scored AS (
    SELECT *, heavy_purchases / purchases AS heavy_ratio,
           tickets * (1 + 0.5 * (heavy_purchases / purchases)) AS score
    FROM hourly),
peaks AS (
    SELECT * FROM (
        SELECT *, CAST(row_number() OVER (PARTITION BY segment ORDER BY score DESC, hour) AS INTEGER)
                  AS hour_rank
        FROM scored) WHERE hour_rank <= 5),
demand AS (
    SELECT e.segment, e.hour, e.route, sum(e.tickets)::BIGINT AS peak_tickets,
           count(*) FILTER (WHERE e.is_heavy) / count(*) AS heavy_ratio
    FROM enriched e SEMI JOIN peaks p ON e.segment = p.segment AND e.hour = p.hour
    GROUP BY e.segment, e.hour, e.route)"""
)

ENRICH_PURCHASES_SQL = (
    "WITH "
    + ENRICHED_SQL
    + "\nSELECT purchase_id, customer_id, segment, is_heavy, hour, route, carrier, tickets, gmv, has_return"
    + " FROM enriched"
)

HOURLY_DEMAND_SQL = (
    "WITH "
    + ENRICHED_SQL
    + "\nSELECT segment, hour, purchases, tickets, gmv, heavy_purchases, heavy_ratio, score FROM scored"
)

PEAK_ROUTE_DEMAND_SQL = (
    "WITH " + ENRICHED_SQL + "\nSELECT segment, hour, route, peak_tickets, heavy_ratio FROM demand"
)

PEAK_HOURS_SQL = """
SELECT segment, hour, tickets, heavy_ratio, score, hour_rank, stored_rank FROM (
    SELECT segment, hour, tickets, heavy_ratio, score, hour_rank AS stored_rank,
           CAST(row_number() OVER (PARTITION BY segment ORDER BY score DESC, hour) AS INTEGER)
               AS hour_rank
    FROM hour_peaks WHERE hour IS NOT NULL AND score IS NOT NULL)
WHERE hour_rank <= 5"""

PEAK_ROWS_SQL = (
    "WITH "
    + ENRICHED_SQL
    + "\nSELECT segment, hour, purchases, tickets, gmv, heavy_purchases, heavy_ratio, score, hour_rank"
    + " FROM peaks"
)

TOP_HOURS_MATRIX_FROM_PURCHASES_SQL = (
    "WITH "
    + ENRICHED_SQL
    + """
SELECT segment,
       coalesce(max(CASE WHEN hour_rank = 1 THEN lpad(hour::VARCHAR, 2, '0') || 'h00' END), '—') AS top_1,
       coalesce(max(CASE WHEN hour_rank = 2 THEN lpad(hour::VARCHAR, 2, '0') || 'h00' END), '—') AS top_2,
       coalesce(max(CASE WHEN hour_rank = 3 THEN lpad(hour::VARCHAR, 2, '0') || 'h00' END), '—') AS top_3,
       coalesce(max(CASE WHEN hour_rank = 4 THEN lpad(hour::VARCHAR, 2, '0') || 'h00' END), '—') AS top_4,
       coalesce(max(CASE WHEN hour_rank = 5 THEN lpad(hour::VARCHAR, 2, '0') || 'h00' END), '—') AS top_5
FROM peaks GROUP BY segment"""
)

SEGMENT_PEAK_HOURS_WITH_LABELS_SQL = (
    "WITH "
    + ENRICHED_SQL
    + ","
    + SEGMENT_LABELS_CTE_SQL
    + """
SELECT p.segment, p.hour, p.purchases, p.tickets, p.gmv, p.heavy_purchases, p.heavy_ratio, p.score, p.hour_rank,
       l.label
FROM peaks p LEFT JOIN labels l USING (segment)"""
)
