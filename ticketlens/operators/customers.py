"""Customer-level features, the heavy-user threshold, segment profiles and labels."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions.cleaning import CLEAN_PURCHASES_SQL, hour_of_day, stand_in_segment
from ticketlens.functions.formatting import round_half_up, round_half_up_sql
from ticketlens.functions.quantiles import exact_percentiles

FEATURE_COLUMNS = ("purchases", "avg_gmv", "avg_tickets", "return_rate", "avg_hour")

# Raw columns the customer features read.
FEATURE_INPUTS = ("customer_id", "purchased_at", "tickets", "gmv", "has_return", "origin", "destination")


def _return_flag() -> Column:
    return F.col("has_return").cast("int")


def customer_features(clean: DataFrame, *more: Column) -> DataFrame:
    """One row per customer: purchase count and per-purchase means of spend, tickets, return legs and hour.

    ``return_rate`` averages ``has_return`` as 1/0 over the purchases where it is
    known, and is NULL when it never is.  Money is summed exactly as decimal and
    divided once as a double.  The aggregation is partial-then-final, so a
    customer who makes a large share of all purchases is reduced to one row per
    map task before the customer-keyed shuffle.  ``more`` are further aggregates
    to take in the same pass.
    """
    return clean.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        (F.sum("gmv").cast("double") / F.count(F.lit(1))).alias("avg_gmv"),
        F.avg("tickets").alias("avg_tickets"),
        F.avg(_return_flag()).alias("return_rate"),
        F.avg(hour_of_day("purchased_at")).alias("avg_hour"),
        *more,
    )


def purchase_count_threshold(counts: DataFrame, quantile: float = 0.8, count_col: str = "purchases") -> DataFrame:
    """One row, ``threshold``: the smallest count c such that at least ``quantile`` of customers have at most c.

    The quantile is exact.  Customers are first reduced to a histogram of their
    counts, whose size is bounded by the number of distinct counts (at most
    about sqrt(2 × purchases)), and only that histogram is ordered in a single
    task to accumulate it.  The comparison is in integers -- cum × 10 ≥ total ×
    8 for 0.8 -- so no rounding can move the threshold.
    """
    hist = counts.groupBy(count_col).agg(F.count(F.lit(1)).alias("n"))
    running = Window.orderBy(count_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    num, den = quantile_ratio(quantile)
    return (
        hist.withColumn("cum", F.sum("n").over(running))
        .withColumn("total", F.sum("n").over(everything))
        .where(F.col("cum") * F.lit(den) >= F.col("total") * F.lit(num))
        .agg(F.min(count_col).cast("long").alias("threshold"))
    )


def quantile_ratio(quantile: float) -> tuple[int, int]:
    """``quantile`` as an exact fraction of integers, from its decimal text (0.8 → (8, 10))."""
    d = Decimal(repr(quantile))
    den = 10 ** max(0, -d.as_tuple().exponent)
    return int(d * den), den


def purchase_counts(clean: DataFrame) -> DataFrame:
    """Clean purchases per customer."""
    return clean.groupBy("customer_id").agg(F.count(F.lit(1)).alias("purchases"))


def flag_heavy_users(counts: DataFrame, quantile: float = 0.8, min_purchases: int | None = None) -> DataFrame:
    """Add ``threshold`` and ``is_heavy = purchases >= threshold`` to per-customer counts.

    The threshold is the exact ``quantile`` of customer purchase counts, or
    ``min_purchases`` when given.  It is a single row, joined to every customer
    by broadcast.
    """
    if min_purchases is not None:
        threshold = counts.sparkSession.range(1).select(F.lit(min_purchases).cast("long").alias("threshold"))
    else:
        threshold = purchase_count_threshold(counts, quantile)
    return counts.crossJoin(F.broadcast(threshold)).withColumn(
        "is_heavy", F.col("purchases") >= F.col("threshold")
    )


def per_customer_means(clean: DataFrame) -> DataFrame:
    """Per customer: purchases, avg_gmv, avg_tickets and return_rate (NULL has_return left out)."""
    return clean.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        (F.sum("gmv").cast("double") / F.count(F.lit(1))).alias("avg_gmv"),
        F.avg("tickets").alias("avg_tickets"),
        F.avg(_return_flag()).alias("return_rate"),
    )


def with_segment(customers: DataFrame, segments: DataFrame | None = None) -> DataFrame:
    """Attach ``segment``: from a (customer_id, segment) table, or the stand-in ``customer_id mod 8``."""
    if segments is None:
        return customers.withColumn("segment", stand_in_segment("customer_id"))
    return customers.join(segments.select("customer_id", "segment"), "customer_id")


def segment_profile(customers: DataFrame) -> DataFrame:
    """Per segment: customers, mean and median of customer avg_gmv, mean avg_tickets and return_rate.

    Averaging is per customer first, then across customers; the median averages
    the middle two values for an even count, found by ``exact_percentiles`` so
    that no task holds a whole segment.  Figures are rounded half up to two
    decimals.  Input: one row per customer with ``segment``, ``avg_gmv``,
    ``avg_tickets`` and ``return_rate``.
    """
    means = customers.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("avg_gmv").alias("avg_gmv"),
        F.avg("avg_tickets").alias("avg_tickets"),
        F.avg("return_rate").alias("return_rate"),
    )
    medians = exact_percentiles(customers, "avg_gmv", [0.5], by="segment").select(
        "segment", F.col("percentiles")[0].alias("median_gmv")
    )
    return means.join(medians, "segment", "left").select(
        F.col("segment").cast("int"),
        "customers",
        round_half_up("avg_gmv", 2).alias("avg_gmv"),
        round_half_up("median_gmv", 2).alias("median_gmv"),
        round_half_up("avg_tickets", 2).alias("avg_tickets"),
        round_half_up("return_rate", 2).alias("return_rate"),
    )


def describe_segments(customers: DataFrame) -> DataFrame:
    """Each segment's three-part label: spend level, frequency or party size, one-way or round trip.

    Segment means of the customer features are compared with the customer
    terciles (linear interpolation at 1/3 and 2/3): spend is ``low`` up to the
    lower tercile of avg_gmv and ``high`` above the upper one.  A segment buys
    ``many tickets`` when its mean avg_tickets is above that feature's upper
    tercile, else ``high frequency`` when its mean purchase count is, else
    ``moderate frequency``.  A mean return rate of at least 0.5 is a ``round
    trip`` segment.  The terciles are exact (``exact_percentiles``, bounded
    memory) and form one row, broadcast to the segments.
    """
    features = ("avg_gmv", "avg_tickets", "purchases")
    long_form = customers.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in features])
        ).alias("f")
    ).select("f.feature", "f.value")
    per_feature = exact_percentiles(long_form, "value", [1.0 / 3.0, 2.0 / 3.0], by="feature")
    terciles = per_feature.groupBy().pivot("feature", list(features)).agg(F.first("percentiles")).select(
        *[F.col(c).alias(f"{c}_q") for c in features]
    )
    means = customers.groupBy("segment").agg(
        F.avg("avg_gmv").alias("m_gmv"),
        F.avg("avg_tickets").alias("m_tickets"),
        F.avg("purchases").alias("m_purchases"),
        F.avg("return_rate").alias("m_return"),
    )
    spend = (
        F.when(F.col("m_gmv") <= F.col("avg_gmv_q")[0], "low")
        .when(F.col("m_gmv") > F.col("avg_gmv_q")[1], "high")
        .otherwise("mid")
    )
    frequency = (
        F.when(F.col("m_tickets") > F.col("avg_tickets_q")[1], "many tickets")
        .when(F.col("m_purchases") > F.col("purchases_q")[1], "high frequency")
        .otherwise("moderate frequency")
    )
    trip = F.when(F.col("m_return") >= 0.5, "round trip").otherwise("one-way")
    return means.crossJoin(F.broadcast(terciles)).select(
        F.col("segment").cast("int"),
        F.concat(spend, F.lit(" spend, "), frequency, F.lit(", "), trip).alias("label"),
    )


def heavy_users_by_segment(flags: DataFrame) -> DataFrame:
    """Per segment: customers, heavy customers, purchases and the share of purchases by heavy customers.

    Input: one row per customer with ``segment``, ``purchases`` and ``is_heavy``.
    """
    return flags.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if("is_heavy").alias("heavy_customers"),
        F.sum("purchases").cast("long").alias("purchases"),
        (F.sum(F.when(F.col("is_heavy"), F.col("purchases")).otherwise(0)) / F.sum("purchases")).alias(
            "heavy_purchase_ratio"
        ),
    )


def approx_heavy_threshold(counts: DataFrame, quantile: float = 0.8, accuracy: int = 10000) -> DataFrame:
    """Exact customer count and an approximate ``quantile`` of purchase counts (rank error about 1/accuracy).

    One pass with a mergeable quantile summary; nothing is sorted or held whole.
    """
    return counts.agg(
        F.count(F.lit(1)).alias("customers"),
        F.percentile_approx("purchases", quantile, accuracy).cast("long").alias("threshold"),
    )


def approx_segment_median_gmv(customers: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per segment: exact customer count and an approximate median of customer avg_gmv."""
    return customers.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.percentile_approx("avg_gmv", 0.5, accuracy).alias("approx_median_gmv"),
    )


# ---------------------------------------------------------------- reference SQL

# Customer purchase counts, the exact 80th-percentile threshold and the heavy flag.
HEAVY_FLAGS_SQL = (
    CLEAN_PURCHASES_SQL
    + """,
counts AS (SELECT customer_id, count(*) AS purchases FROM clean GROUP BY customer_id),
hist AS (SELECT purchases, count(*) AS n FROM counts GROUP BY purchases),
cumulative AS (
    SELECT purchases, sum(n) OVER (ORDER BY purchases) AS cum, sum(n) OVER () AS total FROM hist),
threshold AS (SELECT min(purchases) AS threshold FROM cumulative WHERE cum >= 0.8 * total),
flags AS (
    SELECT customer_id, purchases, threshold, purchases >= threshold AS is_heavy
    FROM counts CROSS JOIN threshold)"""
)

CUSTOMER_FEATURES_SQL = (
    "WITH "
    + CLEAN_PURCHASES_SQL
    + """
SELECT customer_id, count(*) AS purchases,
       CAST(sum(gmv) AS DOUBLE) / count(*) AS avg_gmv,
       avg(tickets) AS avg_tickets,
       avg(CAST(has_return AS INTEGER)) AS return_rate,
       avg(hour(purchased_at)) AS avg_hour
FROM clean GROUP BY customer_id"""
)

FLAG_HEAVY_USERS_SQL = "WITH " + HEAVY_FLAGS_SQL + "\nSELECT customer_id, purchases, threshold, is_heavy FROM flags"

SEGMENT_PROFILE_SQL = (
    "WITH "
    + CLEAN_PURCHASES_SQL
    + f""",
per_customer AS (
    SELECT customer_id, CAST(customer_id % 8 AS INTEGER) AS segment,
           CAST(sum(gmv) AS DOUBLE) / count(*) AS avg_gmv, avg(tickets) AS avg_tickets,
           avg(CAST(has_return AS INTEGER)) AS return_rate
    FROM clean GROUP BY customer_id),
seg AS (
    SELECT segment, count(*) AS customers, avg(avg_gmv) AS avg_gmv, median(avg_gmv) AS median_gmv,
           avg(avg_tickets) AS avg_tickets, avg(return_rate) AS return_rate
    FROM per_customer GROUP BY segment)
SELECT segment, customers, {round_half_up_sql('avg_gmv', 2)} AS avg_gmv,
       {round_half_up_sql('median_gmv', 2)} AS median_gmv,
       {round_half_up_sql('avg_tickets', 2)} AS avg_tickets,
       {round_half_up_sql('return_rate', 2)} AS return_rate
FROM seg"""
)

# Segment labels from the stand-in segments, as common table expressions over ``clean``.
SEGMENT_LABELS_CTE_SQL = """
per_customer AS (
    SELECT customer_id, CAST(customer_id % 8 AS INTEGER) AS segment, count(*) AS purchases,
           CAST(sum(gmv) AS DOUBLE) / count(*) AS avg_gmv, avg(tickets) AS avg_tickets,
           avg(CAST(has_return AS INTEGER)) AS return_rate
    FROM clean GROUP BY customer_id),
q AS (
    SELECT quantile_cont(avg_gmv, 1/3) AS g1, quantile_cont(avg_gmv, 2/3) AS g2,
           quantile_cont(avg_tickets, 2/3) AS t2, quantile_cont(purchases, 2/3) AS p2
    FROM per_customer),
m AS (
    SELECT segment, avg(avg_gmv) AS mg, avg(avg_tickets) AS mt, avg(purchases) AS mp,
           avg(return_rate) AS mr
    FROM per_customer GROUP BY segment),
labels AS (
    SELECT segment,
           CASE WHEN mg <= g1 THEN 'low' WHEN mg > g2 THEN 'high' ELSE 'mid' END || ' spend, ' ||
           CASE WHEN mt > t2 THEN 'many tickets' WHEN mp > p2 THEN 'high frequency'
                ELSE 'moderate frequency' END || ', ' ||
           CASE WHEN mr >= 0.5 THEN 'round trip' ELSE 'one-way' END AS label
    FROM m CROSS JOIN q)"""

DESCRIBE_SEGMENTS_SQL = "WITH " + CLEAN_PURCHASES_SQL + "," + SEGMENT_LABELS_CTE_SQL + "\nSELECT segment, label FROM labels"

HEAVY_USERS_BY_SEGMENT_SQL = (
    "WITH "
    + HEAVY_FLAGS_SQL
    + """
SELECT CAST(customer_id % 8 AS INTEGER) AS segment, count(*) AS customers,
       count(*) FILTER (WHERE is_heavy) AS heavy_customers, sum(purchases)::BIGINT AS purchases,
       sum(CASE WHEN is_heavy THEN purchases ELSE 0 END) / sum(purchases) AS heavy_purchase_ratio
FROM flags GROUP BY 1"""
)
