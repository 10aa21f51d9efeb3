"""Route reach and route affinity: which routes the same customers buy.

Affinity works on distinct (customer, route) pairs.  Reducing to that set first
is what makes the count right (a route bought many times counts once) and what
bounds the self-join: each customer contributes at most R·(R−1)/2 route pairs
for the R distinct routes they bought, however many purchases they made, and
the pair counts are combined map-side before the pair-keyed shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.cleaning import CLEAN_PURCHASES_SQL, hour_of_day
from ticketlens.functions.formatting import round_half_up, round_half_up_sql


def route_customer_counts(clean: DataFrame) -> DataFrame:
    """Per route: distinct customers, purchases and tickets.

    Distinct customers are counted over the distinct (route, customer) set, so
    the de-duplication is a shuffle with map-side combining rather than a
    per-route set held in one task.
    """
    per_pair = clean.groupBy("route", "customer_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("tickets").alias("tickets")
    )
    return per_pair.groupBy("route").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("purchases").cast("long").alias("purchases"),
        F.sum("tickets").cast("long").alias("tickets"),
    )


def route_pairs(clean: DataFrame, min_customers: int = 1) -> DataFrame:
    """All pairs ``route < related_route`` (binary order) with at least ``min_customers`` common customers.

    ``customers`` counts customers who bought both; ``association_pct = 100 ×
    customers / customers of route``, rounded half up to one decimal.
    """
    bought = clean.select("customer_id", "route").distinct()
    left = bought.alias("a")
    right = bought.alias("b")
    pairs = (
        left.join(right, F.col("a.customer_id") == F.col("b.customer_id"))
        .where(F.col("a.route") < F.col("b.route"))
        .groupBy(F.col("a.route").alias("route"), F.col("b.route").alias("related_route"))
        .agg(F.count(F.lit(1)).alias("customers"))
        .where(F.col("customers") >= min_customers)
    )
    reach = bought.groupBy("route").agg(F.count(F.lit(1)).alias("route_customers"))
    return pairs.join(reach, "route").select(
        "route",
        "related_route",
        "customers",
        round_half_up(F.lit(100.0) * F.col("customers") / F.col("route_customers"), 1).alias("association_pct"),
    )


def top_route_pairs(pairs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` pairs with most common customers, ties by route then related_route.

    Ordering is by count, never by percentage.  ``orderBy().limit()`` plans as a
    per-partition top-k followed by one merge of at most k rows per partition.
    """
    return pairs.orderBy(F.desc("customers"), F.asc("route"), F.asc("related_route")).limit(k)


# Theta sketches with 2^14 nominal entries: exact below 16,384 distinct values per group and
# about 0.8% relative standard error above, so 5% is more than six standard errors.
THETA_LG_ENTRIES = 14


def approx_distinct(col: str, lg_entries: int = THETA_LG_ENTRIES):
    """Approximate distinct count of ``col`` from a mergeable theta sketch (exact for small groups)."""
    return F.theta_sketch_estimate(F.theta_sketch_agg(col, lg_entries)).cast("long")


def approx_route_customers(clean: DataFrame, lg_entries: int = THETA_LG_ENTRIES) -> DataFrame:
    """Per route: exact purchases and sketch-estimated distinct customers.

    The sketches are built map-side and merged, so no task holds a route's
    customer set; a sketch never exceeds 2^lg_entries entries.
    """
    return clean.groupBy("route").agg(
        F.count(F.lit(1)).alias("purchases"),
        approx_distinct("customer_id", lg_entries).alias("approx_customers"),
    )


def approx_distinct_customers_by_hour(clean: DataFrame, lg_entries: int = THETA_LG_ENTRIES) -> DataFrame:
    """Per hour of day: exact purchases and sketch-estimated distinct buyers."""
    return (
        clean.withColumn("hour", hour_of_day("purchased_at"))
        .groupBy("hour")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            approx_distinct("customer_id", lg_entries).alias("approx_customers"),
        )
    )


# ---------------------------------------------------------------- reference SQL

ROUTE_CUSTOMER_COUNTS_SQL = (
    "WITH "
    + CLEAN_PURCHASES_SQL
    + """
SELECT route, count(DISTINCT customer_id) AS customers, count(*) AS purchases,
       sum(tickets)::BIGINT AS tickets
FROM clean GROUP BY route"""
)

ROUTE_PAIRS_SQL_BODY = (
    CLEAN_PURCHASES_SQL
    + f""",
bought AS (SELECT DISTINCT customer_id, route FROM clean),
reach AS (SELECT route, count(*) AS route_customers FROM bought GROUP BY route),
pairs AS (
    SELECT a.route, b.route AS related_route, count(*) AS customers
    FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.route < b.route
    GROUP BY a.route, b.route),
scored_pairs AS (
    SELECT p.route, p.related_route, p.customers,
           {round_half_up_sql('CAST(100.0 AS DOUBLE) * p.customers / r.route_customers', 1)} AS association_pct
    FROM pairs p JOIN reach r USING (route))"""
)

ROUTE_PAIRS_SQL = "WITH " + ROUTE_PAIRS_SQL_BODY + "\nSELECT * FROM scored_pairs"

TOP_ROUTE_PAIRS_SQL = (
    "WITH " + ROUTE_PAIRS_SQL_BODY + "\nSELECT * FROM scored_pairs ORDER BY customers DESC, route, related_route LIMIT 20"
)
