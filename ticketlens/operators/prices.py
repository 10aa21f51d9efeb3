"""Price sensitivity: how strongly a route's ticket sales move with its price."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.cleaning import CLEAN_PURCHASES_SQL

PRICE_INPUTS = ("purchased_at", "origin", "destination", "tickets", "gmv", "has_return")
FEWEST_WEEKS = 3


def price_sensitivity(clean: DataFrame) -> DataFrame:
    """Per route: weeks with sales, mean price, and the elasticity of tickets to the price.

    The elasticity is the slope of ln(tickets) against ln(price) over the route's weeks (Monday to Sunday),
    each weighing the same: at -1, one per cent more in price goes with one per cent fewer tickets.
    Purchases with a return leg are left out, since the leg raises the price.  It is NULL with fewer than
    three weeks or without two different prices.  The slope comes from sums that combine map-side, and
    purchases are reduced to one row a week first, so popular routes weigh on no single task.
    """
    weekly = clean.where("has_return = false").groupBy("route", F.date_trunc("week", "purchased_at").alias("week")).agg(
        F.sum("tickets").alias("tickets"), F.sum("gmv").alias("gmv")).where("tickets > 0 AND gmv > 0")
    price = F.col("gmv").cast("double") / F.col("tickets")
    # Compared as decimals, equal prices are equal whatever the amounts they come from.
    exact = F.col("gmv").cast("decimal(28,2)") / F.col("tickets").cast("decimal(10,0)")
    fitted = weekly.groupBy("route").agg(
        F.count(F.lit(1)).alias("weeks"), (F.sum("gmv").cast("double") / F.sum("tickets")).alias("avg_price"),
        F.regr_slope(F.log(F.col("tickets").cast("double")), F.log(price)).alias("_slope"), (F.min(exact) < F.max(exact)).alias("_varies"))
    usable = F.col("_varies") & (F.col("weeks") >= FEWEST_WEEKS)
    return fitted.select("route", "weeks", "avg_price", F.when(usable, F.round("_slope", 4)).alias("elasticity"))


PRICE_SENSITIVITY_SQL = (
    "WITH " + CLEAN_PURCHASES_SQL + f""",
weekly AS (SELECT route, date_trunc('week', purchased_at) AS week, sum(tickets) AS tickets, sum(gmv) AS gmv
           FROM clean WHERE has_return = FALSE GROUP BY 1, 2 HAVING sum(tickets) > 0 AND sum(gmv) > 0)
SELECT route, count(*) AS weeks, sum(gmv)::DOUBLE / sum(tickets) AS avg_price,
       CASE WHEN count(*) >= {FEWEST_WEEKS} AND max(gmv::DOUBLE / tickets) > min(gmv::DOUBLE / tickets) * (1 + 1e-12)
            THEN round(regr_slope(ln(tickets), ln(gmv::DOUBLE / tickets)), 4) END AS elasticity
FROM weekly GROUP BY route"""
)
