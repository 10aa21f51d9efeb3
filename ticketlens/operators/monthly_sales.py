"""Monthly sales in total and by channel, route and carrier, beside the year before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.cleaning import CLEAN_PURCHASES_SQL

LEVELS = ("channel", "route", "carrier")


def monthly_sales(clean: DataFrame) -> DataFrame:
    """Per month, level and name: purchases, tickets, gmv, distinct customers, and the gmv of the same month a year before.

    Purchases are summed per customer and combination first, so an account with very many purchases
    shrinks before it is counted at each level, and customers are counted without sets in memory.
    """
    month = F.trunc(F.to_date("purchased_at"), "month").alias("month")
    figures = {"purchases": F.sum("purchases"), "tickets": F.sum("tickets"), "gmv": F.sum("gmv")}
    combined = clean.groupBy(month, "customer_id", *LEVELS).agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("tickets").alias("tickets"), F.sum("gmv").alias("gmv"))
    levels = F.array(F.struct(F.lit("all").alias("level"), F.lit("all").alias("name")),
                     *[F.struct(F.lit(c).alias("level"), F.col(c).alias("name")) for c in LEVELS])
    keys = ["month", "level", "name"]
    per_customer = combined.select("month", "customer_id", F.explode(levels).alias("l"), *figures).select(
        "month", "l.*", "customer_id", *figures).groupBy(*keys, "customer_id").agg(*[c.alias(n) for n, c in figures.items()])
    sales = per_customer.groupBy(*keys).agg(*[c.alias(n) for n, c in figures.items()], F.count(F.lit(1)).alias("customers"))
    money = F.col("gmv").cast("double")
    # A year's rows meet the next year's by a key of their own, so that both sides come from one aggregation.
    both = sales.select(F.explode(F.array(F.struct("month", F.lit(True).alias("own")), F.struct(F.add_months("month", 12).alias("month"), F.lit(False).alias("own")))).alias("m"),
                        "level", "name", "purchases", "tickets", "customers", money.alias("gmv"))
    own = {c: F.max(F.when(F.col("m.own"), F.col(c))) for c in ("purchases", "tickets", "gmv", "customers")}
    return both.groupBy(F.col("m.month").alias("month"), "level", "name").agg(
        own["purchases"].cast("long").alias("purchases"), own["tickets"].cast("long").alias("tickets"), own["gmv"].alias("gmv"),
        own["customers"].alias("customers"), F.max(F.when(~F.col("m.own"), F.col("gmv"))).alias("gmv_year_before")).where("purchases IS NOT NULL")


MONTHLY_SALES_SQL = (
    "WITH " + CLEAN_PURCHASES_SQL + """,
rows_ AS (SELECT date_trunc('month', purchased_at)::DATE AS month, unnest([{'level': 'all', 'name': 'all'}, {'level': 'channel', 'name': channel},
              {'level': 'route', 'name': route}, {'level': 'carrier', 'name': carrier}]) AS l, * FROM clean),
sales AS (SELECT month, l.level AS level, l.name AS name, count(*) AS purchases, sum(tickets)::BIGINT AS tickets, sum(gmv)::DOUBLE AS gmv,
                 count(DISTINCT customer_id) AS customers FROM rows_ GROUP BY 1, 2, 3)
SELECT s.*, b.gmv AS gmv_year_before
FROM sales s LEFT JOIN sales b ON b.level = s.level AND b.name = s.name AND b.month = s.month - INTERVAL 12 MONTH"""
)
