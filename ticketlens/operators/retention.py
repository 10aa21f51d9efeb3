"""Customer retention: a survival curve by month of first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions.cleaning import CLEAN_PURCHASES_SQL, is_valid

QUIET_MONTHS = 6


def customer_months(raw: DataFrame) -> DataFrame:
    """Distinct (customer_id, month) with a valid purchase; months are counted from year 0."""
    month = (F.year("purchased_at") * 12 + F.month("purchased_at") - 1).alias("month")
    return raw.where(is_valid()).select("customer_id", month).distinct()


def retention_table(months: DataFrame, quiet: int = QUIET_MONTHS) -> DataFrame:
    """Per cohort and month since the first purchase: customers at risk, active and lost, and the share that survives.

    A customer is lost in the first month that ``quiet`` months without a purchase follow; what comes
    later is ignored.  A month counts while it can be judged, that is while ``quiet`` known months follow
    it, so customers of young cohorts leave the risk set without counting as lost.  Cohort ``all`` takes
    the cohorts together.  Customers are reduced to counts per cohort and month before anything is
    accumulated, so what follows handles at most (months x months) rows.
    """
    by_month = Window.partitionBy("customer_id").orderBy("month")
    whole = Window.partitionBy("customer_id")
    upcoming = F.lead("month").over(by_month)
    last = months.agg(F.max("month").alias("_last"))
    known = months.crossJoin(F.broadcast(last)).withColumn("_next", upcoming).withColumn("_first", F.min("month").over(whole))
    judged = F.col("month") + quiet <= F.col("_last")
    leaves = judged & (F.coalesce("_next", F.lit(10**6)) > F.col("month") + quiet)
    lost = known.withColumn("_left", F.min(F.when(leaves, F.col("month"))).over(whole))
    counted = lost.where(judged & (F.col("month") <= F.coalesce("_left", F.lit(10**6)))).groupBy(
        "_first", "_last", (F.col("month") - F.col("_first")).alias("months_later")).agg(
        F.count(F.lit(1)).alias("active"), F.count_if(F.col("month") == F.col("_left")).alias("lost"))

    # Every month that can be judged has a row, also without a purchase; month 0 holds the whole cohort.
    cohorts = counted.where("months_later = 0").select(
        "_first", F.col("active").alias("_size"), F.explode(F.sequence(F.lit(0), F.col("_last") - quiet - F.col("_first"))).alias("months_later"))
    earlier = Window.partitionBy("_first").orderBy("months_later").rowsBetween(Window.unboundedPreceding, -1)
    rows = cohorts.join(counted.drop("_last"), ["_first", "months_later"], "left").fillna(0, ["active", "lost"])
    rows = rows.withColumn("at_risk", F.col("_size") - F.coalesce(F.sum("lost").over(earlier), F.lit(0)))
    name = F.format_string("%04d-%02d", F.expr("_first div 12"), F.col("_first") % 12 + 1)
    both = rows.select(F.explode(F.array(name, F.lit("all"))).alias("cohort"), "months_later", "at_risk", "active", "lost")
    summed = both.groupBy("cohort", "months_later").agg(*[F.sum(c).cast("long").alias(c) for c in ("at_risk", "active", "lost")])
    upto = Window.partitionBy("cohort").orderBy("months_later").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return summed.where("at_risk > 0").withColumn("months_later", F.col("months_later").cast("int")).withColumn(
        "survival", F.product(F.lit(1.0) - F.col("lost") / F.col("at_risk")).over(upto))


RETENTION_SQL = (
    "WITH " + CLEAN_PURCHASES_SQL + f""",
m AS (SELECT DISTINCT customer_id, year(purchased_at) * 12 + month(purchased_at) - 1 AS month FROM clean),
e AS (SELECT max(month) AS last FROM m),
c AS (SELECT customer_id, min(month) AS first FROM m GROUP BY 1),
quiet AS (SELECT customer_id, min(month) AS gone FROM m, e
          WHERE month + {QUIET_MONTHS} <= last AND NOT EXISTS (
              FROM m AS n WHERE n.customer_id = m.customer_id AND n.month BETWEEN m.month + 1 AND m.month + {QUIET_MONTHS}) GROUP BY 1),
risk AS (SELECT c.customer_id, first, k.k, gone, EXISTS (FROM m WHERE m.customer_id = c.customer_id AND m.month = first + k.k) AS bought
         FROM c CROSS JOIN e CROSS JOIN range(0, 600) k(k) LEFT JOIN quiet USING (customer_id)
         WHERE first + k.k + {QUIET_MONTHS} <= last AND (gone IS NULL OR first + k.k <= gone)),
named AS (SELECT printf('%04d-%02d', first // 12, first % 12 + 1) AS cohort, * FROM risk UNION ALL SELECT 'all', * FROM risk),
counts AS (SELECT cohort, CAST(k AS INTEGER) AS months_later, count(*) AS at_risk, count(*) FILTER (bought) AS active,
                  count(*) FILTER (gone = first + k) AS lost FROM named GROUP BY cohort, k)
SELECT *, product(1 - lost / at_risk) OVER (PARTITION BY cohort ORDER BY months_later ROWS UNBOUNDED PRECEDING) AS survival FROM counts"""
)
