"""How likely a customer is to buy again within 30 days, learned from what earlier customers in the same position did."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.cleaning import is_valid

WINDOW_DAYS = 30
ACTIVE_DAYS = 180
LESSONS = 6  # past windows to learn from
PRIOR = 20.0  # a position seen this often counts as much as the average of all customers
POSITION = ["recency", "activity", "span"]


def customer_days(raw: DataFrame) -> DataFrame:
    """(customer_id, days): the different days with a valid purchase; repeated deliveries vanish here.

    A list never grows beyond the days of the calendar, however active the account.
    """
    return raw.where(is_valid()).groupBy("customer_id").agg(F.collect_set(F.to_date("purchased_at")).alias("days"))


def positions(customers: DataFrame, cutoffs: list[dt.date]) -> DataFrame:
    """Each customer's position at each cutoff, from days before it alone, and whether they bought in the 30 days from it on.

    A position is the time since the last purchase, the number of days with purchases in the last half
    year, and the time since the first purchase, each in steps that double.  All of it comes from the
    customer's own row, so no cutoff moves any data.
    """
    dated = customers.select("customer_id", "days", F.explode(F.array(*map(F.lit, cutoffs))).alias("cutoff"))
    ago = dated.select("cutoff", "customer_id", F.transform("days", lambda day: F.datediff("cutoff", day)).alias("_ago"))
    found = ago.select(
        "cutoff", "customer_id", F.filter("_ago", lambda n: n > 0).alias("_before"),
        F.exists("_ago", lambda n: (n <= 0) & (n > -WINDOW_DAYS)).alias("bought")).where(F.size("_before") > 0)
    level = lambda c: F.floor(F.log2(c)).cast("int")
    active = F.size(F.filter("_before", lambda n: n <= ACTIVE_DAYS))
    return found.select(
        "cutoff", "customer_id", level(F.array_min("_before")).alias("recency"), level(active + 1).alias("activity"), level(F.array_max("_before")).alias("span"), "bought")


def learn(customers: DataFrame, cutoff: dt.date, lessons: int = LESSONS) -> DataFrame:
    """The model: per position how many customers were in it and bought, over windows that end by ``cutoff``.

    The last row, without a position, counts all customers.  Counts are whole numbers, so the order of
    rows doesn't matter; there are at most a few thousand positions.
    """
    past = positions(customers, [cutoff - dt.timedelta(days=WINDOW_DAYS * i) for i in range(1, lessons + 1)])
    figures = [F.count(F.lit(1)).alias("customers"), F.count_if("bought").alias("buyers")]
    everyone = past.agg(*figures).select(*[F.lit(None).cast("int").alias(c) for c in POSITION], "customers", "buyers")
    return past.groupBy(*POSITION).agg(*figures).unionByName(everyone)


def likelihoods(customers: DataFrame, model: DataFrame, cutoff: dt.date) -> DataFrame:
    """(customer_id, likelihood, bought) of every customer with a purchase before ``cutoff``.

    Rare positions lean towards the average of all customers.
    """
    average = model.where("recency IS NULL").select(F.coalesce(F.try_divide("buyers", "customers"), F.lit(0.0)).alias("_average"))
    known = model.where("recency IS NOT NULL")
    share = (F.coalesce("buyers", F.lit(0)) + PRIOR * F.col("_average")) / (F.coalesce("customers", F.lit(0)) + PRIOR)
    return positions(customers, [cutoff]).join(F.broadcast(known), POSITION, "left").crossJoin(F.broadcast(average)).select(
        "customer_id", share.alias("likelihood"), "bought")
