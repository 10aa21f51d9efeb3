"""Distinct customers of any range of days, from stored summaries of single days and months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.cleaning import is_valid
from ticketlens.operators.affinity import THETA_LG_ENTRIES


def daily_summaries(raw: DataFrame, lg_entries: int = THETA_LG_ENTRIES) -> DataFrame:
    """Per day a theta sketch of its customers (first_day, monthly, customers), at most 2^lg_entries entries each.

    A sketch counts equal values once, so repeated deliveries need no shuffle of their own.
    """
    return raw.where(is_valid()).groupBy(F.to_date("purchased_at").alias("first_day")).agg(
        F.lit(False).alias("monthly"), F.theta_sketch_agg("customer_id", lg_entries).alias("customers"))


def monthly_summaries(days: DataFrame, lg_entries: int = THETA_LG_ENTRIES) -> DataFrame:
    """The sketches of whole months, merged from those of their days."""
    return days.groupBy(F.trunc("first_day", "month").alias("first_day")).agg(
        F.lit(True).alias("monthly"), F.theta_union_agg("customers", lg_entries).alias("customers"))


def customers_in_ranges(ranges: DataFrame, summaries: DataFrame, lg_entries: int = THETA_LG_ENTRIES) -> DataFrame:
    """(first_day, last_day, approx_customers) of each range of days, both ends included.

    A range reads one summary for each whole month in it and one for each other day, so at most 60
    days however long it is.  The estimate has a standard error of about 0.8%, and is exact for few customers.
    """
    def parts(month: F.Column) -> F.Column:
        """One month of a range: itself if it lies in the range as a whole, else its days there."""
        end = F.last_day(month)
        days = F.sequence(F.greatest(month, F.col("first_day")), F.least(end, F.col("last_day")))
        return F.when((month >= F.col("first_day")) & (end <= F.col("last_day")), F.array(F.struct(F.lit(True).alias("monthly"), month.alias("day")))).otherwise(
            F.transform(days, lambda d: F.struct(F.lit(False).alias("monthly"), d.alias("day"))))

    months = F.sequence(F.trunc("first_day", "month"), F.trunc("last_day", "month"), F.expr("INTERVAL 1 MONTH"))
    wanted = ranges.select("first_day", "last_day", F.explode(F.flatten(F.transform(months, parts))).alias("part"))
    stored = summaries.select("monthly", F.col("first_day").alias("day"), "customers")
    found = wanted.select("first_day", "last_day", "part.*").join(stored, ["monthly", "day"], "left")
    merged = found.groupBy("first_day", "last_day").agg(F.theta_union_agg("customers", lg_entries).alias("customers"))
    return merged.select("first_day", "last_day", F.theta_sketch_estimate("customers").cast("long").alias("approx_customers"))


def month_ranges(days: DataFrame) -> DataFrame:
    """All ranges of whole months between the first and the last day with a summary."""
    span = days.agg(F.trunc(F.min("first_day"), "month").alias("_from"), F.trunc(F.max("first_day"), "month").alias("_to"))
    firsts = span.where("_from IS NOT NULL").select("_to", F.explode(F.expr("sequence(_from, _to, INTERVAL 1 MONTH)")).alias("first_day"))
    return firsts.select("first_day", F.explode(F.expr("sequence(first_day, _to, INTERVAL 1 MONTH)")).alias("_month")).select(
        "first_day", F.last_day("_month").alias("last_day"))
