"""Daily ticket demand per route for the coming weeks, by exponential smoothing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON = 28
HALF_LIFE_DAYS = 60
WEIGHT_SCALE = 1_000_000


def daily_demand(clean: DataFrame) -> DataFrame:
    """Tickets per route and day."""
    return clean.groupBy("route", F.to_date("purchased_at").alias("day")).agg(F.sum("tickets").alias("tickets"))


def demand_forecast(daily: DataFrame, horizon: int = HORIZON, half_life: float = HALF_LIFE_DAYS) -> DataFrame:
    """Per route and day, a forecast for the last ``horizon`` known days (made without them) and for the next ones.

    A route's level is the mean of its daily tickets, days without a purchase as 0, where a day counts
    half as much as one ``half_life`` days later.  The level times the weekday's share of all routes' demand
    is the forecast; single routes sell too little to have a week pattern of their own.  Smoothed sums are
    plain weighted sums, so one pass over the days gives them for both starting points at once.  Weights
    are whole numbers, which makes the result independent of the order of rows.

    ``tickets`` is the demand on known days, ``last_week_tickets`` that of the same weekday in the last week
    the forecast may use.  Input: ``daily_demand``.
    """
    starts = {"test": F.date_sub("_end", horizon), "next": F.col("_end")}  # the last day each forecast may use

    def weight(age: F.Column) -> F.Column:
        return F.round(F.lit(WEIGHT_SCALE) * F.pow(F.lit(0.5), age / half_life)).cast("long")

    def all_weights(start: F.Column) -> F.Column:
        ages = F.sequence(F.lit(0), F.greatest(F.datediff(start, "_begin"), F.lit(0)))
        return F.aggregate(ages, F.lit(0).cast("long"), lambda total, age: total + weight(age))

    span = daily.agg(F.max("day").alias("_end"), F.min("day").alias("_begin")).select(
        "_end", *[all_weights(start).alias(f"_{name}_days") for name, start in starts.items()])
    dated = daily.crossJoin(F.broadcast(span))

    def smoothed(start: F.Column) -> F.Column:
        age = F.datediff(start, "day")
        return F.coalesce(F.sum(F.when(age >= 0, F.col("tickets") * weight(age))), F.lit(0))

    sums = [smoothed(start).alias(name) for name, start in starts.items()]
    recent = F.struct("day", "tickets")
    routes = dated.groupBy("route", "_end", *[f"_{name}_days" for name in starts]).agg(
        *sums, F.map_from_entries(F.collect_list(F.when(F.col("day") > F.date_sub("_end", horizon + 7), recent))).alias("_recent"))
    week = dated.groupBy(F.weekday("day").alias("_weekday")).agg(*sums)
    shares = week.agg(*[
        F.map_from_entries(F.collect_list(F.struct("_weekday", F.col(name).cast("double")))).alias(f"_{name}_week") for name in starts],
        *[F.sum(name).cast("double").alias(f"_{name}_all") for name in starts])

    def rows(name: str) -> F.Column:
        start = starts[name]
        level = F.col(name) / F.col(f"_{name}_days")
        return F.transform(F.sequence(F.lit(1), F.lit(horizon)), lambda ahead: F.struct(
            F.date_add(start, ahead).alias("sale_date"), F.date_add(start, ahead - 7 * F.ceil(ahead / 7).cast("int")).alias("_week_before"),
            F.coalesce(level * 7 * F.coalesce(F.try_element_at(f"_{name}_week", F.weekday(F.date_add(start, ahead))), F.lit(0.0)) / F.nullif(F.col(f"_{name}_all"), F.lit(0.0)),
                       F.lit(0.0)).alias("forecast_tickets")))

    def sold(day: str) -> F.Column:
        return F.coalesce(F.try_element_at("_recent", F.col(day)), F.lit(0))

    spread = routes.crossJoin(F.broadcast(shares)).select("route", "_end", "_recent", F.explode(F.concat(rows("test"), rows("next"))).alias("f")).select("route", "_end", "_recent", "f.*")
    return spread.select(
        "route", "sale_date", F.when(F.col("sale_date") <= F.col("_end"), sold("sale_date")).alias("tickets"),
        sold("_week_before").alias("last_week_tickets"), "forecast_tickets")
