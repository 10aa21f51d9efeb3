"""Jobs on customers, routes and carriers over time, each writing its tables under an output folder.

They start from the raw feed and return the paths they wrote.  What a job reads several times is
far smaller than the feed (routes bought, days, months) and is written to the shared folder once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions.cleaning import clean_purchases
from ticketlens.operators import customers, date_ranges, forecast, monthly_sales, next_routes, repurchase, retention, return_trips, share_shifts
from ticketlens.operators.segmentation import fit_segments
from ticketlens.session import materialize


def _write(df: DataFrame, path: str) -> str:
    df.write.mode("overwrite").parquet(path)
    return path


def next_route_job(raw: DataFrame, out_dir: str, k: int = next_routes.N_ROUTES) -> dict[str, str]:
    """Write up to ``k`` recommended routes of each customer, and the route associations behind them."""
    numbers = materialize(next_routes.route_numbers(raw), "route-numbers")
    customers = materialize(next_routes.customer_routes(raw, numbers), "customer-routes")
    related = materialize(next_routes.related_routes(customers), "related-routes")
    found = next_routes.with_names(next_routes.next_routes(customers, related, k), numbers, "route", "bought_route")
    return {
        "associations": _write(next_routes.route_associations(related, numbers), f"{out_dir}/route_associations"),
        "recommendations": _write(found.select("customer_id", "route_rank", "route", "bought_route", "association"), f"{out_dir}/next_routes"),
    }


def next_route_backtest_job(raw: DataFrame, out_dir: str, cutoff: dt.datetime = next_routes.BACKTEST_CUTOFF) -> dict[str, str]:
    """Recommend from purchases before ``cutoff`` alone; write who then bought a recommended route, and the hit rates."""
    limit = F.lit(cutoff).cast("timestamp_ntz")
    numbers = materialize(next_routes.route_numbers(raw), "route-numbers")
    before, after = (
        materialize(next_routes.customer_routes(raw.where(part), numbers), "customer-routes") for part in (F.col("purchased_at") < limit, F.col("purchased_at") >= limit))
    related = materialize(next_routes.related_routes(before), "related-routes")
    counted = materialize(next_routes.counted_customers(before, after), "counted-customers")
    hits = _write(next_routes.backtest_hits(counted, before, related, numbers), f"{out_dir}/hits")
    rates = _write(next_routes.hit_rates(raw.sparkSession.read.parquet(hits)), f"{out_dir}/hit_rates")
    return {"hits": hits, "rates": rates}


def separate_return_trips_job(raw: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the round trips that were bought as two single purchases."""
    clean = clean_purchases(raw, return_trips.TRIP_INPUTS)
    return {"trips": _write(return_trips.separate_returns(clean), f"{out_dir}/separate_returns")}


def customer_retention_job(raw: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the retention table by month of first purchase and overall."""
    months = materialize(retention.customer_months(raw), "customer-months")
    return {"retention": _write(retention.retention_table(months), f"{out_dir}/retention")}


def route_demand_forecast_job(raw: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the forecast of the last known weeks beside what was sold, and that of the weeks to come."""
    clean = clean_purchases(raw, ("purchased_at", "origin", "destination", "tickets"))
    daily = materialize(forecast.daily_demand(clean), "daily-demand")
    rows = materialize(forecast.demand_forecast(daily), "demand-forecast")
    return {"test": _write(rows.where("tickets IS NOT NULL"), f"{out_dir}/tested"), "next": _write(rows.where("tickets IS NULL"), f"{out_dir}/forecast")}


def carrier_share_shifts_job(raw: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the largest change in share of every carrier and route, and the list of those that shifted."""
    clean = clean_purchases(raw, ("purchased_at", "origin", "destination", "carrier"))
    daily = materialize(share_shifts.carrier_days(clean), "carrier-days")
    every = _write(share_shifts.share_shifts(daily), f"{out_dir}/largest_changes")
    shifted = raw.sparkSession.read.parquet(every).where("shifted")
    return {"changes": every, "shifted": _write(shifted, f"{out_dir}/shifted_carriers")}


def customer_summaries_job(raw: DataFrame, out_dir: str) -> dict[str, str]:
    """Write a summary of each day's customers, and of each month's, made from those."""
    days = _write(date_ranges.daily_summaries(raw), f"{out_dir}/summaries/days")
    months = _write(date_ranges.monthly_summaries(raw.sparkSession.read.parquet(days)), f"{out_dir}/summaries/months")
    return {"days": days, "months": months}


def monthly_sales_job(raw: DataFrame, out_dir: str) -> dict[str, str]:
    """Write monthly sales in total and by channel, route and carrier."""
    columns = ("customer_id", "purchased_at", "origin", "destination", "carrier", "channel", "tickets", "gmv")
    return {"sales": _write(monthly_sales.monthly_sales(clean_purchases(raw, columns)), f"{out_dir}/monthly_sales")}


def segment_migration_job(raw: DataFrame, out_dir: str, second_year: dt.datetime = dt.datetime(2025, 1, 1)) -> dict[str, str]:
    """Learn segments before ``second_year``; write each customer's segment before and after it, the model, and the moves between segments.

    The second segment is the one with the nearest centre, in the scaling and with the centres of the first year.
    """
    spark = raw.sparkSession
    clean = materialize(clean_purchases(raw, customers.FEATURE_INPUTS), "clean-purchases")
    limit = F.lit(second_year).cast("timestamp_ntz")
    first, second = (customers.customer_features(clean.where(part)) for part in (F.col("purchased_at") < limit, F.col("purchased_at") >= limit))
    first = materialize(first, "customer-features")
    model = fit_segments(first)
    model.save(spark, f"{out_dir}/model")
    old = model.assign(first).select("customer_id", F.col("segment").alias("from_segment"))
    new = model.assign(second).select("customer_id", F.col("segment").alias("to_segment"))
    members = _write(old.join(new, "customer_id"), f"{out_dir}/customers")
    moves = spark.read.parquet(members).groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))
    share = F.col("customers") / F.sum("customers").over(Window.partitionBy("from_segment"))
    return {"model": f"{out_dir}/model", "customers": members, "moves": _write(moves.withColumn("share", share), f"{out_dir}/moves")}


def repurchase_likelihood_job(raw: DataFrame, out_dir: str, cutoff: dt.date = dt.date(2025, 12, 2)) -> dict[str, str]:
    """Test the estimate on the 30 days from ``cutoff`` on; write it for the 30 days after the last purchase, and both models."""
    spark = raw.sparkSession
    days = materialize(repurchase.customer_days(raw), "customer-days")
    last = days.agg(F.max(F.array_max("days"))).first()[0] or cutoff
    paths = {}
    for name, start in {"tested": cutoff, "next": last + dt.timedelta(days=1)}.items():
        paths[f"{name}_model"] = _write(repurchase.learn(days, start), f"{out_dir}/{name}_model")
        paths[name] = _write(repurchase.likelihoods(days, spark.read.parquet(paths[f"{name}_model"]), start), f"{out_dir}/{name}")
    return paths
