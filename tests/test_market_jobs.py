"""Jobs on customers, routes and carriers over time: against SQL, plain loops and the laws they keep."""

import datetime as dt
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ticketlens.functions.cleaning import clean_purchases
from ticketlens.operators import date_ranges, forecast, journeys, monthly_sales, next_routes, prices, repurchase, retention, return_trips, samples, share_shifts
from ticketlens.plans import market_jobs, published, queries as q
from ticketlens.session import materialize, new_run_dir
from ticketlens.sources.tables import read_table
from ticketlens.streaming import feed, queries as streaming

from tests.helpers import compare
from tests.purchase_rows import frame, purchase
from tests.test_streaming import rows as sorted_rows, write_feed

SQL_CASES = {
    "next routes": (published.next_route_job, next_routes.NEXT_ROUTES_SQL),
    "next routes, backtest": (published.next_route_backtest_job, next_routes.NEXT_ROUTE_BACKTEST_SQL),
    "retention": (published.customer_retention_job, retention.RETENTION_SQL),
    "share shifts": (published.carrier_share_shifts_job, share_shifts.SHARE_SHIFTS_SQL),
    "monthly sales": (published.monthly_sales_job, monthly_sales.MONTHLY_SALES_SQL),
    "price sensitivity": (q.route_price_sensitivity, prices.PRICE_SENSITIVITY_SQL),
    "journeys": (streaming.streaming_customer_journeys, journeys.CUSTOMER_JOURNEYS_SQL),
}


@pytest.fixture(scope="module")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def clean(spark, small):
    return clean_purchases(read_table(spark, small, "purchases")).cache()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("case", SQL_CASES)
def test_matches_sql(spark, case, folder):
    query, sql = SQL_CASES[case]
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert compare(query(spark, data), sql, data) is None


def returns_by_hand(purchases):
    """(outbound_id, return_id) by going through each customer's purchases in order."""
    per_customer, found = defaultdict(list), set()
    for p in sorted(purchases, key=lambda p: (p.purchased_at, p.purchase_id)):
        if p.tickets > 0 and not p.has_return and p.origin != p.destination:
            per_customer[p.customer_id].append(p)
    for trips in per_customer.values():
        used = set()
        for i, out in enumerate(trips):
            if out.purchase_id in used:
                continue
            for back in trips[i + 1:]:
                if back.purchased_at - out.purchased_at > dt.timedelta(days=30):
                    break
                if back.purchase_id not in used and (back.origin, back.destination) == (out.destination, out.origin):
                    used.add(back.purchase_id)
                    found.add((out.purchase_id, back.purchase_id))
                    break
    return found


def test_return_trips(spark, clean):
    rng = random.Random(4)
    busy = [purchase(n, rng.choice([1, 2]), rng.randrange(24), *rng.choice(["AB", "BA", "AC", "CA", "AA"]), rng.choice("XY"), rng.choice([0, 1, 1, 2]), 10,
                     rng.choice([True, False, False, None]), day=int(400 * rng.random() ** 2)) for n in range(1500)]
    for rows in (clean, clean_purchases(frame(spark, busy))):
        found = return_trips.separate_returns(rows.repartition(5)).collect()
        assert {(r.outbound_id, r.return_id) for r in found} == returns_by_hand(rows.collect()) != set()
        assert len({i for r in found for i in (r.outbound_id, r.return_id)}) == 2 * len(found)
        assert all(0 <= r.days_between <= 30 for r in found)


def test_forecast_beats_last_week_and_sees_no_test_day(clean):
    daily = forecast.daily_demand(clean)
    rows = forecast.demand_forecast(daily).cache()
    end = clean.agg(F.max(F.to_date("purchased_at"))).first()[0]
    assert rows.count() == rows.select("route", "sale_date").distinct().count() == 56 * clean.select("route").distinct().count()
    assert rows.where(F.col("forecast_tickets").isNull() | (F.col("forecast_tickets") < 0)).count() == 0
    tested = rows.where("tickets IS NOT NULL")
    errors = tested.agg(F.sum(F.pow(F.col("forecast_tickets") - F.col("tickets"), 2)), F.sum(F.pow(F.col("last_week_tickets") - F.col("tickets"), 2))).first()
    assert errors[0] < 0.7 * errors[1]
    assert tested.agg(F.max("sale_date"), F.sum("tickets")).first() == (end, clean.where(F.to_date("purchased_at") > end - dt.timedelta(days=28)).agg(F.sum("tickets")).first()[0])
    # Other demand on the test days changes no test forecast.
    changed = daily.withColumn("tickets", F.when(F.col("day") > end - dt.timedelta(days=28), F.col("tickets") * 9).otherwise(F.col("tickets")))
    again = forecast.demand_forecast(changed).where("tickets IS NOT NULL")
    assert sorted_rows(again.select("route", "sale_date", "last_week_tickets", "forecast_tickets")) == sorted_rows(
        tested.select("route", "sale_date", "last_week_tickets", "forecast_tickets"))
    before = {(r.route, r.day): r.tickets for r in daily.collect()}
    for r in rows.sample(0.02, seed=1).collect():
        last = end - dt.timedelta(days=28) if r.tickets is not None else end
        day = r.sale_date
        while day > last:
            day -= dt.timedelta(days=7)
        assert r.last_week_tickets == before.get((r.route, day), 0)


def test_customers_of_any_range(spark, small, clean):
    paths = market_jobs.customer_summaries_job(read_table(spark, small, "purchases"), new_run_dir(spark, "summaries"))
    stored = spark.read.parquet(*paths.values())
    assert published.customers_by_date_range(spark, small).count() == 300
    rng = random.Random(8)
    first = dt.date(2023, 12, 20)
    wanted = [(first + dt.timedelta(days=a), first + dt.timedelta(days=a + rng.choice([0, 1, 30, 90, 400]))) for a in (rng.randrange(760) for _ in range(25))]
    found = date_ranges.customers_in_ranges(spark.createDataFrame(sorted(set(wanted)), "first_day date, last_day date"), stored).collect()
    assert len(found) == len(set(wanted))
    days = defaultdict(set)
    for r in clean.select(F.to_date("purchased_at").alias("d"), "customer_id").collect():
        days[r.d].add(r.customer_id)
    for r in found:
        exact = len(set().union(*[c for d, c in days.items() if r.first_day <= d <= r.last_day]))
        assert abs(r.approx_customers - exact) <= 0.05 * exact


def test_weighted_sample(clean):
    total = float(clean.agg(F.sum("gmv")).first()[0])
    everything = samples.weighted_sample(clean)
    assert everything.count() == clean.where("gmv > 0").count() and everything.where("estimated_gmv <> CAST(gmv AS DOUBLE)").count() == 0
    app = float(clean.where("channel = 'app'").agg(F.sum("gmv")).first()[0])
    sums, shares = [], []
    for seed in range(30):
        drawn = samples.weighted_sample(clean, k=300, seed=seed).collect()
        assert len({r.purchase_id for r in drawn}) == 300 and all(r.estimated_gmv >= float(r.gmv) for r in drawn)
        sums.append(sum(r.estimated_gmv for r in drawn))
        shares.append(sum(r.estimated_gmv for r in drawn if r.channel == "app"))
    assert sum(sums) / 30 == pytest.approx(total, rel=0.03) and sum(shares) / 30 == pytest.approx(app, rel=0.06)
    one, other = (sorted(r.purchase_id for r in samples.weighted_sample(df, k=300, seed=5).collect()) for df in (clean, clean.repartition(7).orderBy("gmv")))
    assert one == other


def test_planted_share_shift(spark):
    """A carrier that goes from one in ten purchases to half of them on day 60, and a route where nothing changes."""
    rng = random.Random(6)
    rows = []
    for n in range(6000):
        day, moving = rng.randrange(120), n % 2
        share = (0.5 if day >= 60 else 0.1) if moving else 0.3
        rows.append(purchase(n, n, 9, "A", "B" if moving else "C", "X" if rng.random() < share else rng.choice("YZ"), 1, 10, day=day))
    found = {(r.route, r.carrier): r for r in share_shifts.share_shifts(share_shifts.carrier_days(clean_purchases(frame(spark, rows)))).collect()}
    moved = found["A -> B", "X"]
    assert moved.shifted and abs((moved.last_old_day - dt.date(2024, 3, 4)).days - 59) <= 3
    assert moved.share_before == pytest.approx(0.1, abs=0.03) and moved.share_after == pytest.approx(0.5, abs=0.04)
    assert not any(r.shifted for (route, _), r in found.items() if route == "A -> C")


def test_journeys_do_not_depend_on_batches(spark, small):
    run = new_run_dir(spark, "journeys")
    chunks = write_feed(small, f"{run}/all")
    live = f"{run}/live".removeprefix("file:")
    os.makedirs(live)
    for i, chunk in enumerate([*reversed(chunks), chunks[2]]):  # newest first, one file twice, with stops in between
        os.symlink(chunk, f"{live}/chunk={i:03d}")
        if i in (1, 4, 6):
            out = feed.customer_journeys_stream(feed.read_feed(spark, f"{live}/*", max_files_per_trigger=1), f"{run}/out", f"{run}/checkpoints")
    found = feed.customer_journeys_table(spark, out)
    want = journeys.customer_journeys(clean_purchases(read_table(spark, small, "purchases")))
    assert sorted_rows(found) == sorted_rows(want.select(*found.columns))


def test_repurchase_likelihood(spark, small, clean):
    rows = published.repurchase_likelihood_job(spark, small).collect()
    cutoff = dt.date(2025, 12, 2)
    days = defaultdict(set)
    for r in clean.select("customer_id", F.to_date("purchased_at").alias("d")).collect():
        days[r.customer_id].add(r.d)
    assert {r.customer_id: r.bought for r in rows} == {
        c: any(cutoff <= d < dt.date(2026, 1, 1) for d in ds) for c, ds in days.items() if min(ds) < cutoff}
    assert all(0 <= r.likelihood <= 1 for r in rows)
    share = sum(r.bought for r in rows) / len(rows)
    assert sum((r.likelihood - r.bought) ** 2 for r in rows) / len(rows) < 0.95 * share * (1 - share)
    # Without the purchases from the cutoff on, only ``bought`` changes.
    early = market_jobs.repurchase_likelihood_job(read_table(spark, small, "purchases").where("purchased_at < '2025-12-02'").orderBy("gmv"), new_run_dir(spark, "early"))
    assert {r.customer_id: r.likelihood for r in spark.read.parquet(early["tested"]).collect()} == {r.customer_id: r.likelihood for r in rows}


def test_positions_move_no_data(spark):
    """All cutoffs are read from each customer's own row."""
    rows = [purchase(n, 1, 9, "A", "B", "X", 1, 10, day=day) for n, day in enumerate([0, 0, 10, 100])] + [purchase(9, 2, 9, "A", "B", "X", 1, 10, day=95)]
    customers = materialize(repurchase.customer_days(frame(spark, rows)), "customer-days")
    found = repurchase.positions(customers, [dt.date(2024, 3, 4) + dt.timedelta(days=n) for n in (50, 90)])
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r)[1:] for r in found.collect()} == {(1, 5, 1, 5, False), (1, 6, 1, 6, True)}


def next_routes_by_hand(bought):
    """(customer, rank, route, bought route, association) from each customer's set of routes, by comparing all with all."""
    buyers = defaultdict(set)
    for customer, routes in bought.items():
        for route in routes:
            buyers[route].add(customer)
    found = set()
    for customer, routes in bought.items():
        best = {}
        for s in buyers.keys() - routes:
            shares = [(-len(buyers[r] & buyers[s]) / len(buyers[r]), r) for r in routes if buyers[r] & buyers[s]]
            if shares:
                best[s] = min(shares)
        for rank, (less, s, r) in enumerate(sorted((less, s, r) for s, (less, r) in best.items())[:3], 1):
            found.add((customer, rank, s, r, -less))
    return found


def test_next_routes_of_active_accounts(spark):
    """Accounts with more routes than the short lists hold, beside many small ones and one that shares no route."""
    rng = random.Random(3)
    cities = [f"{a}{b}" for a in "ABCDEFGHIJ" for b in "xyzw"]
    bought = {c: {f"M -> {city}" for city in rng.sample(cities, n)} for c, n in enumerate([next_routes.NEAR + 5, 38, 40, 31, 30, 29] + [1, 2, 2, 3, 5] * 16)}
    bought[999] = {"alone -> here"}
    rows = [purchase(n, c, 9, *route.split(" -> "), "X", 1, 10) for n, (c, route) in enumerate((c, r) for c, routes in bought.items() for r in sorted(routes))]
    paths = market_jobs.next_route_job(frame(spark, rows + rows[:50]), new_run_dir(spark, "next-routes"))
    assert {tuple(r) for r in spark.read.parquet(paths["recommendations"]).collect()} == next_routes_by_hand(bought)
    related = spark.read.parquet(paths["associations"]).where("bought_route = 'M -> Ax'").orderBy("place").collect()
    assert [r.place for r in related] == [*range(1, len(related) + 1)]
    assert [(-r.association, r.route) for r in related] == sorted((-r.association, r.route) for r in related)


def test_next_routes_move_customers_once(spark, small):
    """Customers served by the short lists are dealt to tasks once, as one row each; what is found for them is not moved."""
    raw = read_table(spark, small, "purchases")
    numbers = materialize(next_routes.route_numbers(raw), "route-numbers")
    customers = materialize(next_routes.customer_routes(raw, numbers), "customer-routes")
    assert customers.count() == customers.select("customer_id").distinct().count()
    related = materialize(next_routes.related_routes(customers), "related-routes")
    plan = next_routes.next_routes(customers, related)._jdf.queryExecution().executedPlan().toString()
    short_lists = [line for line in plan.splitlines() if line.startswith("   :")]  # the first part of the union
    assert sum("Exchange hashpartitioning(" in line for line in short_lists) == 1


def test_segment_migration(spark, small, clean):
    rows = published.segment_migration_job(spark, small).collect()
    both = clean.groupBy("customer_id").agg(F.min("purchased_at").alias("a"), F.max("purchased_at").alias("b")).where("a < '2025-01-01' AND b >= '2025-01-01'")
    assert sum(r.customers for r in rows) == both.count()
    shares = defaultdict(float)
    for r in rows:
        shares[r.from_segment] += r.share
    assert all(s == pytest.approx(1) for s in shares.values()) and len(shares) > 1
