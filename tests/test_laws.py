"""Queries without a fixed result, checked by their laws against exact or brute-force versions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import duck_rows
from tests.purchase_rows import frame, purchase
from ticketlens.operators import recommend
from ticketlens.plans import published, queries as q
from ticketlens.session import new_run_dir


def test_approx_route_customers_within_five_percent(spark, sf001):
    approx = {r.route: (r.purchases, r.approx_customers) for r in q.approx_route_customers(spark, sf001).collect()}
    exact = {r.route: (r.purchases, r.customers) for r in q.route_customer_counts(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for route, (purchases, customers) in exact.items():
        assert approx[route][0] == purchases
        assert abs(approx[route][1] - customers) <= 0.05 * customers


def test_approx_distinct_customers_by_hour_within_five_percent(spark, sf001):
    from ticketlens.functions.cleaning import clean_purchases, hour_of_day
    from ticketlens.sources.tables import read_table

    clean = clean_purchases(read_table(spark, sf001, "purchases"), ("customer_id", "purchased_at", "origin", "destination"))
    exact = {
        r.hour: (r.purchases, r.customers)
        for r in clean.groupBy(hour_of_day("purchased_at").alias("hour"))
        .agg(F.count(F.lit(1)).alias("purchases"), F.countDistinct("customer_id").alias("customers"))
        .collect()
    }
    for r in q.approx_distinct_customers_by_hour(spark, sf001).collect():
        assert r.purchases == exact[r.hour][0]
        assert abs(r.approx_customers - exact[r.hour][1]) <= 0.05 * exact[r.hour][1]


def test_approx_heavy_threshold(spark, sf001):
    counts = [r.purchases for r in q.flag_heavy_users(spark, sf001).collect()]
    exact_t = q.flag_heavy_users(spark, sf001).first().threshold
    r = q.approx_heavy_threshold(spark, sf001).first()
    assert r.customers == len(counts)
    share = sum(1 for c in counts if c <= r.threshold) / len(counts)
    assert r.threshold == exact_t or 0.79 <= share <= 0.81


def test_approx_segment_median_rank(spark, sf001):
    from ticketlens.functions.cleaning import clean_purchases
    from ticketlens.operators import customers
    from ticketlens.sources.tables import read_table

    per_customer = customers.with_segment(
        customers.per_customer_means(clean_purchases(read_table(spark, sf001, "purchases"), customers.FEATURE_INPUTS))
    )
    values = {}
    for r in per_customer.select("segment", "avg_gmv").collect():
        values.setdefault(r.segment, []).append(r.avg_gmv)
    for r in q.approx_segment_median_gmv(spark, sf001).collect():
        vals = sorted(values[r.segment])
        assert r.customers == len(vals)
        ranks = [i for i, v in enumerate(vals) if v == r.approx_median_gmv]
        middle = (len(vals) - 1) / 2
        assert ranks and min(abs(i - middle) for i in ranks) <= 0.01 * len(vals) + 1


def test_peak_hours_job_is_stamped_peak_rows(spark, sf001):
    from ticketlens.operators.demand import PEAK_ROWS_SQL
    from tests.helpers import same_rows

    got = published.peak_hours_job(spark, sf001)
    stamps = {r.processed_at for r in got.select("processed_at").distinct().collect()}
    assert len(stamps) == 1 and isinstance(stamps.pop(), dt.datetime)
    names, rows = duck_rows(PEAK_ROWS_SQL, sf001)
    assert same_rows([tuple(r) for r in got.select(*names).collect()], rows) is None


def test_route_recommendation_job_messages(spark, sf001):
    from ticketlens.operators.recommend import RECOMMENDATION_REPORT_SQL
    from tests.helpers import same_rows

    got = published.route_recommendation_job(spark, sf001)
    names, rows = duck_rows(RECOMMENDATION_REPORT_SQL, sf001)
    assert same_rows([tuple(r) for r in got.select(*names).collect()], rows) is None
    for r in got.collect():
        assert r.carrier in r.message and r.route in r.message and f"{r.hour:02d}h" in r.message
        assert str(r.peak_tickets) in r.message and f"{round(r.heavy_pct):d}%" in r.message


def test_segmentation_job_profile(spark, sf001):
    profile = published.customer_segmentation_job(spark, sf001).collect()
    features = q.customer_features(spark, sf001)
    assert sorted(r.segment for r in profile) == list(range(8))
    assert sum(r.customers for r in profile) == features.count()
    assert all(r.customers > 0 and r.label.count(",") == 2 for r in profile)
    spend = [r.avg_gmv for r in sorted(profile, key=lambda r: r.segment)]
    assert spend == sorted(spend)


def test_new_customers_are_those_first_seen_after_cutoff(spark, sf001):
    from ticketlens.functions.cleaning import clean_purchases
    from ticketlens.sources.tables import read_table

    got = published.assign_segments_to_new_customers(spark, sf001)
    clean = clean_purchases(read_table(spark, sf001, "purchases"), ("customer_id", "purchased_at", "origin", "destination"))
    first = clean.groupBy("customer_id").agg(F.min("purchased_at").alias("first"))
    expected = {r.customer_id for r in first.where(F.col("first") >= F.lit(dt.datetime(2025, 7, 1))).collect()}
    rows = got.collect()
    assert {r.customer_id for r in rows} == expected and len(rows) == len(expected)
    assert all(0 <= r.segment < 8 for r in rows)


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["hourly_demand", "top_recommendations", "conversion_potential", "route_pairs", "enrich_purchases",
     "segment_profile", "customer_features", "carrier_route_share"],
)
def test_plans_stay_in_the_jvm_and_prune_columns(spark, sf001, name):
    text = plan_text(getattr(q, name)(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text
    for line in text.splitlines():
        if "FileScan parquet" in line and "purchases.parquet" in line:
            assert "channel" not in line.split("ReadSchema")[-1]
            assert "PushedFilters: [IsNotNull" in line


@pytest.mark.parametrize("name", ["top_recommendations", "recommendation_report"])
def test_recommendations_read_the_feed_once(spark, sf001, name):
    files = getattr(q, name)(spark, sf001).inputFiles()
    assert files and not any("/purchases.parquet" in f for f in files)  # only the written clean purchases are left to read


def test_recommendations_over_odd_purchases(spark):
    # Made-up purchases: repeated, without a time, with padded or blank cities, without customer or carrier, without tickets.
    rows = [purchase(i, i % 11, 7 + i % 5, " A" if i % 4 else "C", "B ", "XYZ"[i % 3], i % 6, 10 * i) for i in range(60)]
    untimed = [(*r[:2], None, *r[3:]) for r in (purchase(i, i % 11, 9, "A", "B", "X", 3, 70) for i in range(60, 66))]
    invalid = [purchase(70, None, 9, "A", "B", "X", 1, 10), purchase(71, 1, 9, "A", "B", None, 1, 10), purchase(72, 1, 9, " ", "B", "X", 1, 10)]
    folder = new_run_dir(spark, "odd-purchases")
    frame(spark, [*rows, *rows[:20], *untimed, *untimed[:2], *invalid]).write.parquet(f"{folder}/purchases.parquet")
    got = q.top_recommendations(spark, folder)
    want = q.PurchasePipeline(spark, folder).top_recommendations(3)
    assert got.columns == want.columns and got.count() > 0
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    report = recommend.recommendation_report(want)
    assert sorted(map(tuple, q.recommendation_report(spark, folder).collect())) == sorted(map(tuple, report.collect()))
    frame(spark, invalid).write.parquet(f"{folder}/none/purchases.parquet")
    assert q.top_recommendations(spark, f"{folder}/none").count() == 0


def test_opportunity_needs_only_lowest_share_carriers(spark, sf001):
    p = q.PurchasePipeline(spark, sf001)
    trimmed = recommend.top_recommendations(p.demand, p.shares, 3)
    full = recommend.score_opportunities(p.demand, p.shares).where(F.col("opportunity").isNotNull())
    from pyspark.sql import Window

    w = Window.partitionBy("segment").orderBy(F.desc("opportunity"), "hour", "route", "share", "carrier")
    brute = full.withColumn("k", F.row_number().over(w)).where("k <= 3").drop("k")
    assert sorted(map(tuple, trimmed.collect())) == sorted(map(tuple, brute.collect()))

