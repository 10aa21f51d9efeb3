"""The pipeline rules on a hand-checked example: five customers, eight purchases."""

import pytest
from pyspark.sql import functions as F

from tests.purchase_rows import WORKED_EXAMPLE, WORKED_SEGMENTS, frame
from ticketlens.functions.cleaning import clean_purchases
from ticketlens.operators import affinity, customers, demand, recommend, reports


@pytest.fixture(scope="module")
def pipeline(spark):
    raw = frame(spark, WORKED_EXAMPLE)
    segments = spark.createDataFrame(WORKED_SEGMENTS, "customer_id long, segment int")
    clean = clean_purchases(raw)
    flagged = demand.flag_activity(demand.customer_activity(clean), segments=segments, min_purchases=3)
    hourly = demand.hourly_demand(flagged)
    peaks = demand.rank_hours(hourly, 2)
    route_demand = demand.peak_route_demand(flagged, peaks)
    shares = recommend.carrier_route_share(clean)
    return {"clean": clean, "segments": segments, "hourly": hourly, "peaks": peaks,
            "demand": route_demand, "shares": shares}


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_hourly_demand_and_peaks(pipeline):
    got = {(r.segment, r.hour): r for r in pipeline["peaks"].collect()}
    assert set(got) == {(0, 18), (0, 9), (1, 7), (1, 8)}
    r = got[(0, 18)]
    assert (r.purchases, r.tickets, r.gmv, r.hour_rank) == (2, 5, 250.0, 1)
    assert r.heavy_ratio == pytest.approx(0.5) and r.score == pytest.approx(6.25)
    r = got[(0, 9)]
    assert (r.purchases, r.tickets, r.gmv, r.hour_rank) == (3, 4, 240.0, 2)
    assert r.score == pytest.approx(16 / 3)
    assert got[(1, 7)].hour_rank == 1 and got[(1, 8)].hour_rank == 2  # equal scores: lower hour first


def test_busiest_hour_is_not_rank_one(pipeline):
    busiest = reports.busiest_hour(pipeline["hourly"].withColumn("hour_rank", F.lit(None).cast("int")))
    assert rows(busiest, "segment", "hour") == [(0, 9), (1, 7)]


def test_carrier_share_and_fare(pipeline):
    got = {(r.route, r.carrier): r for r in pipeline["shares"].collect()}
    assert got[("A -> B", "X")].share == pytest.approx(0.875)
    assert got[("A -> B", "Y")].share == pytest.approx(0.125)
    assert got[("A -> B", "Y")].fare == pytest.approx(80.0)
    assert got[("A -> C", "Z")].share == pytest.approx(1.0)


def test_conversion_potential(pipeline):
    conv = recommend.conversion_potential(recommend.hourly_recommendations(pipeline["demand"], pipeline["shares"], 5))
    got = {(r.segment, r.hour): r for r in conv.collect()}
    expected = {
        (0, 9): (2, 4, 2.625, 292.0, 126.00),
        (0, 18): (2, 5, 0.875, 288.0, 42.00),
        (1, 7): (1, 4, 3.5, 320.0, 168.00),
        (1, 8): (1, 4, 0.0, 120.0, 0.00),
    }
    assert set(got) == set(expected)
    for key, (recs, gross, gain, est, rev) in expected.items():
        r = got[key]
        assert (r.recommendations, r.gross_tickets) == (recs, gross)
        assert r.gain_tickets == pytest.approx(gain)
        assert r.estimated_gmv == pytest.approx(est)
        assert r.gain_revenue == pytest.approx(rev)
        assert r.gain_tickets <= r.gross_tickets


def test_top_recommendation_per_segment(pipeline):
    top = recommend.top_recommendations(pipeline["demand"], pipeline["shares"], 1)
    got = rows(top, "segment", "hour", "route", "carrier", "opportunity")
    assert got[0][:4] == (0, 9, "A -> B", "Y") and got[0][4] == pytest.approx(1.96875)
    assert got[1][:4] == (1, 7, "A -> B", "Y") and got[1][4] == pytest.approx(1.75)


def test_segment_profile(pipeline):
    per_customer = customers.per_customer_means(pipeline["clean"])
    profile = customers.segment_profile(customers.with_segment(per_customer, pipeline["segments"]))
    got = {r.segment: r for r in profile.collect()}
    assert (got[0].customers, got[0].avg_gmv, got[0].median_gmv, got[0].avg_tickets, got[0].return_rate) == (
        2, 105.0, 105.0, 1.92, 0.17)
    assert (got[1].customers, got[1].avg_gmv, got[1].median_gmv, got[1].avg_tickets, got[1].return_rate) == (
        3, 103.33, 120.0, 3.0, 0.33)


def test_route_pairs(pipeline):
    pairs = affinity.route_pairs(pipeline["clean"])
    assert rows(pairs, "route", "related_route", "customers", "association_pct") == [("A -> B", "B -> A", 2, 66.7)]


def test_repeat_purchases_count_once_per_pair(spark):
    from tests.purchase_rows import purchase

    raw = frame(spark, [purchase(i, 1, 9, "A", "B", "X", 1, 10) for i in range(1, 6)]
                + [purchase(10, 1, 9, "B", "A", "X", 1, 10), purchase(11, 1, 9, "B", "A", "X", 1, 10)])
    pairs = affinity.route_pairs(clean_purchases(raw))
    assert rows(pairs, "route", "related_route", "customers", "association_pct") == [("A -> B", "B -> A", 1, 100.0)]
