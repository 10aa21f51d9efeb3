"""Segment model laws: non-empty segments, a k-means fixed point, order independence, nearest-centre scoring."""

import os
import random

import numpy as np
from pyspark.sql import functions as F

from ticketlens.operators.customers import customer_features
from ticketlens.operators.segmentation import fit_segments, model_features
from ticketlens.functions.cleaning import clean_purchases
from ticketlens.sources.tables import read_table

FEATURES = ["purchases", "avg_gmv", "avg_tickets", "return_rate", "avg_hour"]


def invented_customers(spark, per_group=40, seed=7):
    """Eight well-separated groups of invented customers (made up for the test)."""
    rng = random.Random(seed)
    rows, truth = [], {}
    cid = 0
    for g in range(8):
        centre = (2 + 10 * (g % 2), 50 + 100 * g, 1 + (g % 4), 0.9 if g % 3 == 0 else 0.05, 3 + 2.5 * g)
        for _ in range(per_group):
            cid += 1
            rows.append((cid, float(centre[0] + rng.uniform(-0.4, 0.4)), centre[1] + rng.uniform(-3, 3),
                         centre[2] + rng.uniform(-0.05, 0.05), centre[3], centre[4] + rng.uniform(-0.3, 0.3)))
            truth[cid] = g
    df = spark.createDataFrame(rows, "customer_id long, purchases double, avg_gmv double, avg_tickets double, "
                                     "return_rate double, avg_hour double")
    return df, truth


def standardized(model, features):
    scored = model.pipeline.transform(model_features(features))
    return {r.customer_id: np.array(r.features.toArray()) for r in scored.select("customer_id", "features").collect()}


def fixed_point_share(model, features):
    """Share of customers at least as near their own segment's mean as to any other segment's."""
    points = standardized(model, features)
    seg = {r.customer_id: r.segment for r in model.assign(features).collect()}
    means = {s: np.mean([points[c] for c in points if seg[c] == s], axis=0) for s in set(seg.values())}
    ok = 0
    for c, x in points.items():
        own = np.sum((x - means[seg[c]]) ** 2)
        ok += all(own <= np.sum((x - m) ** 2) + 1e-9 for m in means.values())
    return ok / len(points)


def test_recovers_separated_groups_and_numbers_by_spend(spark):
    features, truth = invented_customers(spark)
    model = fit_segments(features)
    seg = {r.customer_id: r.segment for r in model.assign(features).collect()}
    assert sorted(set(seg.values())) == list(range(8))
    # every invented group lands in exactly one segment, and groups were built with rising spend
    by_group = {}
    for cid, g in truth.items():
        by_group.setdefault(g, set()).add(seg[cid])
    assert all(len(s) == 1 for s in by_group.values())
    assert [by_group[g].pop() for g in range(8)] == list(range(8))


def test_order_independent(spark):
    features, _ = invented_customers(spark)
    a = {r.customer_id: r.segment for r in fit_segments(features).assign(features).collect()}
    shuffled = features.orderBy(F.rand(3)).repartition(5)
    b = {r.customer_id: r.segment for r in fit_segments(shuffled).assign(shuffled).collect()}
    assert a == b


def test_real_purchases_fixed_point(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    raw = read_table(spark, data, "purchases")
    features = customer_features(clean_purchases(raw, ("customer_id", "purchased_at", "tickets", "gmv",
                                                       "has_return", "origin", "destination", "carrier")))
    model = fit_segments(features)
    assigned = model.assign(features)
    counts = {r.segment: r["count"] for r in assigned.groupBy("segment").count().collect()}
    assert sorted(counts) == list(range(8)) and sum(counts.values()) == features.count()
    assert fixed_point_share(model, features) >= 0.999


def test_new_customers_go_to_nearest_centre(spark):
    features, _ = invented_customers(spark)
    model = fit_segments(features)
    newcomers = features.limit(30).withColumn("customer_id", F.col("customer_id") + 100000)
    scored = model.pipeline.transform(model_features(newcomers)).select("customer_id", "features", "cluster")
    centres = model.pipeline.stages[-1].clusterCenters()
    for r in scored.collect():
        x = r.features.toArray()
        assert r.cluster == int(np.argmin([np.sum((x - c) ** 2) for c in centres]))
