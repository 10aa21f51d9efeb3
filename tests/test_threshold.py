"""The heavy-user threshold against a brute-force definition on random counts."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from ticketlens.operators.customers import purchase_count_threshold, quantile_ratio


def brute_force(counts, q):
    n = len(counts)
    for c in sorted(set(counts)):
        if sum(1 for x in counts if x <= c) >= q * n - 1e-12 and sum(1 for x in counts if x <= c) * 10 >= 8 * n:
            return c
    return None


def test_quantile_ratio():
    assert quantile_ratio(0.8) == (8, 10)
    assert quantile_ratio(0.25) == (25, 100)


def test_threshold_matches_brute_force(spark):
    rng = random.Random(11)
    for size in (1, 2, 3, 5, 7, 10, 37, 200):
        counts = [rng.choice([1, 1, 1, 2, 2, 3, 5, 8, 40]) for _ in range(size)]
        df = spark.createDataFrame([(i, c) for i, c in enumerate(counts)], "customer_id long, purchases long")
        got = purchase_count_threshold(df, 0.8).first().threshold
        assert got == brute_force(counts, 0.8), counts
        assert sum(1 for c in counts if c > got) <= 0.2 * len(counts)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=1, max_value=30), min_size=1, max_size=60))
def test_threshold_law(spark, counts):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(counts)], "customer_id long, purchases long")
    t = purchase_count_threshold(df, 0.8).first().threshold
    assert t == brute_force(counts, 0.8)
