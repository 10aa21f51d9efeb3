"""Round trips bought as two single purchases: each outbound purchase with the return that follows it."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LONGEST_STAY_DAYS = 30
MICROS_PER_DAY = 86_400_000_000

# Raw columns that the matching reads.
TRIP_INPUTS = ("customer_id", "purchased_at", "origin", "destination", "carrier", "tickets", "has_return")

_MATCHED = "outbound_id long, return_id long, customer_id long, route string, carrier string, return_carrier string, days_between double"


def separate_returns(clean: DataFrame, longest_stay_days: int = LONGEST_STAY_DAYS) -> DataFrame:
    """Each single purchase with its return: the first later one back that is not yet a return, within 30 days.

    Voided purchases, those with a return leg and those within one city are left out.  Only purchases
    between the same two cities can match, so the rows are dealt out by customer and pair of cities
    and read in order of time; an account that buys on every route is spread over as many keys.  A
    task keeps only the purchases that still wait for a return, however many rows a key has.
    """
    limit = longest_stay_days * MICROS_PER_DAY
    singles = clean.where((F.col("tickets") > 0) & ~F.coalesce("has_return", F.lit(False)) & (F.col("origin") != F.col("destination")))
    order = ["customer_id", "_low", "_high", "_at", "purchase_id"]
    trips = singles.select(
        "purchase_id", "customer_id", "route", "carrier",
        F.least("origin", "destination").alias("_low"), F.greatest("origin", "destination").alias("_high"),
        F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', purchased_at)").alias("_at"))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, waiting = None, deque()  # all that wait go the same way: one the other way would have matched
        for batch in batches:
            found = []
            for number, customer, route, carrier, low, high, at in zip(*[c.to_pylist() for c in batch.columns]):
                if (customer, low, high) != key:
                    key, waiting = (customer, low, high), deque()
                while waiting and at - waiting[0][1] > limit:
                    waiting.popleft()
                if waiting and waiting[0][2] != route:
                    first, bought, there, by = waiting.popleft()
                    found.append((first, number, customer, there, by, carrier, (at - bought) / MICROS_PER_DAY))
                else:
                    waiting.append((number, at, route, carrier))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], _MATCHED_NAMES)

    return trips.repartition("customer_id", "_low", "_high").sortWithinPartitions(*order).mapInArrow(match, _MATCHED)


_MATCHED_NAMES = [c.split()[0] for c in _MATCHED.split(", ")]
