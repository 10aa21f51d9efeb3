"""Small invented purchase tables for tests (made up; not real sales)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ticketlens.schemas import PURCHASES

BASE_DAY = dt.datetime(2024, 3, 4)


def purchase(pid, customer, hour, origin, destination, carrier, tickets, gmv, has_return=False,
             day=0, loaded_after_hours=1.0, channel="app"):
    at = BASE_DAY + dt.timedelta(days=day, hours=hour)
    return (
        pid,
        customer,
        at,
        origin,
        destination,
        carrier,
        tickets,
        None if gmv is None else Decimal(str(gmv)).quantize(Decimal("0.01")),
        has_return,
        channel,
        at + dt.timedelta(hours=loaded_after_hours),
    )


# The worked example: five customers, two segments given by hand.
WORKED_EXAMPLE = [
    purchase(1, 1, 9, "A", "B", "X", 2, 100, False),
    purchase(2, 1, 9, "B", "A", "X", 1, 60, True),
    purchase(3, 1, 18, "A", "B", "X", 1, 50, False),
    purchase(4, 2, 9, "A", "B", "Y", 1, 80, False),
    purchase(5, 2, 18, "B", "A", "X", 4, 200, False),
    purchase(6, 3, 7, "A", "B", "X", 4, 160, True),
    purchase(7, 4, 8, "A", "C", "Z", 4, 120, False),
    purchase(8, 5, 20, "A", "C", "Z", 1, 30, False),
]
WORKED_SEGMENTS = [(1, 0), (2, 0), (3, 1), (4, 1), (5, 1)]


def frame(spark, rows):
    return spark.createDataFrame(rows, PURCHASES)
