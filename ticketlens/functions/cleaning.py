"""Validation and cleaning rules for the raw purchase feed.

A purchase is valid when it names a customer, a carrier, a ticket count and an
amount, the amounts are not negative, and both cities are non-empty once the
surrounding white space is removed.  The feed delivers some purchases twice as
exact copies, so one row per ``purchase_id`` is kept.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUTE_SEPARATOR = " -> "

# Validation checks in the order they are reported; the first failing one names the reason.
REASONS = (
    "missing_customer",
    "missing_route",
    "missing_carrier",
    "missing_tickets",
    "missing_gmv",
    "negative_amount",
)


# White space trimmed from city names: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITE_SPACE))


def rejection_reason() -> Column:
    """The first failing validation check of a raw row, or NULL when the row is valid."""
    empty_route = (F.coalesce(strip_ws("origin"), F.lit("")) == "") | (
        F.coalesce(strip_ws("destination"), F.lit("")) == ""
    )
    return (
        F.when(F.col("customer_id").isNull(), F.lit(REASONS[0]))
        .when(empty_route, F.lit(REASONS[1]))
        .when(F.col("carrier").isNull(), F.lit(REASONS[2]))
        .when(F.col("tickets").isNull(), F.lit(REASONS[3]))
        .when(F.col("gmv").isNull(), F.lit(REASONS[4]))
        .when((F.col("tickets") < 0) | (F.col("gmv") < 0), F.lit(REASONS[5]))
    )


def is_valid() -> Column:
    """True for a raw row that passes every validation check."""
    return (
        F.col("customer_id").isNotNull()
        & F.col("carrier").isNotNull()
        & F.col("tickets").isNotNull()
        & F.col("gmv").isNotNull()
        & (F.col("tickets") >= 0)
        & (F.col("gmv") >= 0)
        & (F.coalesce(strip_ws("origin"), F.lit("")) != "")
        & (F.coalesce(strip_ws("destination"), F.lit("")) != "")
    )


def clean_purchases(raw: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Valid purchases, one row per ``purchase_id``, with trimmed cities and a ``route`` key.

    ``columns`` names the raw columns a caller needs; only those (plus the key)
    are carried through the de-duplicating shuffle, so the scan reads no more
    than the query uses.  Repeated deliveries of a purchase are exact copies,
    so de-duplicating whole rows is de-duplicating the key; it plans as a hash
    aggregate that drops copies map-side, where a key-only de-duplication would
    need a sort-based ``first()`` per column.  The filter runs before the shuffle and the null checks
    on plain columns reach the Parquet reader as pushed filters.  The shuffle is
    keyed on ``purchase_id``, which is spread evenly even when one customer makes
    a large share of all purchases.
    """
    wanted = list(raw.columns) if columns is None else list(dict.fromkeys(["purchase_id", *columns]))
    needs_route = "origin" in wanted or "destination" in wanted or columns is None
    kept = raw.where(is_valid()).select(*wanted).distinct()
    for city in ("origin", "destination"):
        if city in wanted:
            kept = kept.withColumn(city, strip_ws(city))
    if needs_route and "origin" in wanted and "destination" in wanted:
        kept = kept.withColumn("route", F.concat("origin", F.lit(ROUTE_SEPARATOR), "destination"))
    return kept


def stand_in_segment(customer_id: Column | str = "customer_id", k: int = 8) -> Column:
    """A fixed stand-in segment, ``customer_id mod k``, for reports run without a fitted model."""
    c = F.col(customer_id) if isinstance(customer_id, str) else customer_id
    return F.pmod(c, F.lit(k)).cast("int")


def hour_of_day(ts: Column | str = "purchased_at") -> Column:
    """Hour of day, 0-23, of a timestamp without time zone (no zone shift applies)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.hour(c).cast("int")


# The clean-purchase rule in SQL, as a common table expression over ``purchases``.
CLEAN_PURCHASES_SQL = """
clean AS (
    SELECT purchase_id,
           any_value(customer_id) AS customer_id,
           any_value(purchased_at) AS purchased_at,
           any_value(trim(origin, ' \t\n\r')) AS origin,
           any_value(trim(destination, ' \t\n\r')) AS destination,
           any_value(trim(origin, ' \t\n\r') || ' -> ' || trim(destination, ' \t\n\r')) AS route,
           any_value(carrier) AS carrier,
           any_value(tickets) AS tickets,
           any_value(gmv) AS gmv,
           any_value(has_return) AS has_return,
           any_value(channel) AS channel,
           any_value(loaded_at) AS loaded_at
    FROM purchases
    WHERE customer_id IS NOT NULL AND carrier IS NOT NULL
      AND tickets IS NOT NULL AND gmv IS NOT NULL AND tickets >= 0 AND gmv >= 0
      AND coalesce(trim(origin, ' \t\n\r'), '') <> ''
      AND coalesce(trim(destination, ' \t\n\r'), '') <> ''
    GROUP BY purchase_id
)"""
