"""Ingest of the raw purchase feed: validation, quarantine, de-duplication and feed audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.cleaning import (
    CLEAN_PURCHASES_SQL,
    ROUTE_SEPARATOR,
    is_valid,
    rejection_reason,
    strip_ws,
)

CLEAN_COLUMNS = (
    "purchase_id",
    "customer_id",
    "purchased_at",
    "purchase_date",
    "origin",
    "destination",
    "route",
    "carrier",
    "tickets",
    "gmv",
    "has_return",
    "channel",
    "loaded_at",
)


def clean_table(raw: DataFrame) -> DataFrame:
    """The clean purchase table: valid rows, one per purchase_id, shaped for a date-partitioned write.

    Cities are trimmed, ``route`` is ``origin -> destination`` and
    ``purchase_date`` is the calendar date of the purchase; all other values
    (case, accents, long names, NULL has_return) are kept as delivered.

    Repeated deliveries are exact copies, so de-duplicating whole rows is
    de-duplicating the key, and it runs as a hash aggregate.  The rows are
    range-partitioned on (purchase_date, purchase_id): that one shuffle brings
    copies together and gives each task a contiguous run of dates, so the
    date-partitioned write produces a few files per date rather than one per
    task and date, and a busy date is still split across tasks.
    """
    return (
        raw.where(is_valid())
        .withColumn("purchase_date", F.to_date("purchased_at"))
        .repartitionByRange("purchase_date", "purchase_id")
        .distinct()
        .withColumn("origin", strip_ws("origin"))
        .withColumn("destination", strip_ws("destination"))
        .withColumn("route", F.concat("origin", F.lit(ROUTE_SEPARATOR), "destination"))
        .select(*CLEAN_COLUMNS)
    )


def quarantine_table(raw: DataFrame) -> DataFrame:
    """purchase_id and reason (the first failing check) of each distinct failing purchase.

    Only failing rows are shuffled; a copy carries the same reason as its original.
    """
    return raw.where(~is_valid()).select("purchase_id", rejection_reason().alias("reason")).distinct()


def duplicate_purchase_audit(raw: DataFrame) -> DataFrame:
    """purchase_ids delivered more than once, with the number of copies (all rows, valid or not)."""
    return (
        raw.groupBy("purchase_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def delay_hours() -> Column:
    """Hours from purchase to arrival in the feed, as a double."""
    return F.expr("timestampdiff(MICROSECOND, purchased_at, loaded_at)") / F.lit(3_600_000_000.0)


def late_arrival_audit(raw: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Per purchase date: distinct purchases, those that reached the feed over a day late, and the largest delay."""
    per_purchase = raw.select("purchase_id", "purchased_at", "loaded_at").distinct()
    return (
        per_purchase.withColumn("delay", delay_hours())
        .groupBy(F.to_date("purchased_at").alias("purchase_date"))
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.count_if(F.col("delay") > late_after_hours).alias("late"),
            F.max("delay").alias("max_delay_hours"),
        )
    )


# ---------------------------------------------------------------- reference SQL

_CHECKED_SQL = """
checked AS (
    SELECT *,
        CASE WHEN customer_id IS NULL THEN 'missing_customer'
             WHEN coalesce(trim(origin, ' \t\n\r'), '') = '' OR coalesce(trim(destination, ' \t\n\r'), '') = ''
                 THEN 'missing_route'
             WHEN carrier IS NULL THEN 'missing_carrier'
             WHEN tickets IS NULL THEN 'missing_tickets'
             WHEN gmv IS NULL THEN 'missing_gmv'
             WHEN tickets < 0 OR gmv < 0 THEN 'negative_amount' END AS reason
    FROM (SELECT DISTINCT * FROM purchases))"""

INGEST_PURCHASES_SQL = (
    "WITH "
    + CLEAN_PURCHASES_SQL
    + """
SELECT purchase_id, customer_id, purchased_at, CAST(purchased_at AS DATE) AS purchase_date, origin, destination,
       route, carrier, tickets, gmv, has_return, channel, loaded_at
FROM clean"""
)

PURCHASE_QUARANTINE_SQL = "WITH " + _CHECKED_SQL + "\nSELECT purchase_id, reason FROM checked WHERE reason IS NOT NULL"

DUPLICATE_PURCHASE_AUDIT_SQL = """
SELECT purchase_id, count(*) AS copies FROM purchases GROUP BY purchase_id HAVING count(*) > 1"""

LATE_ARRIVAL_AUDIT_SQL = """
WITH p AS (SELECT DISTINCT purchase_id, purchased_at, loaded_at FROM purchases)
SELECT CAST(purchased_at AS DATE) AS purchase_date, count(*) AS purchases,
       count(*) FILTER (WHERE date_diff('microsecond', purchased_at, loaded_at) > 24 * 3600000000) AS late,
       max(date_diff('microsecond', purchased_at, loaded_at) / 3600000000.0) AS max_delay_hours
FROM p GROUP BY 1"""

# Report files parsed back: the same rows as the text, typed.
PARSE_PROFILE_FILE_SQL = """
WITH l AS (SELECT DISTINCT line_no, line FROM report_files WHERE file_name = 'segment_profile.csv' AND line_no > 1),
f AS (SELECT string_split(line, ';') AS v FROM l)
SELECT CAST(nullif(v[1], '') AS INTEGER) AS segment, CAST(nullif(v[2], '') AS BIGINT) AS customers,
       CAST(nullif(v[3], '') AS DOUBLE) AS avg_gmv, CAST(nullif(v[4], '') AS DOUBLE) AS median_gmv,
       CAST(nullif(v[5], '') AS DOUBLE) AS avg_tickets, CAST(nullif(v[6], '') AS DOUBLE) AS return_rate,
       CAST(nullif(v[7], '') AS DOUBLE) AS return_pct, nullif(v[8], '') AS label
FROM f"""

PARSE_PEAKS_FILE_SQL = """
WITH l AS (SELECT DISTINCT line_no, line FROM report_files WHERE file_name = 'peak_hours.csv' AND line_no > 1),
f AS (SELECT string_split(line, ';') AS v FROM l)
SELECT CAST(nullif(v[1], '') AS INTEGER) AS segment, CAST(nullif(v[2], '') AS INTEGER) AS hour,
       CAST(nullif(v[3], '') AS BIGINT) AS purchases, CAST(nullif(v[4], '') AS BIGINT) AS tickets,
       CAST(nullif(v[5], '') AS DOUBLE) AS gmv, CAST(nullif(v[6], '') AS BIGINT) AS heavy_purchases,
       CAST(nullif(v[7], '') AS DOUBLE) AS heavy_ratio, CAST(nullif(v[8], '') AS DOUBLE) AS score,
       CAST(nullif(v[9], '') AS INTEGER) AS hour_rank, CAST(nullif(v[10], '') AS TIMESTAMP) AS processed_at
FROM f"""

PARSE_CONVERSION_FILE_SQL = """
WITH l AS (SELECT DISTINCT line_no, line FROM report_files WHERE file_name = 'conversion.csv' AND line_no > 1),
f AS (SELECT string_split(line, ';') AS v FROM l)
SELECT CAST(nullif(v[1], '') AS INTEGER) AS segment, CAST(nullif(v[2], '') AS INTEGER) AS hour,
       CAST(nullif(v[3], '') AS BIGINT) AS recommendations, CAST(nullif(v[4], '') AS BIGINT) AS gross_tickets,
       CAST(nullif(v[5], '') AS DOUBLE) AS gain_tickets, CAST(nullif(v[6], '') AS DOUBLE) AS estimated_gmv,
       CAST(nullif(v[7], '') AS DOUBLE) AS gain_revenue
FROM f"""

PARSE_RECOMMENDATION_FILE_SQL = """
WITH l AS (SELECT DISTINCT line_no, line FROM report_files WHERE file_name = 'recommendations.csv' AND line_no > 1),
f AS (SELECT string_split(line, ';') AS v, line FROM l)
SELECT CAST(nullif(v[1], '') AS INTEGER) AS segment, CAST(nullif(v[2], '') AS INTEGER) AS hour,
       nullif(v[3], '') AS route, nullif(v[4], '') AS carrier, CAST(nullif(v[5], '') AS BIGINT) AS peak_tickets,
       CAST(nullif(v[6], '') AS DOUBLE) AS share_pct, CAST(nullif(v[7], '') AS DOUBLE) AS heavy_pct,
       CAST(nullif(v[8], '') AS DOUBLE) AS opportunity,
       nullif(array_to_string(v[9:], ';'), '') AS message
FROM f"""

EXPORT_RECOMMENDATION_DETAIL_SQL = "SELECT * FROM recommendation_detail"
