"""Declared schemas of the raw feed and the stored report tables.

Reading with a declared schema avoids an inference pass over the data and makes
a drifting feed fail loudly instead of silently changing column types.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 2)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw purchase feed, one row per delivery (a purchase may be delivered twice).
PURCHASES = _schema(
    ("purchase_id", LongType()),
    ("customer_id", LongType()),
    ("purchased_at", TimestampNTZType()),
    ("origin", StringType()),
    ("destination", StringType()),
    ("carrier", StringType()),
    ("tickets", LongType()),
    ("gmv", MONEY),
    ("has_return", BooleanType()),
    ("channel", StringType()),
    ("loaded_at", TimestampNTZType()),
)

# Clean purchase table written by the ingest job, partitioned by purchase_date.
CLEAN_PURCHASES = _schema(
    ("purchase_id", LongType()),
    ("customer_id", LongType()),
    ("purchased_at", TimestampNTZType()),
    ("purchase_date", DateType()),
    ("origin", StringType()),
    ("destination", StringType()),
    ("route", StringType()),
    ("carrier", StringType()),
    ("tickets", LongType()),
    ("gmv", MONEY),
    ("has_return", BooleanType()),
    ("channel", StringType()),
    ("loaded_at", TimestampNTZType()),
)

QUARANTINE = _schema(("purchase_id", LongType()), ("reason", StringType()))

HOUR_PEAKS = _schema(
    ("segment", IntegerType()),
    ("hour", IntegerType()),
    ("purchases", LongType()),
    ("tickets", LongType()),
    ("gmv", DoubleType()),
    ("heavy_purchases", LongType()),
    ("heavy_ratio", DoubleType()),
    ("score", DoubleType()),
    ("hour_rank", IntegerType()),
    ("processed_at", TimestampNTZType()),
)

SEGMENT_PROFILES = _schema(
    ("segment", IntegerType()),
    ("customers", LongType()),
    ("avg_gmv", DoubleType()),
    ("median_gmv", DoubleType()),
    ("avg_tickets", DoubleType()),
    ("return_rate", DoubleType()),
    ("return_pct", DoubleType()),
    ("label", StringType()),
)

CONVERSION_POTENTIAL = _schema(
    ("segment", IntegerType()),
    ("hour", IntegerType()),
    ("recommendations", LongType()),
    ("gross_tickets", LongType()),
    ("gain_tickets", DoubleType()),
    ("estimated_gmv", DoubleType()),
    ("gain_revenue", DoubleType()),
)

RECOMMENDATION_DETAIL = _schema(
    ("segment", IntegerType()),
    ("hour", IntegerType()),
    ("route", StringType()),
    ("carrier", StringType()),
    ("peak_tickets", LongType()),
    ("share_pct", DoubleType()),
    ("heavy_pct", DoubleType()),
    ("opportunity", StringType()),
    ("message", StringType()),
)

RECOMMENDATIONS = _schema(
    ("segment", IntegerType()),
    ("hour", IntegerType()),
    ("route", StringType()),
    ("carrier", StringType()),
    ("peak_tickets", LongType()),
    ("share_pct", DoubleType()),
    ("heavy_pct", DoubleType()),
    ("opportunity", DoubleType()),
    ("message", StringType()),
)

REPORT_FILES = _schema(
    ("file_name", StringType()),
    ("line_no", IntegerType()),
    ("line", StringType()),
)

# Stored tables by name, as read by ``sources.tables.read_table``.
TABLES = {
    "purchases": PURCHASES,
    "hour_peaks": HOUR_PEAKS,
    "segment_profiles": SEGMENT_PROFILES,
    "conversion_potential": CONVERSION_POTENTIAL,
    "recommendation_detail": RECOMMENDATION_DETAIL,
    "report_files": REPORT_FILES,
}
