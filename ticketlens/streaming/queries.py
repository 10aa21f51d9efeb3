"""The streaming jobs run over the stored purchases table, from its first file to its last."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketlens import schemas
from ticketlens.session import new_run_dir
from ticketlens.streaming import feed


def streaming_ingest_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    stream, run = feed.read_table_feed(spark, data_dir), new_run_dir(spark, "stream")
    paths = feed.ingest_stream(stream, f"{run}/out", f"{run}/checkpoints")
    return spark.read.schema(schemas.CLEAN_PURCHASES).parquet(paths["clean"]).select(*schemas.CLEAN_PURCHASES.names)


def streaming_hourly_route_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    stream, run = feed.read_table_feed(spark, data_dir), new_run_dir(spark, "stream")
    return feed.hourly_route_demand_table(spark, feed.hourly_route_demand_stream(stream, f"{run}/out", f"{run}/checkpoints"))


def streaming_carrier_route_share(spark: SparkSession, data_dir: str) -> DataFrame:
    stream, run = feed.read_table_feed(spark, data_dir), new_run_dir(spark, "stream")
    return feed.carrier_route_share_table(spark, feed.carrier_route_share_stream(stream, f"{run}/out", f"{run}/checkpoints"))


def streaming_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    stream, run = feed.read_table_feed(spark, data_dir), new_run_dir(spark, "stream")
    return feed.customer_features_table(spark, feed.customer_features_stream(stream, f"{run}/out", f"{run}/checkpoints"))


def streaming_segment_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    stream, run = feed.read_table_feed(spark, data_dir), new_run_dir(spark, "stream")
    return feed.segment_hourly_demand_table(
        spark, feed.segment_hourly_demand_stream(stream, f"{run}/out", f"{run}/checkpoints")
    )


def streaming_customer_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    stream, run = feed.read_table_feed(spark, data_dir), new_run_dir(spark, "stream")
    return feed.customer_journeys_table(spark, feed.customer_journeys_stream(stream, f"{run}/out", f"{run}/checkpoints"))


def streaming_daily_sales_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    stream, run = feed.read_table_feed(spark, data_dir), new_run_dir(spark, "stream")
    return spark.read.parquet(feed.daily_sales_stream(stream, f"{run}/out", f"{run}/checkpoints"))


# Reference SQL: the streaming results equal the batch results over the whole table.
STREAMING_HOURLY_ROUTE_DEMAND_SQL = """
WITH clean AS (
    SELECT DISTINCT purchase_id, customer_id, purchased_at, trim(origin, ' \t\n\r') AS origin,
           trim(destination, ' \t\n\r') AS destination, tickets, gmv
    FROM purchases
    WHERE customer_id IS NOT NULL AND carrier IS NOT NULL AND tickets IS NOT NULL AND gmv IS NOT NULL
      AND tickets >= 0 AND gmv >= 0
      AND coalesce(trim(origin, ' \t\n\r'), '') <> '' AND coalesce(trim(destination, ' \t\n\r'), '') <> '')
SELECT origin || ' -> ' || destination AS route, CAST(hour(purchased_at) AS INTEGER) AS hour,
       count(*) AS purchases, sum(tickets)::BIGINT AS tickets, CAST(sum(gmv) AS DOUBLE) AS gmv
FROM clean GROUP BY 1, 2"""


