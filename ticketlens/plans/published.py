"""Queries that run a publishing job and return what it wrote, read back.

Each call writes into a fresh folder under the session's shared folder
(``spark.checkpoint.dir``), so results survive the job and concurrent runs do
not collide.  Reading the written table back also cuts the lineage: the
returned DataFrame depends on the files, not on the job's plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ticketlens import schemas
from ticketlens.functions.cleaning import clean_purchases
from ticketlens.operators import customers, date_ranges, recommend, reports
from ticketlens.plans import jobs, market_jobs
from ticketlens.plans.queries import PIPELINE_INPUTS, PurchasePipeline
from ticketlens.session import materialize, new_run_dir
from ticketlens.sources.delimited import read_delimited
from ticketlens.sources.tables import read_if_present, read_table

# Customers first seen on or after this time are scored into segments fitted on earlier ones.
NEW_CUSTOMER_CUTOFF = dt.datetime(2025, 7, 1)


def ingest_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = jobs.ingest_job(read_table(spark, data_dir, "purchases"), new_run_dir(spark, "ingest"))
    return jobs.read_clean(spark, paths["clean"])


def purchase_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = jobs.ingest_job(read_table(spark, data_dir, "purchases"), new_run_dir(spark, "ingest"))
    return spark.read.schema(schemas.QUARANTINE).parquet(paths["quarantine"])


def customer_segmentation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = jobs.segmentation_job(spark, read_table(spark, data_dir, "purchases"), new_run_dir(spark, "segments"))
    return spark.read.parquet(paths["profile"])


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "segment-customers")
    clean = clean_purchases(read_table(spark, data_dir, "purchases"), customers.FEATURE_INPUTS)
    model, assigned = jobs.customer_segments(clean)
    model.save(spark, f"{run}/model")
    assigned.select("customer_id", "segment").write.mode("overwrite").parquet(f"{run}/customer_segments")
    return spark.read.parquet(f"{run}/customer_segments")


def assign_segments_to_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "new-customers")
    jobs.assign_new_customers(read_table(spark, data_dir, "purchases"), NEW_CUSTOMER_CUTOFF).write.mode(
        "overwrite"
    ).parquet(run)
    return spark.read.parquet(run)


def peak_hours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    path = jobs.peak_hours_job(spark, data_dir, new_run_dir(spark, "peak-hours"))
    return read_delimited(spark, path, schemas.HOUR_PEAKS)


def route_recommendation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    path = jobs.route_recommendation_job(spark, data_dir, new_run_dir(spark, "recommendations"))
    return read_delimited(spark, path, schemas.RECOMMENDATIONS)


def conversion_potential_job(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = jobs.conversion_potential_job(spark, data_dir, new_run_dir(spark, "conversion"))
    return spark.read.parquet(paths["conversion"])


def route_affinity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    path = jobs.route_affinity_job(read_table(spark, data_dir, "purchases"), new_run_dir(spark, "route-pairs"))
    return spark.read.parquet(path)


def dashboard_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, written = jobs.dashboard_refresh_job(
        read_if_present(spark, data_dir, "segment_profiles"), read_if_present(spark, data_dir, "hour_peaks"), read_if_present(spark, data_dir, "conversion_potential"),
        new_run_dir(spark, "dashboard"),
    )
    return spark.read.parquet(written["kpi_report"])


def fitted_segment_peaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best selling hours of each learned segment, labelled."""
    paths = jobs.fitted_peaks_job(spark, read_table(spark, data_dir, "purchases"), new_run_dir(spark, "fitted-peaks"))
    return spark.read.parquet(paths["peaks"])


def fitted_segment_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best carrier openings of each learned segment."""
    paths = jobs.fitted_recommendations_job(
        spark, read_table(spark, data_dir, "purchases"), new_run_dir(spark, "fitted-recommendations"))
    return spark.read.parquet(paths["recommendations"])


def segment_profile_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, spend, tickets and return rate of each learned segment."""
    paths = jobs.segmentation_job(spark, read_table(spark, data_dir, "purchases"), new_run_dir(spark, "segments"))
    return spark.read.parquet(paths["profile"]).drop("label")


def report_files_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPI table from the delimited report files."""
    _, written = jobs.report_files_dashboard_job(
        read_table(spark, data_dir, "report_files"), new_run_dir(spark, "report-files"))
    return spark.read.parquet(written["kpi_report"])


def segment_drilldown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opportunity per carrier for every segment that a reader may choose."""
    paths = jobs.segment_drilldown_job(
        read_table(spark, data_dir, "recommendation_detail"), new_run_dir(spark, "drilldown"))
    return spark.read.parquet(paths["carriers"])


def next_route_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to three routes that each customer may buy next."""
    paths = market_jobs.next_route_job(read_table(spark, data_dir, "purchases"), new_run_dir(spark, "next-routes"))
    return spark.read.parquet(paths["recommendations"])


def next_route_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often such recommendations came true, beside the most popular routes."""
    paths = market_jobs.next_route_backtest_job(read_table(spark, data_dir, "purchases"), new_run_dir(spark, "next-route-backtest"))
    return spark.read.parquet(paths["rates"])


def separate_return_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trips that customers bought as two single purchases."""
    paths = market_jobs.separate_return_trips_job(read_table(spark, data_dir, "purchases"), new_run_dir(spark, "return-trips"))
    return spark.read.parquet(paths["trips"])


def customer_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers still buying by month since their first purchase."""
    paths = market_jobs.customer_retention_job(read_table(spark, data_dir, "purchases"), new_run_dir(spark, "retention"))
    return spark.read.parquet(paths["retention"])


def route_demand_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily demand per route: the last four known weeks with their test forecast, and the next four."""
    paths = market_jobs.route_demand_forecast_job(read_table(spark, data_dir, "purchases"), new_run_dir(spark, "forecast"))
    return spark.read.parquet(paths["test"], paths["next"])


def carrier_share_shifts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest change in share of every carrier on every route."""
    paths = market_jobs.carrier_share_shifts_job(read_table(spark, data_dir, "purchases"), new_run_dir(spark, "share-shifts"))
    return spark.read.parquet(paths["changes"])


def customers_by_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers of all ranges of whole months, from the stored summaries alone."""
    paths = market_jobs.customer_summaries_job(read_table(spark, data_dir, "purchases"), new_run_dir(spark, "customer-summaries"))
    ranges = date_ranges.month_ranges(spark.read.parquet(paths["days"]))
    return date_ranges.customers_in_ranges(ranges, spark.read.parquet(*paths.values()))


def monthly_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales in total and by channel, route and carrier."""
    paths = market_jobs.monthly_sales_job(read_table(spark, data_dir, "purchases"), new_run_dir(spark, "monthly-sales"))
    return spark.read.parquet(paths["sales"])


def segment_migration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How customers moved between the segments learned on the first year."""
    paths = market_jobs.segment_migration_job(read_table(spark, data_dir, "purchases"), new_run_dir(spark, "segment-migration"))
    return spark.read.parquet(paths["moves"])


def repurchase_likelihood_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's likelihood to buy in the last 30 days, and whether they did."""
    paths = market_jobs.repurchase_likelihood_job(read_table(spark, data_dir, "purchases"), new_run_dir(spark, "repurchase"))
    return spark.read.parquet(paths["tested"])


def kpi_report_from_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPI table built end to end from raw purchases.

    The feed is cleaned and de-duplicated once.  The three small inputs (profile,
    peak rows, conversion estimate) are written before the report, so that its
    several branches read tiny tables.
    """
    run = new_run_dir(spark, "kpi")
    clean = clean_purchases(read_table(spark, data_dir, "purchases"), (*PIPELINE_INPUTS, "has_return"))
    clean = materialize(clean, "clean-purchases")
    pipeline = PurchasePipeline(spark, None, clean=clean, materialize=True)
    per_customer = materialize(customers.with_segment(customers.per_customer_means(clean)), "kpi-customers")
    profile = customers.segment_profile(per_customer)
    conversion = recommend.conversion_potential(pipeline.hourly_recommendations(5))
    inputs = {"profile": profile, "peaks": pipeline.peaks, "conversion": conversion}
    for name, df in inputs.items():
        df.write.mode("overwrite").parquet(f"{run}/{name}")
    small = {name: spark.read.parquet(f"{run}/{name}") for name in inputs}
    reports.kpi_report(small["profile"], small["peaks"], small["conversion"]).write.mode("overwrite").parquet(
        f"{run}/kpi_report"
    )
    return spark.read.parquet(f"{run}/kpi_report")


def export_recommendation_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.export_recommendation_detail(
        read_table(spark, data_dir, "recommendation_detail"), new_run_dir(spark, "detail-export")
    )
