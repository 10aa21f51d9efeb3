"""Queries over a data folder holding the stored tables as ``<name>.parquet``.

Each function takes a session and the folder and returns a lazy DataFrame; the
caller decides when to run it.  Queries that start from raw purchases clean
them first (valid rows, one per purchase_id) and, where no fitted segment model
is given, use the stand-in segment ``customer_id mod 8``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens import schemas
from ticketlens.functions.cleaning import clean_purchases
from ticketlens.operators import affinity, customers, demand, ingest, prices, recommend, reports, samples
from ticketlens.sources import status
from ticketlens.sources.delimited import parse_report_file
from ticketlens import session
from ticketlens.sources.tables import read_table

# Parameter of the drill-down queries: the segment shown by default.
DRILL_DOWN_SEGMENT = 2

# Raw columns the recommendation pipeline reads.
PIPELINE_INPUTS = ("customer_id", "purchased_at", "origin", "destination", "carrier", "tickets", "gmv")


def _clean(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return clean_purchases(read_table(spark, data_dir, "purchases"), columns)


class PurchasePipeline:
    """The shared steps from raw purchases to peak cells, demand and carrier shares.

    One clean-purchase plan feeds both the activity pre-aggregate and the
    carrier shares.  A query that uses both gives ``clean`` as a written table,
    so that the feed is read and de-duplicated once.
    """

    def __init__(self, spark: SparkSession, data_dir: str | None, segments: DataFrame | None = None,
                 n_peaks: int = 5, materialize: bool = False, clean: DataFrame | None = None):
        # A clean table written by the ingest job can be passed in directly; it is already valid
        # and de-duplicated, so the feed-sized shuffle is skipped (and date filters prune files).
        self.clean = clean if clean is not None else _clean(spark, data_dir, PIPELINE_INPUTS)
        # The heavy-user threshold needs one column of a written table, not the activity rows once more.
        counts = None if clean is None else customers.purchase_counts(clean)
        self.flagged = demand.flag_activity(demand.customer_activity(self.clean), segments=segments, counts=counts)
        self.shares = recommend.carrier_route_share(self.clean)
        if materialize:
            # For callers that run several actions: the activity and share tables (far smaller
            # than the purchases) are written to the shared folder once, so later actions
            # start from them instead of re-reading and re-de-duplicating the feed.
            self.flagged = session.materialize(self.flagged, "activity")
            self.shares = session.materialize(self.shares, "shares")
        self.hourly = demand.hourly_demand(self.flagged)
        self.peaks = demand.rank_hours(self.hourly, n_peaks)
        self.demand = demand.peak_route_demand(self.flagged, self.peaks)

    def top_recommendations(self, k: int = 3) -> DataFrame:
        return recommend.top_recommendations(self.demand, self.shares, k)

    def hourly_recommendations(self, k: int = 5) -> DataFrame:
        return recommend.hourly_recommendations(self.demand, self.shares, k)


def _pipeline_over_written_purchases(spark: SparkSession, data_dir: str) -> PurchasePipeline:
    """The pipeline for queries that use demand and shares: the feed is de-duplicated once, and only needed columns are written."""
    clean = _clean(spark, data_dir, PIPELINE_INPUTS).drop("purchase_id", "origin", "destination")
    return PurchasePipeline(spark, None, clean=session.materialize(clean, "clean-purchases"))


# ------------------------------------------------------------ stored report tables


def filter_top_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.filter_top_ranks(read_table(spark, data_dir, "hour_peaks"))


def segment_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.segment_detail(read_table(spark, data_dir, "recommendation_detail"), DRILL_DOWN_SEGMENT)


def coerce_opportunity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.coerce_opportunity(read_table(spark, data_dir, "recommendation_detail"))


def purchases_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.purchases_by_hour(read_table(spark, data_dir, "hour_peaks"))


def peak_hour_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.peak_hour_digest(read_table(spark, data_dir, "hour_peaks"))


def attach_segment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.attach_segment_labels(
        read_table(spark, data_dir, "hour_peaks"), read_table(spark, data_dir, "segment_profiles")
    )


def business_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.business_overview(read_table(spark, data_dir, "segment_profiles"))


def top_hours_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_hours_matrix(read_table(spark, data_dir, "hour_peaks"))


def best_segment_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.best_segment_by_score(read_table(spark, data_dir, "hour_peaks"))


def recommendation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.recommendation_totals(read_table(spark, data_dir, "conversion_potential"))


def ticket_opportunity_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ticket_opportunity_by_segment(read_table(spark, data_dir, "conversion_potential"))


def distinct_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_segments(read_table(spark, data_dir, "recommendation_detail"))


def opportunity_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.opportunity_by_carrier(read_table(spark, data_dir, "recommendation_detail"), DRILL_DOWN_SEGMENT)


def busiest_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.busiest_hour(read_table(spark, data_dir, "hour_peaks"))


def peak_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.peak_leaders(reports.busiest_hour(read_table(spark, data_dir, "hour_peaks")))


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.profile_report(read_table(spark, data_dir, "segment_profiles"))


def peak_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.peak_summary_report(reports.busiest_hour(read_table(spark, data_dir, "hour_peaks")))


def kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.kpi_report(
        read_table(spark, data_dir, "segment_profiles"),
        read_table(spark, data_dir, "hour_peaks"),
        read_table(spark, data_dir, "conversion_potential"),
    )


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.stored_peak_ranks(read_table(spark, data_dir, "hour_peaks"))


# ------------------------------------------------------------ from raw purchases


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_features(_clean(spark, data_dir, customers.FEATURE_INPUTS))


def flag_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = customers.purchase_counts(_clean(spark, data_dir, ("customer_id", "origin", "destination")))
    return customers.flag_heavy_users(counts)


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    # Means and medians both start from the customers, which are written once.
    per_customer = session.materialize(customers.per_customer_means(_clean(spark, data_dir, customers.FEATURE_INPUTS)), "customer-means")
    return customers.segment_profile(customers.with_segment(per_customer))


def describe_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    per_customer = customers.per_customer_means(_clean(spark, data_dir, customers.FEATURE_INPUTS))
    return customers.describe_segments(customers.with_segment(per_customer))


def heavy_users_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = customers.purchase_counts(_clean(spark, data_dir, ("customer_id", "origin", "destination")))
    return customers.heavy_users_by_segment(customers.with_segment(customers.flag_heavy_users(counts)))


def approx_heavy_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = customers.purchase_counts(_clean(spark, data_dir, ("customer_id", "origin", "destination")))
    return customers.approx_heavy_threshold(counts)


def approx_segment_median_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    per_customer = customers.per_customer_means(_clean(spark, data_dir, customers.FEATURE_INPUTS))
    return customers.approx_segment_median_gmv(customers.with_segment(per_customer))


def enrich_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = _clean(spark, data_dir, (*PIPELINE_INPUTS, "has_return"))
    return demand.enrich_purchases(clean)


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return PurchasePipeline(spark, data_dir).hourly


def peak_route_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return PurchasePipeline(spark, data_dir).demand


def carrier_route_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.carrier_route_share(_clean(spark, data_dir, ("origin", "destination", "carrier", "tickets", "gmv")))


def score_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    p = PurchasePipeline(spark, None, clean=session.materialize(_clean(spark, data_dir, PIPELINE_INPUTS), "clean-purchases"))
    return recommend.score_opportunities(p.demand, p.shares)


def top_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipeline_over_written_purchases(spark, data_dir).top_recommendations(3)


def hourly_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return PurchasePipeline(spark, data_dir).hourly_recommendations(5)


def conversion_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.conversion_potential(PurchasePipeline(spark, data_dir).hourly_recommendations(5))


def recommendation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.recommendation_report(_pipeline_over_written_purchases(spark, data_dir).top_recommendations(3))


def carrier_opportunity_from_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = PurchasePipeline(spark, data_dir).hourly_recommendations(5)
    return (
        recs.where(F.col("segment") == DRILL_DOWN_SEGMENT)
        .groupBy("carrier")
        .agg(F.sum("opportunity").alias("opportunity"), F.count(F.lit(1)).alias("recommendations"))
    )


def top_hours_matrix_from_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_hours_matrix(PurchasePipeline(spark, data_dir).peaks)


def segment_peak_hours_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = _clean(spark, data_dir, (*PIPELINE_INPUTS, "has_return"))
    flagged = demand.flag_activity(demand.customer_activity(clean))
    peaks = demand.rank_hours(demand.hourly_demand(flagged))
    labels = customers.describe_segments(customers.with_segment(customers.per_customer_means(clean)))
    return reports.attach_segment_labels(peaks, labels)


def route_customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return affinity.route_customer_counts(_clean(spark, data_dir, ("customer_id", "origin", "destination", "tickets")))


def route_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return affinity.route_pairs(_clean(spark, data_dir, ("customer_id", "origin", "destination")))


def top_route_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return affinity.top_route_pairs(route_pairs(spark, data_dir), 20)


def approx_route_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return affinity.approx_route_customers(_clean(spark, data_dir, ("customer_id", "origin", "destination")))


def approx_distinct_customers_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return affinity.approx_distinct_customers_by_hour(
        _clean(spark, data_dir, ("customer_id", "purchased_at", "origin", "destination"))
    )


def route_price_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.price_sensitivity(_clean(spark, data_dir, prices.PRICE_INPUTS))


def weighted_purchase_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ("customer_id", "purchased_at", "origin", "destination", "carrier", "channel", "tickets", "gmv")
    return samples.weighted_sample(_clean(spark, data_dir, columns))


# ------------------------------------------------------------ feed audits


def duplicate_purchase_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.duplicate_purchase_audit(read_table(spark, data_dir, "purchases").select("purchase_id"))


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.late_arrival_audit(read_table(spark, data_dir, "purchases"))


# ------------------------------------------------------------ report files


def parse_profile_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_report_file(read_table(spark, data_dir, "report_files"), "segment_profile.csv", schemas.SEGMENT_PROFILES)


def parse_peaks_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_report_file(read_table(spark, data_dir, "report_files"), "peak_hours.csv", schemas.HOUR_PEAKS)


def parse_recommendation_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_report_file(
        read_table(spark, data_dir, "report_files"), "recommendations.csv", schemas.RECOMMENDATIONS, ragged_tail=True
    )


def parse_conversion_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_report_file(read_table(spark, data_dir, "report_files"), "conversion.csv", schemas.CONVERSION_POTENTIAL)


def report_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return status.report_file_status(read_table(spark, data_dir, "report_files"))
