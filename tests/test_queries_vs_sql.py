"""Each query against its reference SQL, run by DuckDB over the same Parquet tables."""

import os

import pytest

from tests.helpers import compare
from ticketlens.operators import affinity, customers, demand, ingest, recommend, reports
from ticketlens.plans import published, queries as q
from ticketlens.sources import status

CASES = {
    "duplicate_purchase_audit": (q.duplicate_purchase_audit, ingest.DUPLICATE_PURCHASE_AUDIT_SQL),
    "late_arrival_audit": (q.late_arrival_audit, ingest.LATE_ARRIVAL_AUDIT_SQL),
    "ingest_purchases": (published.ingest_purchases, ingest.INGEST_PURCHASES_SQL),
    "purchase_quarantine": (published.purchase_quarantine, ingest.PURCHASE_QUARANTINE_SQL),
    "parse_profile_file": (q.parse_profile_file, ingest.PARSE_PROFILE_FILE_SQL),
    "parse_peaks_file": (q.parse_peaks_file, ingest.PARSE_PEAKS_FILE_SQL),
    "parse_recommendation_file": (q.parse_recommendation_file, ingest.PARSE_RECOMMENDATION_FILE_SQL),
    "parse_conversion_file": (q.parse_conversion_file, ingest.PARSE_CONVERSION_FILE_SQL),
    "export_recommendation_detail": (published.export_recommendation_detail, ingest.EXPORT_RECOMMENDATION_DETAIL_SQL),
    "report_file_status": (q.report_file_status, status.REPORT_FILE_STATUS_SQL),
    "filter_top_ranks": (q.filter_top_ranks, reports.FILTER_TOP_RANKS_SQL),
    "segment_detail": (q.segment_detail, reports.SEGMENT_DETAIL_SQL),
    "coerce_opportunity": (q.coerce_opportunity, reports.COERCE_OPPORTUNITY_SQL),
    "purchases_by_hour": (q.purchases_by_hour, reports.PURCHASES_BY_HOUR_SQL),
    "peak_hour_digest": (q.peak_hour_digest, reports.PEAK_HOUR_DIGEST_SQL),
    "attach_segment_labels": (q.attach_segment_labels, reports.ATTACH_SEGMENT_LABELS_SQL),
    "business_overview": (q.business_overview, reports.BUSINESS_OVERVIEW_SQL),
    "top_hours_matrix": (q.top_hours_matrix, reports.TOP_HOURS_MATRIX_SQL),
    "best_segment_by_score": (q.best_segment_by_score, reports.BEST_SEGMENT_BY_SCORE_SQL),
    "recommendation_totals": (q.recommendation_totals, reports.RECOMMENDATION_TOTALS_SQL),
    "ticket_opportunity_by_segment": (q.ticket_opportunity_by_segment, reports.TICKET_OPPORTUNITY_BY_SEGMENT_SQL),
    "distinct_segments": (q.distinct_segments, reports.DISTINCT_SEGMENTS_SQL),
    "opportunity_by_carrier": (q.opportunity_by_carrier, reports.OPPORTUNITY_BY_CARRIER_SQL),
    "segment_drilldown_job": (published.segment_drilldown_job, reports.CARRIER_OPPORTUNITY_SQL),
    "busiest_hour": (q.busiest_hour, reports.BUSIEST_HOUR_SQL),
    "peak_leaders": (q.peak_leaders, reports.PEAK_LEADERS_SQL),
    "profile_report": (q.profile_report, reports.PROFILE_REPORT_SQL),
    "peak_summary_report": (q.peak_summary_report, reports.PEAK_SUMMARY_REPORT_SQL),
    "kpi_report": (q.kpi_report, reports.KPI_REPORT_SQL),
    "dashboard_refresh_job": (published.dashboard_refresh_job, reports.KPI_REPORT_SQL),
    "peak_hours": (q.peak_hours, demand.PEAK_HOURS_SQL),
    "enrich_purchases": (q.enrich_purchases, demand.ENRICH_PURCHASES_SQL),
    "hourly_demand": (q.hourly_demand, demand.HOURLY_DEMAND_SQL),
    "peak_route_demand": (q.peak_route_demand, demand.PEAK_ROUTE_DEMAND_SQL),
    "top_hours_matrix_from_purchases": (q.top_hours_matrix_from_purchases, demand.TOP_HOURS_MATRIX_FROM_PURCHASES_SQL),
    "segment_peak_hours_with_labels": (q.segment_peak_hours_with_labels, demand.SEGMENT_PEAK_HOURS_WITH_LABELS_SQL),
    "customer_features": (q.customer_features, customers.CUSTOMER_FEATURES_SQL),
    "flag_heavy_users": (q.flag_heavy_users, customers.FLAG_HEAVY_USERS_SQL),
    "segment_profile": (q.segment_profile, customers.SEGMENT_PROFILE_SQL),
    "describe_segments": (q.describe_segments, customers.DESCRIBE_SEGMENTS_SQL),
    "heavy_users_by_segment": (q.heavy_users_by_segment, customers.HEAVY_USERS_BY_SEGMENT_SQL),
    "carrier_route_share": (q.carrier_route_share, recommend.CARRIER_ROUTE_SHARE_SQL),
    "score_opportunities": (q.score_opportunities, recommend.SCORE_OPPORTUNITIES_SQL),
    "top_recommendations": (q.top_recommendations, recommend.TOP_RECOMMENDATIONS_SQL),
    "hourly_recommendations": (q.hourly_recommendations, recommend.HOURLY_RECOMMENDATIONS_SQL),
    "conversion_potential": (q.conversion_potential, recommend.CONVERSION_POTENTIAL_SQL),
    "conversion_potential_job": (published.conversion_potential_job, recommend.CONVERSION_POTENTIAL_SQL),
    "carrier_opportunity_from_purchases": (
        q.carrier_opportunity_from_purchases,
        recommend.CARRIER_OPPORTUNITY_FROM_PURCHASES_SQL,
    ),
    "kpi_report_from_purchases": (published.kpi_report_from_purchases, recommend.KPI_REPORT_FROM_PURCHASES_SQL),
    "route_customer_counts": (q.route_customer_counts, affinity.ROUTE_CUSTOMER_COUNTS_SQL),
    "route_pairs": (q.route_pairs, affinity.ROUTE_PAIRS_SQL),
    "top_route_pairs": (q.top_route_pairs, affinity.TOP_ROUTE_PAIRS_SQL),
    "route_affinity_job": (published.route_affinity_job, affinity.TOP_ROUTE_PAIRS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, name):
    func, sql = CASES[name]
    problem = compare(func(spark, sf001), sql, sf001)
    assert problem is None, f"{name}: {problem}"


ODD_CASES = [
    "ingest_purchases",
    "purchase_quarantine",
    "hourly_demand",
    "top_recommendations",
    "conversion_potential",
    "route_pairs",
    "report_file_status",
    "export_recommendation_detail",
    "coerce_opportunity",
    "segment_drilldown_job",
    "kpi_report",
    "segment_profile",
]


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    if not os.path.isdir(odd_dir):
        pytest.skip("no odd-row tables")
    func, sql = CASES[name]
    problem = compare(func(spark, odd_dir), sql, odd_dir)
    assert problem is None, f"{name}: {problem}"
