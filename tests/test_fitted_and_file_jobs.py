"""Jobs over learned segments, dashboards from report files, and inputs that lack columns."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ticketlens.functions.cleaning import clean_purchases
from ticketlens.operators import demand
from ticketlens.operators.segmentation import SegmentModel
from ticketlens.plans import jobs, published, queries as q
from ticketlens.sources.delimited import BOM
from ticketlens.sources.tables import read_table


@pytest.fixture(scope="module")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def out_dir():
    return tempfile.mkdtemp(prefix="ticketlens-jobs-")


def test_peaks_of_learned_segments(spark, small):
    out = out_dir()
    raw = read_table(spark, small, "purchases")
    paths = jobs.fitted_peaks_job(spark, raw, out)
    peaks = spark.read.parquet(paths["peaks"])
    ranks = {r.segment: sorted(r.ranks) for r in peaks.groupBy("segment").agg(F.collect_list("hour_rank").alias("ranks")).collect()}
    assert sorted(ranks) == list(range(8)) and all(r == list(range(1, len(r) + 1)) for r in ranks.values())
    assert peaks.where("label IS NULL").count() == 0
    # The kept model gives the same members again, and the hours follow from them.
    members = spark.read.parquet(paths["segments"])
    again = SegmentModel.load(spark, paths["model"]).assign(members.drop("segment"))
    assert again.join(members, ["customer_id", "segment"]).count() == members.count()
    clean = clean_purchases(raw)
    hours = clean.join(members, "customer_id").groupBy("segment", F.hour("purchased_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("purchases"), F.sum(clean.tickets).alias("tickets"))
    assert peaks.join(hours, ["segment", "hour", "purchases", "tickets"]).count() == peaks.count()


def test_recommendations_of_learned_segments(spark, small):
    paths = jobs.fitted_recommendations_job(spark, read_table(spark, small, "purchases"), out_dir())
    found = spark.read.parquet(paths["recommendations"]).collect()
    assert {r.segment for r in found} == set(range(8)) and len(found) <= 24
    for r in found:
        assert r.opportunity == pytest.approx(
            r.peak_tickets * (1 - r.share_pct / 100) * (0.5 + 0.5 * r.heavy_pct / 100), rel=0.01, abs=0.02)
    assert spark.read.parquet(paths["conversion_potential"]).count() > 0


def test_profile_of_learned_segments(spark, small):
    rows = published.segment_profile_fitted(spark, small).orderBy("segment").collect()
    customers = clean_purchases(read_table(spark, small, "purchases")).select("customer_id").distinct().count()
    assert sum(r.customers for r in rows) == customers
    assert [r.avg_gmv for r in rows] == sorted(r.avg_gmv for r in rows)


def test_enriched_purchases_take_given_segments(spark, small):
    clean = clean_purchases(read_table(spark, small, "purchases"))
    segments = clean.select("customer_id", (F.col("customer_id") % 3).alias("segment")).distinct()
    rows = demand.enrich_purchases(clean, segments=segments)
    assert rows.count() == clean.count() and rows.where("segment <> customer_id % 3").count() == 0


OLD_HEADERS = {
    "segment_profile.csv": "label=perfil_textual,segment=cluster,customers=qtd_clientes,avg_gmv=gmv_medio_cliente,return_rate=pct_retorno",
    "peak_hours.csv": "segment=cluster,hour=hora,purchases=compras,heavy_purchases=heavy_tickets,hour_rank=rank_hora",
    "conversion.csv": "segment=cluster,hour=hora,recommendations=qtd_recomendacoes,gross_tickets=potencial_bruto_tickets,"
                      "gain_tickets=potencial_ganho_tickets,gain_revenue=potencial_ganho_reais_60",
}


def kpis(spark, files):
    status, written = jobs.report_files_dashboard_job(files, out_dir())
    return status, sorted(map(tuple, spark.read.parquet(written["kpi_report"]).collect())), written


def test_dashboard_from_files_with_either_names(spark, small):
    files = read_table(spark, small, "report_files")
    status, found, written = kpis(spark, files)
    assert set(status.values()) == {"ok"} and len(found) == 11 and "carrier_opportunity" in written
    rows = []
    for r in files.collect():
        line = r.line
        if r.line_no == 1:
            old = dict(p.split("=") for p in OLD_HEADERS.get(r.file_name, "=").split(","))
            line = ";".join(old.get(name.lstrip(BOM), name) for name in line.split(";"))
        rows.append((r.file_name, r.line_no, line))
    renamed = spark.createDataFrame(rows, files.schema)
    assert renamed.where("line LIKE '%qtd_clientes%' OR line LIKE '%rank_hora%'").count() == 2
    assert kpis(spark, renamed)[1] == found


def test_files_that_are_absent_or_empty_leave_out_their_section(spark, small):
    files = read_table(spark, small, "report_files")
    _, found, _ = kpis(spark, files)
    status, rest, _ = kpis(spark, files.where("file_name <> 'conversion.csv' AND (file_name <> 'peak_hours.csv' OR line_no = 1)"))
    assert (status["conversion_potential"], status["hour_peaks"]) == ("missing", "empty")
    assert rest == [r for r in found if r[0] == "overview"]
    assert kpis(spark, files.where("false"))[1] == []


def test_stored_tables_that_lack_columns(spark, small):
    folder = out_dir()
    for table, dropped in {"segment_profiles": "return_rate", "hour_peaks": "score", "conversion_potential": "hour",
                           "recommendation_detail": "segment", "purchases": "carrier"}.items():
        spark.read.parquet(f"{small}/{table}.parquet").drop(dropped).write.parquet(f"{folder}/{table}.parquet")
    assert q.business_overview(spark, folder).first().return_rate == 0
    with pytest.raises(ValueError, match="segment"):
        q.segment_detail(spark, folder)
    with pytest.raises(ValueError, match="carrier"):
        q.hourly_demand(spark, folder)
    assert {r.section for r in published.dashboard_refresh_job(spark, folder).collect()} == {"overview", "recommendations"}


def test_number_with_a_line_break_is_no_number(spark):
    from ticketlens.operators import reports

    rows = spark.createDataFrame([("12\n",), ("12",)], "opportunity string")
    assert [r.opportunity_value for r in reports.coerce_opportunity(rows).collect()] == [None, 12.0]


def test_a_missing_column_skips_only_what_needs_it(spark, small):
    inputs = {name: read_table(spark, small, name) for name in ("segment_profiles", "hour_peaks", "conversion_potential")}
    _, every = jobs.dashboard_refresh_job(*inputs.values(), out_dir())
    assert set(every) == {"profile_report", "peak_summary_report", "top_hours_matrix", "recommendation_totals", "ticket_opportunity_by_segment", "kpi_report"}
    for name in inputs:
        for column in sorted({c for source, columns in jobs.REPORTS.values() if source == name for c in columns} | {"label"} & set(inputs[name].columns)):
            status, written = jobs.dashboard_refresh_job(*[t.drop(column) if n == name else t for n, t in inputs.items()], out_dir())
            using = {report for report, (source, columns) in jobs.REPORTS.items() if source == name and column in columns}
            sections = {r.section for r in spark.read.parquet(written["kpi_report"]).select("section").distinct().collect()}
            assert set(written) == set(every) - using
            assert sections == {"overview", "peaks", "recommendations"} - using
            assert status[name] == ("lacking" if using else "ok")


def test_the_feed_is_read_once(spark, small):
    """The final plans start from written tables; the feed is read by the job that writes them."""
    for query in (q.score_opportunities, q.segment_profile):
        plan = query(spark, small)._jdf.queryExecution().optimizedPlan().toString()
        assert "loaded_at" not in plan and "purchases.parquet" not in "".join(query(spark, small).inputFiles())
