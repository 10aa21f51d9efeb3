"""End-to-end jobs that publish tables, each writing under an output folder it is given.

Jobs overwrite their outputs, so a rerun -- or a restart after a failure --
leaves exactly one copy of each result.  Spark's file commit protocol makes
each write commit its files together, but the old table is gone from the start
of the write to its end, and a job that writes several tables writes them in
turn: after a stop in between, run the job again before reading.  Lost executors
only cause their tasks to be recomputed.  What several tables of a job need is
written to the shared folder once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens import schemas
from ticketlens.functions.cleaning import clean_purchases
from ticketlens.operators import affinity, customers, ingest, recommend, reports
from ticketlens.operators.segmentation import SegmentModel, fit_segments
from ticketlens.plans.queries import PIPELINE_INPUTS, PurchasePipeline
from ticketlens.sources.delimited import as_schema, parse_report_file, read_delimited, run_time, write_delimited
from ticketlens.session import materialize
from ticketlens.sources.status import check_tables

# ------------------------------------------------------------------ ingest


def ingest_job(raw: DataFrame, out_dir: str) -> dict[str, str]:
    """Validate and de-duplicate the raw feed; write the clean table and the quarantine beside it.

    The clean table is Parquet partitioned by ``purchase_date``; the quarantine
    holds (purchase_id, reason).  The two writes are independent jobs: the
    second shuffles only the failing rows, so nothing the size of the feed is
    cached on executor disks between them.
    """
    clean_path, quarantine_path = f"{out_dir}/clean", f"{out_dir}/quarantine"
    ingest.clean_table(raw).write.mode("overwrite").partitionBy("purchase_date").parquet(clean_path)
    ingest.quarantine_table(raw).write.mode("overwrite").parquet(quarantine_path)
    return {"clean": clean_path, "quarantine": quarantine_path}


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    """The clean purchase table, columns in their declared order."""
    return spark.read.schema(schemas.CLEAN_PURCHASES).parquet(path).select(*ingest.CLEAN_COLUMNS)


# ------------------------------------------------------------------ segments


def customer_segments(clean: DataFrame, k: int = 8, seed: int = 42) -> tuple[SegmentModel, DataFrame]:
    """Fit segments on the customers of clean purchases: (model, customers with features and segment)."""
    # Fitting, numbering and scoring each read the features; writing them to the shared
    # folder computes the purchase aggregation once and cuts the lineage the iterations carry.
    features = materialize(customers.customer_features(clean), "customer-features")
    model = fit_segments(features, k=k, seed=seed)
    return model, model.assign(features, keep=customers.FEATURE_COLUMNS)


def segmentation_job(spark: SparkSession, raw: DataFrame, out_dir: str, k: int = 8, seed: int = 42) -> dict[str, str]:
    """Fit the segment model; write the customer→segment table, the labelled profile and the model.

    The customer table carries each customer's features beside the segment, so
    the profile is computed from that written table rather than from purchases.
    """
    model, assigned = customer_segments(clean_purchases(raw, customers.FEATURE_INPUTS), k, seed)
    paths = {"segments": f"{out_dir}/customer_segments", "profile": f"{out_dir}/segment_profile",
             "model": f"{out_dir}/model"}
    model.save(spark, paths["model"])
    assigned.write.mode("overwrite").parquet(paths["segments"])
    members = spark.read.parquet(paths["segments"])
    profile = customers.segment_profile(members).join(customers.describe_segments(members), "segment", "left")
    profile.write.mode("overwrite").parquet(paths["profile"])
    return paths


def assign_new_customers(raw: DataFrame, cutoff: dt.datetime, k: int = 8, seed: int = 42) -> DataFrame:
    """Fit on customers first seen before ``cutoff`` (purchases before it only); score the later ones.

    New customers get the segment of the nearest fitted centre, from features
    over all their clean purchases, in the fitted scaling -- nothing is refitted.
    """
    clean = clean_purchases(raw, customers.FEATURE_INPUTS)
    limit = F.lit(cutoff).cast("timestamp_ntz")
    model = fit_segments(customers.customer_features(clean.where(F.col("purchased_at") < limit)), k=k, seed=seed)
    features = customers.customer_features(clean, F.min("purchased_at").alias("first_seen"))
    return model.assign(features.where(F.col("first_seen") >= limit))


def fitted_pipeline(spark: SparkSession, raw: DataFrame, out_dir: str) -> tuple[DataFrame, PurchasePipeline]:
    """The purchase pipeline over learned segments, and the customers with features and segment.

    The clean purchases are written once.  The model is saved under ``out_dir`` and loaded again, so
    the customers are assigned by what later runs will use.
    """
    clean = materialize(clean_purchases(raw, (*PIPELINE_INPUTS, "has_return")), "clean-purchases")
    features = materialize(customers.customer_features(clean), "customer-features")
    fit_segments(features).save(spark, f"{out_dir}/model")
    kept = SegmentModel.load(spark, f"{out_dir}/model")
    kept.assign(features, keep=customers.FEATURE_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/customer_segments")
    members = spark.read.parquet(f"{out_dir}/customer_segments")
    return members, PurchasePipeline(spark, None, segments=members, clean=clean, materialize=True)


def fitted_peaks_job(spark: SparkSession, raw: DataFrame, out_dir: str) -> dict[str, str]:
    """Each learned segment's five best hours, with the segment's label."""
    members, pipeline = fitted_pipeline(spark, raw, out_dir)
    labelled = reports.attach_segment_labels(pipeline.peaks, customers.describe_segments(members))
    labelled.write.mode("overwrite").parquet(f"{out_dir}/peak_hours")
    return {"model": f"{out_dir}/model", "segments": f"{out_dir}/customer_segments", "peaks": f"{out_dir}/peak_hours"}


def fitted_recommendations_job(spark: SparkSession, raw: DataFrame, out_dir: str) -> dict[str, str]:
    """Each learned segment's three best openings, the hourly five behind them, and the conversion estimate."""
    _, pipeline = fitted_pipeline(spark, raw, out_dir)
    paths = {name: f"{out_dir}/{name}" for name in ("recommendations", "recommendation_detail", "conversion_potential")}
    recommend.recommendation_report(pipeline.top_recommendations(3)).write.mode("overwrite").parquet(paths["recommendations"])
    pipeline.hourly_recommendations(5).write.mode("overwrite").parquet(paths["recommendation_detail"])
    detail = spark.read.parquet(paths["recommendation_detail"])
    recommend.conversion_potential(detail).write.mode("overwrite").parquet(paths["conversion_potential"])
    return paths


# ------------------------------------------------------------------ peaks and recommendations


def peak_hours_job(spark: SparkSession, raw_dir: str, out_path: str, processed_at: dt.datetime | None = None) -> str:
    """Each segment's five best hours from raw purchases, stamped with one run time, as ``;`` text."""
    peaks = PurchasePipeline(spark, raw_dir).peaks.select(*[c for c in schemas.HOUR_PEAKS.names if c != "processed_at"])
    return write_delimited(peaks, out_path, processed_at or run_time())


def route_recommendation_job(spark: SparkSession, raw_dir: str, out_path: str) -> str:
    """The three best carrier-route-hour openings per segment with a message, as ``;`` text."""
    report = recommend.recommendation_report(PurchasePipeline(spark, raw_dir).top_recommendations(3))
    return write_delimited(report, out_path)


def conversion_potential_job(spark: SparkSession, raw_dir: str, out_dir: str) -> dict[str, str]:
    """Write the hourly five recommendations (the drill-down detail) and the conversion estimate."""
    paths = {"detail": f"{out_dir}/recommendation_detail", "conversion": f"{out_dir}/conversion_potential"}
    PurchasePipeline(spark, raw_dir).hourly_recommendations(5).write.mode("overwrite").parquet(paths["detail"])
    detail = spark.read.parquet(paths["detail"])
    recommend.conversion_potential(detail).write.mode("overwrite").parquet(paths["conversion"])
    return paths


def route_affinity_job(raw: DataFrame, out_path: str, k: int = 20) -> str:
    """Write the ``k`` route pairs with the most common customers."""
    clean = clean_purchases(raw, ("customer_id", "origin", "destination", "carrier", "tickets", "gmv"))
    affinity.top_route_pairs(affinity.route_pairs(clean), k).write.mode("overwrite").parquet(out_path)
    return out_path


# ------------------------------------------------------------------ dashboard tables

# Each report table: the input it is built from, and the columns it cannot do without.
REPORTS = {
    "profile_report": ("segment_profiles", ("segment",)),
    "overview": ("segment_profiles", ("segment",)),
    "peak_summary_report": ("hour_peaks", ("segment", "hour", "purchases", "gmv", "heavy_ratio")),
    "top_hours_matrix": ("hour_peaks", ("segment", "hour", "hour_rank")),
    "peaks": ("hour_peaks", ("segment", "hour", "purchases", "gmv", "heavy_ratio", "score")),
    "recommendation_totals": ("conversion_potential", ("recommendations", "gain_tickets", "gain_revenue")),
    "ticket_opportunity_by_segment": ("conversion_potential", ("segment", "gross_tickets")),
    "recommendations": ("conversion_potential", ("recommendations", "gain_tickets", "gain_revenue")),
}


def dashboard_refresh_job(profile: DataFrame | None, peaks: DataFrame | None, conversion: DataFrame | None,
                          out_dir: str) -> tuple[dict[str, str], dict[str, str]]:
    """Check each input, then write every report table whose columns are there.

    A missing or empty input skips the reports built from it, and a missing column only those that
    need it.  Returns (status per input, path per written table).  An input is ``lacking`` if any of
    its reports is skipped.  The KPI table holds the sections that can be built.
    """
    tables = {"segment_profiles": profile, "hour_peaks": peaks, "conversion_potential": conversion}
    needed = {name: sorted({c for source, columns in REPORTS.values() if source == name for c in columns}) for name in tables}
    status = check_tables(tables, {})
    filled = {name for name, found in status.items() if found == "ok"}
    status |= {name: "lacking" for name in filled if not set(needed[name]) <= set(tables[name].columns)}
    written: dict[str, str] = {}

    def ready(report: str) -> bool:
        source, columns = REPORTS[report]
        return source in filled and set(columns) <= set(tables[source].columns)

    def put(name: str, build: Callable[[DataFrame], DataFrame]) -> None:
        if ready(name):
            written[name] = f"{out_dir}/{name}"
            build(tables[REPORTS[name][0]]).write.mode("overwrite").parquet(written[name])

    put("profile_report", reports.profile_report)
    put("peak_summary_report", lambda t: reports.peak_summary_report(reports.busiest_hour(t)))
    put("top_hours_matrix", reports.top_hours_matrix)
    put("recommendation_totals", reports.recommendation_totals)
    put("ticket_opportunity_by_segment", reports.ticket_opportunity_by_segment)
    written["kpi_report"] = f"{out_dir}/kpi_report"
    kpi_sections(profile if ready("overview") else None, peaks if ready("peaks") else None,
                 conversion if ready("recommendations") else None).write.mode("overwrite").parquet(written["kpi_report"])
    return status, written


def kpi_sections(profile: DataFrame | None, peaks: DataFrame | None, conversion: DataFrame | None) -> DataFrame:
    """The KPI rows of the sections whose input is given (all eleven when all three are, none without any)."""
    parts = []
    if profile is not None:
        parts.append(reports.kpi_overview(profile))
    if peaks is not None:
        parts.append(reports.kpi_peaks(peaks))
    if conversion is not None:
        parts.append(reports.kpi_recommendations(conversion))
    if not parts:
        return SparkSession.active().createDataFrame([], "section string, metric string, value string, detail string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Report files written before the tables had English column names.
OLD_COLUMN_NAMES = {
    "cluster": "segment", "hora": "hour", "compras": "purchases", "heavy_tickets": "heavy_purchases",
    "rank_hora": "hour_rank", "qtd_clientes": "customers", "gmv_medio_cliente": "avg_gmv",
    "gmv_mediano_cliente": "median_gmv", "passagens_media": "avg_tickets", "pct_retorno": "return_rate",
    "percentual_retorno": "return_pct", "perfil_textual": "label", "qtd_recomendacoes": "recommendations",
    "potencial_bruto_tickets": "gross_tickets", "potencial_ganho_tickets": "gain_tickets",
    "potencial_ganho_reais_60": "gain_revenue", "viacao_recomendada": "carrier", "oportunidade": "opportunity",
}


def report_files_dashboard_job(report_files: DataFrame, out_dir: str) -> tuple[dict[str, str], dict[str, str]]:
    """``dashboard_refresh_job`` from the delimited report files, with old or new column names.

    The carrier opportunities per segment come from the exported recommendation detail.
    """
    present = {r.file_name for r in report_files.where("line_no = 1").select("file_name").distinct().collect()}  # a few files

    def table(file_name: str, schema) -> DataFrame | None:
        return parse_report_file(report_files, file_name, schema, renamed=OLD_COLUMN_NAMES) if file_name in present else None

    status, written = dashboard_refresh_job(
        table("segment_profile.csv", schemas.SEGMENT_PROFILES), table("peak_hours.csv", schemas.HOUR_PEAKS),
        table("conversion.csv", schemas.CONVERSION_POTENTIAL), out_dir)
    detail = table("recommendation_detail.csv", schemas.RECOMMENDATION_DETAIL)
    status |= check_tables({"recommendation_detail": detail}, {"recommendation_detail": ("segment", "carrier", "opportunity")})
    if status["recommendation_detail"] == "ok":
        written["carrier_opportunity"] = f"{out_dir}/carrier_opportunity"
        reports.carrier_opportunity(detail).write.mode("overwrite").parquet(written["carrier_opportunity"])
    return status, written


def segment_drilldown_job(detail: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the recommendation detail in one folder per segment, and the carrier opportunities of all segments."""
    paths = {"detail": f"{out_dir}/recommendation_detail", "carriers": f"{out_dir}/carrier_opportunity"}
    detail.write.mode("overwrite").partitionBy("segment").parquet(paths["detail"])
    reports.carrier_opportunity(detail).write.mode("overwrite").parquet(paths["carriers"])
    return paths


def export_recommendation_detail(detail: DataFrame, out_path: str) -> DataFrame:
    """Write the detail as ``;`` text (quoting values that need it) and read it back with the same schema."""
    write_delimited(detail, out_path)
    return read_delimited(detail.sparkSession, out_path, as_schema(detail))


__all__ = [
    "ingest_job",
    "read_clean",
    "segmentation_job",
    "customer_segments",
    "assign_new_customers",
    "fitted_pipeline",
    "fitted_peaks_job",
    "fitted_recommendations_job",
    "peak_hours_job",
    "route_recommendation_job",
    "conversion_potential_job",
    "route_affinity_job",
    "dashboard_refresh_job",
    "kpi_sections",
    "report_files_dashboard_job",
    "segment_drilldown_job",
    "export_recommendation_detail",
]
