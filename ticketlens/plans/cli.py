"""Command line for the publishing jobs, for use with ``spark-submit``.

    spark-submit -m ticketlens.plans.cli ingest --data /data/sales --out /shared/sales/ingest

Each job reads the tables of ``--data`` (``<name>.parquet``) and writes under ``--out``.
"""

from __future__ import annotations

import argparse
import json

from ticketlens.plans import jobs
from ticketlens.session import build_session
from ticketlens.sources.tables import read_if_present, read_table


def _ingest(spark, data, out):
    return jobs.ingest_job(read_table(spark, data, "purchases"), out)


def _segments(spark, data, out):
    return jobs.segmentation_job(spark, read_table(spark, data, "purchases"), out)


def _peak_hours(spark, data, out):
    return {"peak_hours": jobs.peak_hours_job(spark, data, f"{out}/peak_hours")}


def _recommendations(spark, data, out):
    return {"recommendations": jobs.route_recommendation_job(spark, data, f"{out}/recommendations")}


def _conversion(spark, data, out):
    return jobs.conversion_potential_job(spark, data, out)


def _route_pairs(spark, data, out):
    return {"route_pairs": jobs.route_affinity_job(read_table(spark, data, "purchases"), f"{out}/route_pairs")}


def _dashboard(spark, data, out):
    status, written = jobs.dashboard_refresh_job(
        read_if_present(spark, data, "segment_profiles"), read_if_present(spark, data, "hour_peaks"), read_if_present(spark, data, "conversion_potential"), out
    )
    return {"status": status, **written}


def _fitted_peaks(spark, data, out):
    return jobs.fitted_peaks_job(spark, read_table(spark, data, "purchases"), out)


def _fitted_recommendations(spark, data, out):
    return jobs.fitted_recommendations_job(spark, read_table(spark, data, "purchases"), out)


def _report_files(spark, data, out):
    status, written = jobs.report_files_dashboard_job(read_table(spark, data, "report_files"), out)
    return {"status": status, **written}


def _drilldown(spark, data, out):
    return jobs.segment_drilldown_job(read_table(spark, data, "recommendation_detail"), out)


JOBS = {
    "fitted-peaks": _fitted_peaks,
    "fitted-recommendations": _fitted_recommendations,
    "report-files": _report_files,
    "drilldown": _drilldown,
    "ingest": _ingest,
    "segments": _segments,
    "peak-hours": _peak_hours,
    "recommendations": _recommendations,
    "conversion": _conversion,
    "route-pairs": _route_pairs,
    "dashboard": _dashboard,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ticketlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--data", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", required=True, help="output folder (shared storage on a cluster)")
    parser.add_argument("--master", default=None, help="Spark master; normally set by spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(f"ticketlens-{args.job}", args.master)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{args.out}/_checkpoints")
    print(json.dumps(JOBS[args.job](spark, args.data, args.out), default=str))


if __name__ == "__main__":
    main()
