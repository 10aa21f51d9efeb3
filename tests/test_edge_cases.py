"""Null, tie, rounding, parsing and file-dialect rules on small invented rows."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ticketlens import schemas
from ticketlens.functions.formatting import br_money, br_number, hour_label
from ticketlens.operators import recommend, reports
from ticketlens.sources.delimited import parse_report_file, read_delimited, write_delimited
from ticketlens.sources.status import report_file_status

T0 = dt.datetime(2026, 1, 1, 7, 42, 18, 246000)


def peaks_frame(spark, rows):
    """rows: (segment, hour, purchases, heavy_ratio, score, hour_rank, gmv)"""
    full = [(s, h, p, p, g, 0, r, sc, rk, T0) for s, h, p, r, sc, rk, g in rows]
    return spark.createDataFrame(full, schemas.HOUR_PEAKS)


def lines_frame(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, schemas.REPORT_FILES)


def test_ranks_outside_one_to_n_are_dropped(spark):
    peaks = peaks_frame(spark, [(0, 1, 5, 0.1, 1.0, 0, 1.0), (0, 2, 5, 0.1, 1.0, 6, 1.0),
                                (0, 3, 5, 0.1, 1.0, None, 1.0), (0, 4, 5, 0.1, 1.0, 5, 1.0)])
    assert [r.hour for r in reports.filter_top_ranks(peaks).collect()] == [4]


def test_hours_matrix_gaps_and_shared_rank(spark):
    peaks = peaks_frame(spark, [(1, 9, 5, 0.1, 1.0, 1, 1.0), (1, 14, 5, 0.1, 1.0, 3, 1.0),
                                (1, 8, 5, 0.1, 1.0, 3, 1.0), (2, None, 5, 0.1, 1.0, 1, 1.0)])
    got = reports.top_hours_matrix(peaks).collect()
    assert [tuple(r) for r in got] == [(1, "09h00", "—", "08h00", "—", "—")]


def test_busiest_hour_ties_to_lower_hour_and_leaders_to_lower_segment(spark):
    peaks = peaks_frame(spark, [
        (0, 11, 10, 0.2, 1.0, 1, 100.0), (0, 10, 10, 0.9, 1.0, None, 100.0),
        (1, 5, 10, 0.5, 1.0, 1, 100.0), (1, 6, 3, 0.99, 1.0, 2, 5.0),
    ])
    busiest = reports.busiest_hour(peaks)
    assert sorted((r.segment, r.hour) for r in busiest.collect()) == [(0, 10), (1, 5)]
    leaders = {r.metric: (r.segment, r.hour, r.value) for r in reports.peak_leaders(busiest).collect()}
    assert leaders["heavy_ratio"] == (0, 10, 0.9)  # the 0.99 ratio is not at a busiest hour
    assert leaders["gmv"] == (0, 10, 100.0)  # tie on gmv: the lower segment
    assert leaders["purchases"] == (0, 10, 10.0)


def test_best_segment_ties_to_lower_segment(spark):
    peaks = peaks_frame(spark, [(3, 1, 1, 0.1, 5.0, 1, 1.0), (2, 1, 1, 0.1, 5.0, 1, 1.0), (1, 1, 1, 0.1, 4.0, 1, 1.0)])
    assert [tuple(r) for r in reports.best_segment_by_score(peaks).collect()] == [(2, 5.0)]


def test_opportunity_text_parsing(spark):
    values = ["1.5", "abc", "1,5", "1d", "NaN", "", None, "-2", "885.83", "12."]
    df = spark.createDataFrame([(v,) for v in values], "opportunity string")
    got = [r.opportunity_value for r in reports.coerce_opportunity(df).collect()]
    assert got == [1.5, None, None, None, None, None, None, -2.0, 885.83, None]


def test_opportunity_by_carrier_nulls(spark):
    rows = [(2, 1, "A -> B", "X", 1, 0.0, 0.0, "abc", "m"), (2, 1, "A -> B", None, 1, 0.0, 0.0, "5", "m"),
            (2, 1, "A -> B", "Y", 1, 0.0, 0.0, "1.5", "m"), (2, 1, "A -> B", "Y", 1, 0.0, 0.0, "1.5", "m"),
            (3, 1, "A -> B", "Y", 1, 0.0, 0.0, "100", "m")]
    detail = spark.createDataFrame(rows, schemas.RECOMMENDATION_DETAIL)
    got = {r.carrier: r.opportunity for r in reports.opportunity_by_carrier(detail, 2).collect()}
    assert got == {"X": 0.0, "Y": 3.0}
    assert reports.segment_detail(detail, 9).count() == 0
    with pytest.raises(ValueError):
        reports.segment_detail(detail.drop("segment"), 2)


def test_number_formats(spark):
    df = spark.createDataFrame([(2.675, 0.125, 2.5, 1173.91, None)], "a double, b double, c double, d double, e double")
    r = df.select(br_number("a", 2), br_number("b", 2), br_number("c", 0), br_money("d", 2),
                  br_money("e", 2), hour_label(F.lit(None).cast("int")), hour_label(F.lit(8))).first()
    assert tuple(r) == ("2,67", "0,12", "2", "R$ 1.173,91", None, None, "08h00")


def test_overview_with_absent_column(spark):
    profile = spark.createDataFrame([(0, 10, 100.0, 1.5), (1, 20, 200.0, 2.5)],
                                    "segment int, customers long, avg_gmv double, avg_tickets double")
    r = reports.business_overview(profile).first()
    assert (r.customers, r.avg_gmv, r.avg_tickets, r.return_rate) == (30, 150.0, 2.0, 0.0)
    assert "return_rate" not in reports.profile_report(profile).columns


def test_zero_ticket_route_gives_null_share(spark):
    from tests.purchase_rows import frame, purchase
    from ticketlens.functions.cleaning import clean_purchases

    raw = frame(spark, [purchase(1, 1, 9, "A", "B", "X", 0, 0), purchase(2, 1, 9, "A", "C", "X", 2, 10)])
    got = {r.route: (r.share, r.fare) for r in recommend.carrier_route_share(clean_purchases(raw)).collect()}
    assert got == {"A -> B": (None, None), "A -> C": (1.0, 5.0)}


def test_parse_bom_accents_and_empty_fields(spark):
    lines = lines_frame(spark, {"segment_profile.csv": [
        "﻿segment;customers;avg_gmv;median_gmv;avg_tickets;return_rate;return_pct;label",
        "0;53260;154.65;110.03;1.45;0.01;;baixo gasto, ida e volta – São Paulo",
    ]})
    r = parse_report_file(lines, "segment_profile.csv", schemas.SEGMENT_PROFILES).first()
    assert r.segment == 0 and r.return_pct is None and r.label.endswith("São Paulo")
    with pytest.raises(ValueError):
        parse_report_file(lines, "absent.csv", schemas.SEGMENT_PROFILES)


def test_ragged_tail_fails_by_default_and_is_kept_when_asked(spark):
    header = "segment;hour;route;carrier;peak_tickets;share_pct;heavy_pct;opportunity;message"
    line = "0;20;A -> B;X;1000;0.0;20.6;603.0;Offer X on A -> B. Share: 0.0%; heavy users: 21%."
    lines = lines_frame(spark, {"recommendations.csv": [header, line]})
    with pytest.raises(Exception):
        parse_report_file(lines, "recommendations.csv", schemas.RECOMMENDATIONS).collect()
    r = parse_report_file(lines, "recommendations.csv", schemas.RECOMMENDATIONS, ragged_tail=True).first()
    assert r.message == "Offer X on A -> B. Share: 0.0%; heavy users: 21%." and r.opportunity == 603.0


def test_peaks_file_timestamp(spark):
    lines = lines_frame(spark, {"peak_hours.csv": [
        "segment;hour;purchases;tickets;gmv;heavy_purchases;heavy_ratio;score;hour_rank;processed_at",
        "0;6;31290;44949;6663576.99;9679;0.30933205496963884;51901.083269415154;3;2026-01-01 07:42:18.246",
    ]})
    r = parse_report_file(lines, "peak_hours.csv", schemas.HOUR_PEAKS).first()
    assert r.processed_at == T0 and r.heavy_ratio == 0.30933205496963884


def test_report_status(spark):
    lines = lines_frame(spark, {
        "segment_profile.csv": ["﻿segment;customers", "0;1"],
        "peak_hours.csv": ["segment;hour"],
        "conversion.csv": ["segment;gross_tickets", "0;5"],
    })
    got = {r.file_name: (r.status, r.rows, r.lacking) for r in report_file_status(lines).collect()}
    assert got["segment_profile.csv"] == ("ok", 1, None)
    assert got["peak_hours.csv"] == ("empty", 0, None)
    assert got["conversion.csv"] == ("lacking", 1, "hour")
    assert got["route_pairs.csv"] == ("missing", 0, None)


def test_delimited_round_trip_keeps_separators_quotes_blanks_and_nulls(spark):
    # Invented rows with awkward text, made up for the test.
    rows = [(1, 2, "A -> B", "Viação; Ltda", 3, 0.5, 1.5, "", 'said "hi";\nnext line'),
            (1, 2, "  A -> B ", None, None, None, None, None, "  padded  ")]
    detail = spark.createDataFrame(rows, schemas.RECOMMENDATION_DETAIL)
    out = os.path.join(tempfile.mkdtemp(prefix="ticketlens-csv-"), "detail")
    write_delimited(detail, out)
    back = read_delimited(spark, out, schemas.RECOMMENDATION_DETAIL)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, detail.collect()), key=str)


def test_coerce_numeric_replaces_columns(spark):
    df = spark.createDataFrame([("1.5", "x"), ("1,5", "2")], "a string, b string")
    assert [tuple(r) for r in reports.coerce_numeric(df, ["a", "b"]).collect()] == [(1.5, None), (None, 2.0)]
    with pytest.raises(ValueError):
        reports.coerce_numeric(df, ["c"])


def test_recommendation_template(spark):
    recs = spark.createDataFrame([(0, 8, "A -> B", "X", 10, 0.1234, 0.5, 7.0)],
                                 "segment int, hour int, route string, carrier string, peak_tickets long, "
                                 "share double, heavy_ratio double, opportunity double")
    r = recommend.recommendation_report(recs, "%s|%s|%02d|%s|%d|%d").first()
    assert (r.share_pct, r.heavy_pct, r.message) == (12.3, 50.0, "X|A -> B|08|12.3|10|50")
