"""Report tables over the stored profile, hourly peak, conversion and detail tables.

These are the dashboard's computations, each returning a small display-ready
table.  The stored tables are fixed-size outputs of earlier runs (one row per
segment, or per segment and hour), except the recommendation detail, which
grows with the data and is only filtered and grouped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.formatting import (
    NO_VALUE,
    br_integer,
    br_money,
    hour_label,
    percent,
    point_number,
    round_half_up,
    round_half_up_sql,
    segment_label,
)
from ticketlens.functions.numbers import PLAIN_NUMBER_SQL, parse_plain_number



def require_columns(df: DataFrame, columns: Sequence[str], what: str) -> None:
    """Raise ``ValueError`` naming the columns ``what`` needs but ``df`` lacks."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} needs column(s) {', '.join(missing)}")


def filter_top_ranks(peaks: DataFrame, n: int = 5) -> DataFrame:
    """Stored rows whose rank is 1 to ``n``; ranks are taken as stored, never recomputed."""
    require_columns(peaks, ["hour_rank"], "filter_top_ranks")
    return peaks.where(F.col("hour_rank").between(1, n))


def segment_detail(detail: DataFrame, segment: int) -> DataFrame:
    """All detail rows of one segment, repeats kept; a table without ``segment`` is an error."""
    require_columns(detail, ["segment"], "segment_detail")
    return detail.where(F.col("segment") == F.lit(segment))


def coerce_opportunity(detail: DataFrame, column: str = "opportunity") -> DataFrame:
    """Add ``<column>_value``: the number written in the text column, or NULL when it is not a plain number."""
    require_columns(detail, [column], "coerce_opportunity")
    return detail.withColumn(f"{column}_value", parse_plain_number(column))


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace text columns by the numbers they hold; text that is not a plain number becomes NULL."""
    require_columns(df, columns, "coerce_numeric")
    return df.withColumns({c: parse_plain_number(c) for c in columns})


def purchases_by_hour(peaks: DataFrame) -> DataFrame:
    """Segment, hour and purchases of every stored hourly row, behind the demand distribution chart."""
    return peaks.select("segment", "hour", "purchases")


def peak_hour_digest(peaks: DataFrame, n: int = 5) -> DataFrame:
    """Rank 1-n rows with ``heavy_pct`` (percent, 1 decimal) and score (2 decimals), rounded half up."""
    return filter_top_ranks(peaks, n).select(
        "segment",
        "hour",
        "tickets",
        "gmv",
        round_half_up(F.col("heavy_ratio") * 100, 1).alias("heavy_pct"),
        round_half_up("score", 2).alias("score"),
        "hour_rank",
    )


def attach_segment_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each row's segment ``label``; NULL when the segment has none.

    ``labels`` holds one row per segment, so it is broadcast.
    """
    return df.join(F.broadcast(labels.select("segment", "label")), "segment", "left").select(*df.columns, "label")


def business_overview(profile: DataFrame) -> DataFrame:
    """Total customers and plain (unweighted) means of avg_gmv, avg_tickets and return_rate over segments.

    These are means of segment means, not weighted by customers.  A column
    absent from the input gives 0 for its figure.
    """

    def mean_of(c: str):
        return F.avg(c) if c in profile.columns else F.lit(0.0)

    customers = F.sum("customers") if "customers" in profile.columns else F.lit(0)
    return profile.agg(
        F.coalesce(customers.cast("long"), F.lit(0).cast("long")).alias("customers"),
        mean_of("avg_gmv").cast("double").alias("avg_gmv"),
        mean_of("avg_tickets").cast("double").alias("avg_tickets"),
        mean_of("return_rate").cast("double").alias("return_rate"),
    )


def top_hours_matrix(peaks: DataFrame, n: int = 5) -> DataFrame:
    """One row per segment with ``top_1`` … ``top_n`` holding the labels of its rank 1-n hours.

    If two rows share a rank the lower hour wins; an absent rank shows ``—``.
    The pivot values are given, so no job runs to discover them and all n
    columns always exist.
    """
    ranks = list(range(1, n + 1))
    wide = (
        filter_top_ranks(peaks, n)
        .where(F.col("hour").isNotNull())
        .groupBy("segment")
        .pivot("hour_rank", ranks)
        .agg(F.min("hour"))
    )
    return wide.select(
        "segment",
        *[F.coalesce(hour_label(F.col(str(r))), F.lit(NO_VALUE)).alias(f"top_{r}") for r in ranks],
    )


def best_segment_by_score(peaks: DataFrame) -> DataFrame:
    """The segment whose stored rows have the highest mean score (all its rows); ties to the lower segment."""
    means = peaks.where(F.col("segment").isNotNull()).groupBy("segment").agg(F.avg("score").alias("mean_score"))
    best = means.where(F.col("mean_score").isNotNull()).agg(
        F.max_by(F.struct("segment", "mean_score"), F.struct("mean_score", -F.col("segment"))).alias("best")
    )
    return best.where(F.col("best").isNotNull()).select("best.segment", "best.mean_score")


def recommendation_totals(conversion: DataFrame) -> DataFrame:
    """Grand totals of recommendations, ticket gain and revenue gain (0 for an empty input)."""
    return conversion.agg(
        F.coalesce(F.sum("recommendations"), F.lit(0)).cast("long").alias("recommendations"),
        F.coalesce(F.sum("gain_tickets"), F.lit(0.0)).cast("double").alias("gain_tickets"),
        F.coalesce(F.sum("gain_revenue"), F.lit(0.0)).cast("double").alias("gain_revenue"),
    )


def ticket_opportunity_by_segment(conversion: DataFrame) -> DataFrame:
    """Gross ticket opportunity per segment, labelled ``Cluster N``, largest first (ties to lower segment)."""
    return (
        conversion.where(F.col("segment").isNotNull())
        .groupBy("segment")
        .agg(F.coalesce(F.sum("gross_tickets"), F.lit(0)).cast("long").alias("gross_tickets"))
        .select("segment", segment_label("segment").alias("segment_label"), "gross_tickets")
        .orderBy(F.desc("gross_tickets"), F.asc("segment"))
    )


def distinct_segments(detail: DataFrame) -> DataFrame:
    """The distinct non-NULL segments of the detail table, for choosing a drill-down."""
    require_columns(detail, ["segment"], "distinct_segments")
    return detail.select("segment").where(F.col("segment").isNotNull()).distinct().orderBy("segment")


def carrier_opportunity(detail: DataFrame) -> DataFrame:
    """Total opportunity per segment and carrier, both known; 0 when all values of the two are unparseable."""
    require_columns(detail, ["segment", "carrier", "opportunity"], "carrier_opportunity")
    return (
        coerce_opportunity(detail)
        .where(F.col("segment").isNotNull() & F.col("carrier").isNotNull())
        .groupBy("segment", "carrier")
        .agg(F.coalesce(F.sum("opportunity_value"), F.lit(0.0)).alias("opportunity"))
    )


def opportunity_by_carrier(detail: DataFrame, segment: int) -> DataFrame:
    """The rows of ``carrier_opportunity`` for one segment."""
    return carrier_opportunity(segment_detail(detail, segment)).drop("segment")


def busiest_hour(peaks: DataFrame) -> DataFrame:
    """Per segment, the whole stored row with the most purchases; ties to the lower hour.

    Rows with NULL hour or purchases are ignored.  ``max_by`` with a (purchases,
    −hour) key is a plain aggregate, so it combines map-side.
    """
    require_columns(peaks, ["segment", "hour", "purchases"], "busiest_hour")
    cols = list(peaks.columns)
    best = (
        peaks.where(F.col("hour").isNotNull() & F.col("purchases").isNotNull())
        .groupBy("segment")
        .agg(F.max_by(F.struct(*cols), F.struct(F.col("purchases"), -F.col("hour"))).alias("row"))
    )
    return best.select(*[F.col(f"row.{c}").alias(c) for c in cols])


def peak_leaders(busiest: DataFrame) -> DataFrame:
    """Among the busiest rows, the leader by heavy_ratio, by gmv and by purchases; ties to the lower segment."""
    metrics = ("heavy_ratio", "gmv", "purchases")
    long_form = busiest.select(
        "segment",
        "hour",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
        ).alias("m"),
    ).select("m.metric", "segment", "hour", "m.value")
    leaders = (
        long_form.where(F.col("value").isNotNull())
        .groupBy("metric")
        .agg(F.max_by(F.struct("segment", "hour", "value"), F.struct("value", -F.col("segment"))).alias("lead"))
    )
    return leaders.select("metric", "lead.segment", "lead.hour", "lead.value")


def profile_report(profile: DataFrame) -> DataFrame:
    """The profile as display texts; ``label`` is dropped and absent columns stay absent.

    customers ``581.817``; avg_gmv ``R$ 1.173,91``; return_rate ``46.00%``
    (fraction × 100); return_pct ``46.00%`` (already 0-100).  NULL stays NULL.
    """
    out = profile.drop("label")
    formats = {
        "customers": lambda c: br_integer(c),
        "avg_gmv": lambda c: br_money(c, 2),
        "return_rate": lambda c: percent(c, 2),
        "return_pct": lambda c: percent(c, 2, scale=1),
    }
    present = {name: fmt(F.col(name)) for name, fmt in formats.items() if name in out.columns}
    return out.withColumns(present)


def peak_summary_report(busiest: DataFrame) -> DataFrame:
    """One display row per segment's busiest hour: label, purchases, whole-number GMV and heavy share."""
    return busiest.select(
        "segment",
        hour_label("hour").alias("hour_label"),
        br_integer("purchases").alias("purchases"),
        br_money("gmv", 0).alias("gmv"),
        percent("heavy_ratio", 1).alias("heavy_pct"),
    )


def kpi_overview(profile: DataFrame) -> DataFrame:
    """Overview KPI rows from ``business_overview``: customers, avg_gmv, avg_tickets, return_rate."""
    return business_overview(profile).select(
        F.lit("overview").alias("section"),
        F.stack(
            F.lit(4),
            F.lit("customers"), br_integer("customers"),
            F.lit("avg_gmv"), br_money("avg_gmv", 2, space=False),
            F.lit("avg_tickets"), point_number("avg_tickets", 2),
            F.lit("return_rate"), percent("return_rate", 1),
        ).alias("metric", "value"),
        F.lit(None).cast("string").alias("detail"),
    )


def kpi_peaks(peaks: DataFrame) -> DataFrame:
    """Peak KPI rows: leaders by heavy ratio, GMV and purchases among busiest hours; best mean score."""
    leaders = peak_leaders(busiest_hour(peaks))
    at_hour = F.concat(segment_label("segment"), F.lit(" às "), hour_label("hour"))
    leader_rows = leaders.select(
        F.lit("peaks").alias("section"),
        F.concat(F.col("metric"), F.lit("_leader")).alias("metric"),
        F.when(
            F.col("metric") == "heavy_ratio",
            F.concat(segment_label("segment"), F.lit(" ("), percent("value", 1), F.lit(")")),
        )
        .when(F.col("metric") == "gmv", br_money("value", 0))
        .otherwise(br_integer("value"))
        .alias("value"),
        F.when(F.col("metric") != "heavy_ratio", at_hour).alias("detail"),
    )
    best = best_segment_by_score(peaks).select(
        F.lit("peaks").alias("section"),
        F.lit("best_mean_score").alias("metric"),
        segment_label("segment").alias("value"),
        F.lit(None).cast("string").alias("detail"),
    )
    return leader_rows.unionByName(best)


def kpi_recommendations(conversion: DataFrame) -> DataFrame:
    """Recommendation KPI rows from ``recommendation_totals``; counts are truncated to integers."""
    return recommendation_totals(conversion).select(
        F.lit("recommendations").alias("section"),
        F.stack(
            F.lit(3),
            F.lit("total_recommendations"), br_integer("recommendations"),
            F.lit("gain_tickets"), br_integer("gain_tickets"),
            F.lit("gain_revenue"), br_money("gain_revenue", 0),
        ).alias("metric", "value"),
        F.lit(None).cast("string").alias("detail"),
    )


def kpi_report(profile: DataFrame, peaks: DataFrame, conversion: DataFrame) -> DataFrame:
    """The eleven headline figures as (section, metric, value, detail) display texts.

    overview: customers, avg_gmv, avg_tickets, return_rate from
    ``business_overview``.  peaks: leaders by heavy ratio, GMV and purchases
    among each segment's busiest hour, and the segment with the best mean score.
    recommendations: totals of the conversion estimate.
    """
    return kpi_overview(profile).unionByName(kpi_peaks(peaks)).unionByName(kpi_recommendations(conversion))


# ---------------------------------------------------------------- reference SQL

FILTER_TOP_RANKS_SQL = "SELECT * FROM hour_peaks WHERE hour_rank BETWEEN 1 AND 5"

SEGMENT_DETAIL_SQL = "SELECT * FROM recommendation_detail WHERE segment = 2"

COERCE_OPPORTUNITY_SQL = (
    "SELECT *, " + PLAIN_NUMBER_SQL.format("opportunity") + " AS opportunity_value FROM recommendation_detail"
)

PURCHASES_BY_HOUR_SQL = "SELECT segment, hour, purchases FROM hour_peaks"

PEAK_HOUR_DIGEST_SQL = f"""
SELECT segment, hour, tickets, gmv, {round_half_up_sql('heavy_ratio * 100', 1)} AS heavy_pct,
       {round_half_up_sql('score', 2)} AS score, hour_rank
FROM hour_peaks WHERE hour_rank BETWEEN 1 AND 5"""

ATTACH_SEGMENT_LABELS_SQL = """
SELECT p.*, s.label FROM hour_peaks p LEFT JOIN segment_profiles s USING (segment)"""

BUSINESS_OVERVIEW_SQL = """
SELECT sum(customers)::BIGINT AS customers, avg(avg_gmv) AS avg_gmv, avg(avg_tickets) AS avg_tickets,
       avg(return_rate) AS return_rate
FROM segment_profiles"""

TOP_HOURS_MATRIX_SQL = """
WITH r AS (
    SELECT segment, hour_rank, min(hour) AS hour FROM hour_peaks
    WHERE hour_rank BETWEEN 1 AND 5 AND hour IS NOT NULL GROUP BY segment, hour_rank)
SELECT segment,
       coalesce(max(CASE WHEN hour_rank = 1 THEN lpad(hour::VARCHAR, 2, '0') || 'h00' END), '—') AS top_1,
       coalesce(max(CASE WHEN hour_rank = 2 THEN lpad(hour::VARCHAR, 2, '0') || 'h00' END), '—') AS top_2,
       coalesce(max(CASE WHEN hour_rank = 3 THEN lpad(hour::VARCHAR, 2, '0') || 'h00' END), '—') AS top_3,
       coalesce(max(CASE WHEN hour_rank = 4 THEN lpad(hour::VARCHAR, 2, '0') || 'h00' END), '—') AS top_4,
       coalesce(max(CASE WHEN hour_rank = 5 THEN lpad(hour::VARCHAR, 2, '0') || 'h00' END), '—') AS top_5
FROM r GROUP BY segment"""

BEST_SEGMENT_BY_SCORE_SQL = """
SELECT segment, avg(score) AS mean_score FROM hour_peaks WHERE segment IS NOT NULL
GROUP BY segment HAVING avg(score) IS NOT NULL ORDER BY mean_score DESC, segment LIMIT 1"""

RECOMMENDATION_TOTALS_SQL = """
SELECT coalesce(sum(recommendations), 0)::BIGINT AS recommendations,
       coalesce(sum(gain_tickets), 0)::DOUBLE AS gain_tickets,
       coalesce(sum(gain_revenue), 0)::DOUBLE AS gain_revenue
FROM conversion_potential"""

TICKET_OPPORTUNITY_BY_SEGMENT_SQL = """
SELECT segment, 'Cluster ' || segment::VARCHAR AS segment_label, sum(gross_tickets)::BIGINT AS gross_tickets
FROM conversion_potential GROUP BY segment"""

DISTINCT_SEGMENTS_SQL = "SELECT DISTINCT segment FROM recommendation_detail WHERE segment IS NOT NULL"

CARRIER_OPPORTUNITY_SQL = (
    f"SELECT segment, carrier, COALESCE(SUM({PLAIN_NUMBER_SQL.format('opportunity')}), 0.0) AS opportunity "
    "FROM recommendation_detail WHERE segment IS NOT NULL AND carrier IS NOT NULL GROUP BY segment, carrier"
)

OPPORTUNITY_BY_CARRIER_SQL = (
    "SELECT carrier, coalesce(sum("
    + PLAIN_NUMBER_SQL.format("opportunity")
    + "), 0.0)::DOUBLE AS opportunity FROM recommendation_detail WHERE segment = 2 AND carrier IS NOT NULL"
    + " GROUP BY carrier"
)

BUSIEST_HOUR_SQL = """
SELECT segment, hour, purchases, tickets, gmv, heavy_purchases, heavy_ratio, score, hour_rank, processed_at
FROM (SELECT *, row_number() OVER (PARTITION BY segment ORDER BY purchases DESC, hour) AS pick
      FROM hour_peaks WHERE hour IS NOT NULL AND purchases IS NOT NULL)
WHERE pick = 1"""

PEAK_LEADERS_SQL = (
    "WITH busiest AS ("
    + BUSIEST_HOUR_SQL
    + """),
long_form AS (
    SELECT 'heavy_ratio' AS metric, segment, hour, heavy_ratio AS value FROM busiest
    UNION ALL SELECT 'gmv', segment, hour, gmv FROM busiest
    UNION ALL SELECT 'purchases', segment, hour, CAST(purchases AS DOUBLE) FROM busiest)
SELECT metric, segment, hour, value FROM (
    SELECT *, row_number() OVER (PARTITION BY metric ORDER BY value DESC, segment) AS pick
    FROM long_form WHERE value IS NOT NULL)
WHERE pick = 1"""
)


def _br_sql(expr: str, decimals: int) -> str:
    return f"translate(format('{{:,.{decimals}f}}', {expr}), ',.', '.,')"


def _br_int_sql(expr: str) -> str:
    return f"translate(format('{{:,d}}', CAST(trunc({expr}) AS BIGINT)), ',.', '.,')"


def _pct_sql(expr: str, decimals: int) -> str:
    return f"replace(format('{{:,.{decimals}f}}', {expr}), ',', '') || '%'"


PROFILE_REPORT_SQL = f"""
SELECT segment, {_br_int_sql('customers')} AS customers, 'R$ ' || {_br_sql('avg_gmv', 2)} AS avg_gmv,
       median_gmv, avg_tickets, {_pct_sql('return_rate * 100', 2)} AS return_rate,
       {_pct_sql('return_pct', 2)} AS return_pct
FROM segment_profiles"""

PEAK_SUMMARY_REPORT_SQL = f"""
SELECT segment, lpad(hour::VARCHAR, 2, '0') || 'h00' AS hour_label, {_br_int_sql('purchases')} AS purchases,
       'R$ ' || {_br_sql('gmv', 0)} AS gmv, {_pct_sql('heavy_ratio * 100', 1)} AS heavy_pct
FROM ({BUSIEST_HOUR_SQL})"""

KPI_REPORT_SQL = f"""
WITH ov AS ({BUSINESS_OVERVIEW_SQL}),
leaders AS ({PEAK_LEADERS_SQL}),
best AS ({BEST_SEGMENT_BY_SCORE_SQL}),
tot AS ({RECOMMENDATION_TOTALS_SQL})
SELECT 'overview' AS section, 'customers' AS metric, {_br_int_sql('customers')} AS value, NULL AS detail FROM ov
UNION ALL SELECT 'overview', 'avg_gmv', 'R$' || {_br_sql('avg_gmv', 2)}, NULL FROM ov
UNION ALL SELECT 'overview', 'avg_tickets', replace(format('{{:,.2f}}', avg_tickets), ',', ''), NULL FROM ov
UNION ALL SELECT 'overview', 'return_rate', {_pct_sql('return_rate * 100', 1)}, NULL FROM ov
UNION ALL SELECT 'peaks', metric || '_leader',
    CASE metric WHEN 'heavy_ratio' THEN 'Cluster ' || segment::VARCHAR || ' (' || {_pct_sql('value * 100', 1)} || ')'
                WHEN 'gmv' THEN 'R$ ' || {_br_sql('value', 0)}
                ELSE {_br_int_sql('value')} END,
    CASE WHEN metric <> 'heavy_ratio' THEN 'Cluster ' || segment::VARCHAR || ' às ' || lpad(hour::VARCHAR, 2, '0') || 'h00' END
FROM leaders
UNION ALL SELECT 'peaks', 'best_mean_score', 'Cluster ' || segment::VARCHAR, NULL FROM best
UNION ALL SELECT 'recommendations', 'total_recommendations', {_br_int_sql('recommendations')}, NULL FROM tot
UNION ALL SELECT 'recommendations', 'gain_tickets', {_br_int_sql('gain_tickets')}, NULL FROM tot
UNION ALL SELECT 'recommendations', 'gain_revenue', 'R$ ' || {_br_sql('gain_revenue', 0)}, NULL FROM tot"""
