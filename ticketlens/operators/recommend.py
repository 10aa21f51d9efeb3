"""Carrier shares, opportunity scores, recommendations and the conversion estimate.

Within one route a carrier's opportunity depends on the carrier only through
``1 − share``: for a fixed demand row, ordering carriers by opportunity is
ordering them by share.  So only the ``k`` lowest-share carriers of a route can
reach any top-``k`` list, and the top-``k`` operators trim each route to those
before pairing with demand.  That keeps the candidate set proportional to
routes × k instead of routes × carriers, and every window below runs over
aggregated rows, never over purchases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions.cleaning import CLEAN_PURCHASES_SQL
from ticketlens.functions.formatting import round_half_up, round_half_up_sql
from ticketlens.operators.demand import ENRICHED_SQL


def carrier_route_share(clean: DataFrame) -> DataFrame:
    """Per (route, carrier) over all clean purchases: tickets, gmv, share of route tickets, fare.

    ``share = tickets / route tickets`` and ``fare = gmv / tickets``; either is
    NULL when its denominator is 0.  Carrier names are compared exactly.
    """
    per_carrier = clean.groupBy("route", "carrier").agg(
        F.sum("tickets").cast("long").alias("tickets"),
        F.sum("gmv").cast("double").alias("gmv"),
    )
    route_tickets = F.sum("tickets").over(Window.partitionBy("route"))
    return per_carrier.select(
        "route",
        "carrier",
        "tickets",
        "gmv",
        F.try_divide(F.col("tickets").cast("double"), route_tickets.cast("double")).alias("share"),
        F.try_divide(F.col("gmv"), F.col("tickets").cast("double")).alias("fare"),
    )


def opportunity(heavy_weight: float = 0.5):
    """``peak_tickets × (1 − share) × ((1 − w) + w × heavy_ratio)``; NULL when share is NULL."""
    return (
        F.col("peak_tickets")
        * (F.lit(1.0) - F.col("share"))
        * (F.lit(1.0 - heavy_weight) + F.lit(heavy_weight) * F.col("heavy_ratio"))
    )


def score_opportunities(demand: DataFrame, shares: DataFrame, heavy_weight: float = 0.5) -> DataFrame:
    """Pair every peak demand row with every carrier selling its route and score the opportunity."""
    return (
        demand.join(shares.select("route", "carrier", "share"), "route")
        .withColumn("opportunity", opportunity(heavy_weight))
        .select("segment", "hour", "route", "carrier", "peak_tickets", "heavy_ratio", "share", "opportunity")
    )


def lowest_share_carriers(shares: DataFrame, k: int) -> DataFrame:
    """The ``k`` carriers of each route with the lowest (share, carrier); routes without a share are dropped."""
    order = Window.partitionBy("route").orderBy(F.asc("share"), F.asc("carrier"))
    return (
        shares.where(F.col("share").isNotNull())
        .withColumn("_pick", F.row_number().over(order))
        .where(F.col("_pick") <= k)
        .drop("_pick")
    )


def top_recommendations(demand: DataFrame, shares: DataFrame, k: int = 3, heavy_weight: float = 0.5) -> DataFrame:
    """The ``k`` best carrier opportunities per segment across all its peak hours.

    Order: opportunity descending, then hour, route, share and carrier
    ascending.  A route may appear with several carriers.
    """
    candidates = score_opportunities(demand, lowest_share_carriers(shares, k), heavy_weight).where(
        F.col("opportunity").isNotNull()
    )
    order = Window.partitionBy("segment").orderBy(
        F.desc("opportunity"), F.asc("hour"), F.asc("route"), F.asc("share"), F.asc("carrier")
    )
    return candidates.withColumn("_pick", F.row_number().over(order)).where(F.col("_pick") <= k).drop("_pick")


def hourly_recommendations(demand: DataFrame, shares: DataFrame, k: int = 5, heavy_weight: float = 0.5) -> DataFrame:
    """For each peak (segment, hour): the ``k`` best routes, each with its best carrier and fare.

    A route's best carrier has the highest opportunity, ties to lower share then
    carrier -- which is its lowest-(share, carrier) carrier.  Routes then rank by
    opportunity descending, ties to route ascending.
    """
    best = lowest_share_carriers(shares, 1).select("route", "carrier", "share", "fare")
    candidates = (
        demand.join(best, "route")
        .withColumn("opportunity", opportunity(heavy_weight))
        .where(F.col("opportunity").isNotNull())
    )
    order = Window.partitionBy("segment", "hour").orderBy(F.desc("opportunity"), F.asc("route"))
    return (
        candidates.withColumn("_pick", F.row_number().over(order))
        .where(F.col("_pick") <= k)
        .select("segment", "hour", "route", "carrier", "peak_tickets", "heavy_ratio", "share", "fare", "opportunity")
    )


def conversion_potential(hourly_recs: DataFrame, rate: float = 0.6) -> DataFrame:
    """Per (segment, hour): the tickets and revenue the hourly recommendations could add.

    ``gain_tickets = Σ peak_tickets × (1 − share)``; ``estimated_gmv = Σ
    peak_tickets × fare``; ``gain_revenue = rate × Σ peak_tickets × fare × (1 −
    share)``, rounded half up to cents.  The rate applies to money only; NULL
    fares are left out of the money sums.
    """
    return hourly_recs.groupBy("segment", "hour").agg(
        F.count(F.lit(1)).alias("recommendations"),
        F.sum("peak_tickets").cast("long").alias("gross_tickets"),
        F.sum(F.col("peak_tickets") * (F.lit(1.0) - F.col("share"))).alias("gain_tickets"),
        F.sum(F.col("peak_tickets") * F.col("fare")).alias("estimated_gmv"),
        round_half_up(
            F.lit(rate) * F.sum(F.col("peak_tickets") * F.col("fare") * (F.lit(1.0) - F.col("share"))), 2
        ).alias("gain_revenue"),
    )


# Message template: carrier, route, hour, share percentage, peak tickets, heavy-user percentage.
MESSAGE_TEMPLATE = "Offer %s on %s at %02dh: current share %s%%, %d peak tickets in the segment, heavy users %d%%."


def recommendation_message(template: str = MESSAGE_TEMPLATE) -> F.Column:
    """One sentence naming carrier, route, hour, current share, peak tickets and heavy-user share.

    ``template`` is a ``format_string`` pattern taking, in order: carrier (%s),
    route (%s), hour (%d), share_pct (%s), peak_tickets (%d) and heavy_pct as a
    whole number (%d).
    """
    return F.format_string(
        template,
        F.col("carrier"),
        F.col("route"),
        F.col("hour"),
        F.col("share_pct").cast("string"),
        F.col("peak_tickets"),
        F.round(F.col("heavy_pct"), 0).cast("long"),
    )


def recommendation_report(recs: DataFrame, template: str = MESSAGE_TEMPLATE) -> DataFrame:
    """Round the recommendations for display and add a describing sentence.

    ``share_pct`` and ``heavy_pct`` are percentages to one decimal,
    ``opportunity`` is rounded to two, all half up.
    """
    rounded = recs.select(
        "segment",
        "hour",
        "route",
        "carrier",
        "peak_tickets",
        round_half_up(F.col("share") * 100, 1).alias("share_pct"),
        round_half_up(F.col("heavy_ratio") * 100, 1).alias("heavy_pct"),
        round_half_up("opportunity", 2).alias("opportunity"),
    )
    return rounded.withColumn("message", recommendation_message(template))


# ---------------------------------------------------------------- reference SQL

SHARES_SQL = """,
shares AS (
    SELECT route, carrier, tickets, gmv,
           CASE WHEN sum(tickets) OVER (PARTITION BY route) <> 0
                THEN tickets / sum(tickets) OVER (PARTITION BY route) END AS share,
           CASE WHEN tickets <> 0 THEN gmv / tickets END AS fare
    FROM (SELECT route, carrier, sum(tickets)::BIGINT AS tickets, CAST(sum(gmv) AS DOUBLE) AS gmv
          FROM clean GROUP BY route, carrier)),
scored_opps AS (
    SELECT d.segment, d.hour, d.route, s.carrier, d.peak_tickets, d.heavy_ratio, s.share, s.fare,
           d.peak_tickets * (1.0 - s.share) * (0.5 + 0.5 * d.heavy_ratio) AS opportunity
    FROM demand d JOIN shares s USING (route)),
top3 AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY segment ORDER BY opportunity DESC, hour, route,
                                     share, carrier) AS pick
        FROM scored_opps WHERE opportunity IS NOT NULL) WHERE pick <= 3),
best_carrier AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY segment, hour, route
                                     ORDER BY opportunity DESC, share, carrier) AS pick
        FROM scored_opps WHERE opportunity IS NOT NULL) WHERE pick = 1),
hourly5 AS (
    SELECT * FROM (
        SELECT segment, hour, route, carrier, peak_tickets, heavy_ratio, share, fare, opportunity,
               row_number() OVER (PARTITION BY segment, hour ORDER BY opportunity DESC, route) AS pick2
        FROM best_carrier) WHERE pick2 <= 5),
conversion AS (
    SELECT segment, hour, count(*) AS recommendations, sum(peak_tickets)::BIGINT AS gross_tickets,
           sum(peak_tickets * (1.0 - share)) AS gain_tickets,
           sum(peak_tickets * fare) AS estimated_gmv,
           0.6 * sum(peak_tickets * fare * (1.0 - share)) AS gain_revenue_raw
    FROM hourly5 GROUP BY segment, hour)"""

_PIPELINE = "WITH " + ENRICHED_SQL + SHARES_SQL

CARRIER_ROUTE_SHARE_SQL = (
    "WITH "
    + CLEAN_PURCHASES_SQL
    + """
SELECT route, carrier, tickets, gmv,
       CASE WHEN route_tickets <> 0 THEN tickets / route_tickets END AS share,
       CASE WHEN tickets <> 0 THEN gmv / tickets END AS fare
FROM (SELECT route, carrier, sum(tickets)::BIGINT AS tickets, CAST(sum(gmv) AS DOUBLE) AS gmv,
             sum(sum(tickets)) OVER (PARTITION BY route) AS route_tickets
      FROM clean GROUP BY route, carrier)"""
)

SCORE_OPPORTUNITIES_SQL = (
    _PIPELINE
    + "\nSELECT segment, hour, route, carrier, peak_tickets, heavy_ratio, share, opportunity FROM scored_opps"
)

TOP_RECOMMENDATIONS_SQL = (
    _PIPELINE + "\nSELECT segment, hour, route, carrier, peak_tickets, heavy_ratio, share, opportunity FROM top3"
)

HOURLY_RECOMMENDATIONS_SQL = (
    _PIPELINE
    + "\nSELECT segment, hour, route, carrier, peak_tickets, heavy_ratio, share, fare, opportunity FROM hourly5"
)

CONVERSION_POTENTIAL_SQL = (
    _PIPELINE
    + "\nSELECT segment, hour, recommendations, gross_tickets, gain_tickets, estimated_gmv, "
    + round_half_up_sql("gain_revenue_raw", 2)
    + " AS gain_revenue FROM conversion"
)

RECOMMENDATION_REPORT_SQL = (
    _PIPELINE
    + f"""
SELECT segment, hour, route, carrier, peak_tickets,
       {round_half_up_sql('share * 100', 1)} AS share_pct,
       {round_half_up_sql('heavy_ratio * 100', 1)} AS heavy_pct,
       {round_half_up_sql('opportunity', 2)} AS opportunity
FROM top3"""
)

CARRIER_OPPORTUNITY_FROM_PURCHASES_SQL = (
    _PIPELINE
    + """
SELECT carrier, sum(opportunity) AS opportunity, count(*) AS recommendations
FROM hourly5 WHERE segment = 2 GROUP BY carrier"""
)


def _kpi_report_from_purchases_sql() -> str:
    from ticketlens.operators.reports import KPI_REPORT_SQL

    return (
        _PIPELINE
        + f""",
segment_profiles AS (
    SELECT segment, count(*) AS customers, avg(avg_gmv) AS avg_gmv, avg(avg_tickets) AS avg_tickets,
           avg(return_rate) AS return_rate
    FROM (SELECT CAST(customer_id % 8 AS INTEGER) AS segment,
                 CAST(sum(gmv) AS DOUBLE) / count(*) AS avg_gmv, avg(tickets) AS avg_tickets,
                 avg(CAST(has_return AS INTEGER)) AS return_rate
          FROM clean GROUP BY customer_id)
    GROUP BY segment),
rounded_profiles AS (
    SELECT segment, customers, {round_half_up_sql('avg_gmv', 2)} AS avg_gmv,
           {round_half_up_sql('avg_tickets', 2)} AS avg_tickets,
           {round_half_up_sql('return_rate', 2)} AS return_rate
    FROM segment_profiles),
hour_peaks AS (SELECT *, CAST(NULL AS TIMESTAMP) AS processed_at FROM peaks),
conversion_potential AS (
    SELECT segment, hour, recommendations, gross_tickets, gain_tickets,
           {round_half_up_sql('gain_revenue_raw', 2)} AS gain_revenue
    FROM conversion)
SELECT * FROM ("""
        + KPI_REPORT_SQL.replace("FROM segment_profiles", "FROM rounded_profiles")
        + ")"
    )


KPI_REPORT_FROM_PURCHASES_SQL = _kpi_report_from_purchases_sql()
