"""Routes to recommend next: what other buyers of a customer's routes also bought.

Each customer is one row with the list of different routes they bought, as route numbers.  A list never
grows beyond the routes there are.  Related routes are lists too, one for each route, so comparing them
with what a customer bought moves no data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions.cleaning import CLEAN_PURCHASES_SQL, ROUTE_SEPARATOR, is_valid, strip_ws

N_ROUTES = 3
NEAR = 32  # related routes of each route that are kept at hand; customers of more routes search the whole lists


def _route() -> Column:
    return F.concat(strip_ws("origin"), F.lit(ROUTE_SEPARATOR), strip_ws("destination")).alias("route")


def route_numbers(raw: DataFrame) -> DataFrame:
    """(number, route) of the different routes in valid purchases, numbered from 1 by name: numbers sort as names do."""
    everything = Window.partitionBy().orderBy("route")  # one row for each route
    return raw.where(is_valid()).select(_route()).distinct().select(F.row_number().over(everything).alias("number"), "route")


def customer_routes(raw: DataFrame, numbers: DataFrame) -> DataFrame:
    """(customer_id, routes): the numbers of the different routes in each customer's valid purchases, ascending.

    Repeated deliveries vanish in the distinct routes, so the feed needs no de-duplication by purchase.
    """
    bought = raw.where(is_valid()).select("customer_id", _route()).join(F.broadcast(numbers), "route")
    return bought.groupBy("customer_id").agg(F.sort_array(F.collect_set("number")).alias("routes"))


def with_names(found: DataFrame, numbers: DataFrame, *columns: str) -> DataFrame:
    """``found`` with route names instead of numbers in ``columns``."""
    for column in columns:
        names = F.broadcast(numbers.select(F.col("number").alias(column), F.col("route").alias("_name")))
        found = found.join(names, column).withColumn(column, F.col("_name")).drop("_name")
    return found


def related_routes(customers: DataFrame) -> DataFrame:
    """(bought_route, related, association): for each route those with common customers, the closest first, ties by name.

    ``association`` lists the share of the route's customers who also bought the related one.
    """
    bought = customers.select("routes", F.posexplode("routes").alias("before", "one"))
    pairs = (  # each route also with itself, which counts its customers
        bought.select("one", F.explode(F.slice("routes", F.col("before") + 1, F.size("routes"))).alias("other"))
        .groupBy("one", "other").agg(F.count(F.lit(1)).alias("both"))
    )
    directed = pairs.select("both", F.explode(F.array(
        F.struct(F.col("one").alias("bought_route"), F.col("other").alias("route")),
        F.struct(F.col("other").alias("bought_route"), F.col("one").alias("route")))).alias("p")).select("p.*", "both")
    lists = directed.groupBy("bought_route").agg(
        F.max("both").alias("customers"), F.sort_array(F.collect_list(F.struct((-F.col("both")).alias("less"), "route"))).alias("found"))
    others = lists.withColumn("found", F.filter("found", lambda r: r["route"] != F.col("bought_route")))
    return others.select(
        "bought_route", F.col("found.route").alias("related"), F.transform("found.less", lambda less: -less / F.col("customers")).alias("association"))


def route_associations(related: DataFrame, numbers: DataFrame) -> DataFrame:
    """The related routes by name, one row each; ``place`` counts those of a route from 1."""
    rows = related.select("bought_route", F.posexplode(F.arrays_zip("related", "association")).alias("before", "r"))
    return with_names(rows.select("bought_route", F.col("r.related").alias("route"), "r.association", (F.col("before") + 1).alias("place")), numbers, "bought_route", "route")


def next_routes(customers: DataFrame, related: DataFrame, k: int = N_ROUTES) -> DataFrame:
    """Per customer the ``k`` unbought routes with the highest association to a route they bought.

    A customer of R routes finds them within the first R + k - 1 related routes of each: at most
    R - 1 of those were bought already.  So short lists, which every task can hold, serve all but
    very active accounts.
    """
    few = F.size("routes") + (k - 1) <= NEAR
    near = related.select("bought_route", *[F.slice(c, 1, NEAR).alias(c) for c in ("related", "association")])
    return _closest(customers.where(few), F.broadcast(near), k).unionByName(_closest(customers.where(~few), related, k))


def _closest(customers: DataFrame, related: DataFrame, k: int) -> DataFrame:
    """The recommendations from the first ``k`` unbought routes in each list: any later one has ``k`` better ones before it.

    Customers are dealt to tasks while they are one short row each.  With lists that every task holds, what is found stays there.
    """
    partitions = int(customers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bought = customers.repartition(partitions, "customer_id").select("customer_id", "routes", F.explode("routes").alias("bought_route"))
    association = lambda route: F.element_at("association", F.array_position("related", route).cast("int"))
    offers = F.transform(F.slice(F.array_except("related", "routes"), 1, k), lambda route: F.struct(
        (-association(route)).alias("less"), route.alias("route"), F.col("bought_route").alias("bought_route")))
    found = bought.join(related, "bought_route").select("customer_id", offers.alias("offers")).groupBy("customer_id").agg(
        F.sort_array(F.flatten(F.collect_list("offers"))).alias("offers"))
    ranked = found.select("customer_id", "offers", F.posexplode(F.slice(F.array_distinct("offers.route"), 1, k)).alias("before", "route"))
    best = F.element_at("offers", F.array_position("offers.route", F.col("route")).cast("int"))
    return ranked.withColumn("best", best).select(
        "customer_id", (F.col("before") + 1).alias("route_rank"), "route", "best.bought_route", (-F.col("best.less")).alias("association"))


def popular_routes(customers: DataFrame, everyone: DataFrame, k: int = N_ROUTES) -> DataFrame:
    """Per customer in ``customers`` the ``k`` unbought routes with the most customers among ``everyone``; ties by name."""
    everything = Window.partitionBy().orderBy(F.desc("customers"), "route")  # one row for each route
    reach = everyone.select(F.explode("routes").alias("route")).groupBy("route").agg(F.count(F.lit(1)).alias("customers"))
    ranked = reach.select("route", F.row_number().over(everything).alias("place"))
    looked_up = customers.select("customer_id", "routes", F.explode(F.sequence(F.lit(1), F.size("routes") + k)).alias("place"))
    candidates = looked_up.join(F.broadcast(ranked), "place").where(~F.array_contains("routes", F.col("route"))).select("customer_id", "route", "place")
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy("place"))
    return candidates.withColumn("route_rank", rank).where(F.col("route_rank") <= k).select("customer_id", "route_rank", "route")


def counted_customers(before: DataFrame, after: DataFrame) -> DataFrame:
    """(customer_id, routes, new) of every customer who later bought a route that was new to them.

    ``before`` and ``after`` hold the routes bought up to the cutoff and from then on.
    """
    later = after.select("customer_id", F.col("routes").alias("later"))
    return before.join(later, "customer_id").select("customer_id", "routes", F.array_except("later", "routes").alias("new")).where(F.size("new") > 0)


def backtest_hits(counted: DataFrame, before: DataFrame, related: DataFrame, numbers: DataFrame) -> DataFrame:
    """(method, customer_id, routes, hit) of every counted customer.

    ``hit`` says whether a recommended route is among the new ones; without recommendations it is false.
    """
    own = counted.select("customer_id", "routes")  # recommendations are only needed for these
    methods = {"association": next_routes(own, related), "popularity": popular_routes(own, before)}
    parts = []
    for method, found in methods.items():
        named = with_names(found.select("customer_id", "route", F.col("route").alias("number")), numbers, "route")
        per_customer = named.groupBy("customer_id").agg(F.sort_array(F.collect_list("route")).alias("routes"), F.collect_list("number").alias("numbers"))
        parts.append(counted.select("customer_id", "new").join(per_customer, "customer_id", "left").select(
            F.lit(method).alias("method"), "customer_id", "routes", F.coalesce(F.arrays_overlap("numbers", "new"), F.lit(False)).alias("hit")))
    return parts[0].unionByName(parts[1])


def hit_rates(hits: DataFrame) -> DataFrame:
    """Per method: counted customers, how many bought a recommended route, and their share."""
    return hits.groupBy("method").agg(F.count(F.lit(1)).alias("customers"), F.count_if("hit").alias("hits")).withColumn(
        "hit_rate", F.col("hits") / F.col("customers"))


# ---------------------------------------------------------------- reference SQL

_RECOMMENDED_SQL = """
reach_{t} AS (SELECT route, count(*) AS n FROM {t} GROUP BY route),
pair_{t} AS (SELECT a.route AS r, b.route AS s, count(*) AS c FROM {t} a JOIN {t} b USING (customer_id)
             WHERE a.route <> b.route GROUP BY 1, 2),
candidate_{t} AS (
    SELECT u.customer_id, p.s AS route, p.r AS bought_route, p.c / n AS association
    FROM {t} u JOIN pair_{t} p ON u.route = p.r JOIN reach_{t} x ON x.route = p.r
    WHERE NOT EXISTS (FROM {t} o WHERE o.customer_id = u.customer_id AND o.route = p.s)),
best_{t} AS (SELECT * FROM candidate_{t}
             QUALIFY row_number() OVER (PARTITION BY customer_id, route ORDER BY association DESC, bought_route) = 1),
recommended_{t} AS (
    SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY association DESC, route) AS INTEGER) AS route_rank,
           route, bought_route, association FROM best_{t} QUALIFY route_rank <= 3)"""

NEXT_ROUTES_SQL = (
    "WITH " + CLEAN_PURCHASES_SQL + ", bought AS (SELECT DISTINCT customer_id, route FROM clean),"
    + _RECOMMENDED_SQL.format(t="bought") + "\nSELECT * FROM recommended_bought"
)

BACKTEST_CUTOFF = dt.datetime(2025, 7, 1)

NEXT_ROUTE_BACKTEST_SQL = (
    "WITH " + CLEAN_PURCHASES_SQL + f""",
old AS (SELECT DISTINCT customer_id, route FROM clean WHERE purchased_at < TIMESTAMP '{BACKTEST_CUTOFF}'),
new AS (SELECT DISTINCT customer_id, route FROM clean WHERE purchased_at >= TIMESTAMP '{BACKTEST_CUTOFF}'
        AND customer_id IN (SELECT customer_id FROM old)
        EXCEPT SELECT customer_id, route FROM old),""" + _RECOMMENDED_SQL.format(t="old") + """,
counted AS (SELECT DISTINCT customer_id FROM new),
popular AS (
    SELECT customer_id, route FROM counted CROSS JOIN reach_old r
    WHERE NOT EXISTS (FROM old o WHERE o.customer_id = counted.customer_id AND o.route = r.route)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, route) <= 3),
hits AS (
    SELECT 'association' AS method, customer_id FROM recommended_old JOIN new USING (customer_id, route)
    UNION SELECT 'popularity', customer_id FROM popular JOIN new USING (customer_id, route))
SELECT m.method, (SELECT count(*) FROM counted) AS customers, count(h.customer_id) AS hits,
       count(h.customer_id) / (SELECT count(*) FROM counted) AS hit_rate
FROM (VALUES ('association'), ('popularity')) m(method) LEFT JOIN hits h USING (method) GROUP BY m.method"""
)
