"""Streaming ingest and running aggregates over a folder of arriving purchase files.

A purchase may be delivered again at any later time.  Every micro-batch therefore drops the
purchases that earlier batches stored; copies are identical, so only the batch's own purchase dates
are read for that.  No streaming state is kept, and a backfill of any age arrives in full.  Each
batch writes under its own id and ignores what it wrote itself, so a replay after a stop writes the
same rows again.  Running aggregates log each batch's increments; a ``*_table`` reader sums them,
and ``snapshot_state`` bounds that read by writing the totals so far once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticketlens import schemas
from ticketlens.functions.cleaning import ROUTE_SEPARATOR, hour_of_day, is_valid, rejection_reason, strip_ws
from ticketlens.operators import ingest, journeys
from ticketlens.session import table_path


def event_time(col: str) -> F.Column:
    """A local (zone-less) timestamp as an instant with the same wall-clock reading in UTC.

    Watermarks need zoned timestamps; this mapping is independent of the
    session time zone, so day windows start at local midnight.
    """
    micros = F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {col})")
    return F.timestamp_micros(micros)


def read_feed(spark: SparkSession, feed_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The purchase feed as a stream of Parquet files, with the declared schema."""
    reader = spark.readStream.schema(schemas.PURCHASES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(feed_dir)


def read_table_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored purchases table as a stream, whether it is one file or a folder of files."""
    path = table_path(data_dir, "purchases")
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(target).isDirectory():
        return read_feed(spark, path)
    return spark.readStream.schema(schemas.PURCHASES).option("pathGlobFilter", target.getName()).parquet(data_dir)


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    """What earlier batches wrote, if anything."""
    try:
        return spark.read.schema("purchase_id long, purchase_date date, batch long").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _stored_on_dates(rows: DataFrame, batch_id: int, path: str) -> DataFrame | None:
    """The ids that other batches stored under ``path`` on the purchase dates of ``rows``, if anything is stored."""
    before = _stored(rows.sparkSession, path)
    if before is None:
        return None
    dates = [r[0] for r in rows.select("purchase_date").distinct().collect()]  # one for each day at most
    known = F.col("purchase_date").isin([d for d in dates if d is not None])
    return before.where((F.col("batch") != batch_id) & (known | F.col("purchase_date").isNull())).select("purchase_id")


def _new_rows(batch: DataFrame, batch_id: int, path: str) -> DataFrame:
    """One row for each purchase of the batch that no other batch stored under ``path``."""
    rows = batch.dropDuplicates(["purchase_id"])
    stored = _stored_on_dates(rows, batch_id, path)
    return rows if stored is None else rows.join(stored.distinct(), "purchase_id", "left_anti")


def _trimmed(rows: DataFrame) -> DataFrame:
    """Trimmed cities and the route key."""
    return (
        rows.withColumn("origin", strip_ws("origin"))
        .withColumn("destination", strip_ws("destination"))
        .withColumn("route", F.concat("origin", F.lit(ROUTE_SEPARATOR), "destination"))
    )


def _write_by_date(rows: DataFrame, path: str) -> None:
    """Write rows in folders by purchase date; a date's rows meet in one task first, or in several if there are many."""
    rows.hint("rebalance", "purchase_date").write.mode("overwrite").partitionBy("purchase_date").parquet(path)


def _each_batch(feed: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint_dir: str, available_now: bool) -> None:
    writer = feed.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(handle)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        _run(query)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def ingest_stream(feed: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> dict[str, str]:
    """Store clean purchases and quarantined ids, each purchase once, by batch and purchase date.

    With ``available_now`` the call processes every file present and returns;
    otherwise the query keeps running and the caller manages it.
    """
    paths = {"clean": f"{out_dir}/clean", "quarantine": f"{out_dir}/quarantine"}
    columns = {"clean": [*ingest.CLEAN_COLUMNS], "quarantine": ["purchase_id", "reason", "purchase_date"]}

    def store(batch: DataFrame, batch_id: int) -> None:
        checked = batch.withColumn("reason", rejection_reason()).withColumn("purchase_date", F.to_date("purchased_at"))
        parts = {"clean": checked.where("reason IS NULL"), "quarantine": checked.where("reason IS NOT NULL")}
        for name, rows in parts.items():
            fresh = _trimmed(_new_rows(rows, batch_id, paths[name])).select(*columns[name])
            _write_by_date(fresh, f"{paths[name]}/batch={batch_id}")

    _each_batch(feed, store, checkpoint_dir, available_now)
    return paths


SEEN_SUFFIX = "_seen"


def _maintained(feed: DataFrame, keys: list[str], sums: dict[str, F.Column], out_path: str, checkpoint_dir: str, available_now: bool,
                columns: Iterable[str] | None = None) -> str:
    """Log the sums of each micro-batch's new valid purchases as ``<out_path>/batch=<id>``.

    The purchases counted so far are kept by id and date beside the log.  ``columns`` names the raw columns
    that keys and sums need, so that no others are read, shuffled and kept; by default all are.
    """
    seen = f"{out_path}{SEEN_SUFFIX}"
    valid = feed.where(is_valid()).withColumn("purchase_date", F.to_date("purchased_at"))
    if columns is not None:
        valid = valid.select("purchase_id", "purchase_date", *columns)

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(["purchase_id"]).persist()  # the batch is read once; lost blocks are computed again
        fresh, repeats = rows, None
        try:
            stored = _stored_on_dates(rows, batch_id, seen)
            if stored is not None:
                repeats = stored.join(rows, "purchase_id", "left_semi").persist()  # few, and looked up once
                fresh = rows.join(repeats, "purchase_id", "left_anti")
            _write_by_date(fresh.select("purchase_id", "purchase_date"), f"{seen}/batch={batch_id}")
            counted = _trimmed(fresh).withColumn("hour", hour_of_day("purchased_at")).groupBy(*keys)
            counted.agg(*[c.alias(n) for n, c in sums.items()]).write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")
        finally:
            if repeats is not None:
                repeats.unpersist()
            rows.unpersist()

    _each_batch(valid, publish, checkpoint_dir, available_now)
    return out_path


SNAPSHOTS_SUFFIX = "_snapshots"


def _folder_ids(spark: SparkSession, path: str, column: str) -> list[int]:
    """The ``<column>=<n>`` folder values holding files under ``path``, from the file listing; empty if none."""
    try:
        files = spark.read.parquet(path).inputFiles()
    except AnalysisException:
        return []
    prefix = f"{column}="
    return sorted({int(part[len(prefix):]) for f in files for part in f.split("/") if part.startswith(prefix)})


def _summed(log: DataFrame, keys: list[str]) -> DataFrame:
    return log.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in log.columns if c not in keys and c != "batch"])


def _state_log(spark: SparkSession, out_path: str) -> DataFrame:
    """The newest snapshot (as the batch it covers) and the batches logged after it."""
    log = spark.read.parquet(out_path)
    snapshots = f"{out_path}{SNAPSHOTS_SUFFIX}"
    taken = _folder_ids(spark, snapshots, "upto")
    if not taken:
        return log
    upto = taken[-1]
    base = spark.read.parquet(f"{snapshots}/upto={upto}").withColumn("batch", F.lit(upto))
    return base.unionByName(log.where(F.col("batch") > upto))


def current_state(spark: SparkSession, out_path: str, keys: list[str]) -> DataFrame:
    """The totals per key of a maintained aggregate: the sum of all logged increments.

    Reading starts from the newest snapshot, if any, so the work follows the
    batches logged since then.
    """
    return _summed(_state_log(spark, out_path), keys)


def snapshot_state(spark: SparkSession, out_path: str, keys: list[str]) -> int | None:
    """Write the current totals up to the second newest logged batch as a snapshot; returns its batch id.

    The newest batch is left out because a restarted stream may rerun it;
    every older batch is committed and never rewritten, so the snapshot stays
    valid.  Snapshots go to ``<out_path>_snapshots/upto=<id>``; nothing is
    deleted.  Safe to run while the stream runs.
    """
    logged = _folder_ids(spark, out_path, "batch")
    if len(logged) < 2:
        return None
    upto = logged[-2]
    snapshots = f"{out_path}{SNAPSHOTS_SUFFIX}"
    taken = _folder_ids(spark, snapshots, "upto")
    if taken and taken[-1] >= upto:
        return taken[-1]
    log = _state_log(spark, out_path).where(F.col("batch") <= upto)
    _summed(log, keys).write.mode("overwrite").parquet(f"{snapshots}/upto={upto}")
    return upto


ROUTE_HOUR_KEYS = ["route", "hour"]
ROUTE_CARRIER_KEYS = ["route", "carrier"]
CUSTOMER_KEYS = ["customer_id"]
CUSTOMER_HOUR_KEYS = ["customer_id", "hour"]


def _demand_sums() -> dict[str, F.Column]:
    return {"purchases": F.count(F.lit(1)), "tickets": F.sum("tickets"), "gmv": F.sum("gmv")}


def hourly_route_demand_stream(feed: DataFrame, out_path: str, checkpoint_dir: str, available_now: bool = True) -> str:
    """Per (route, hour of day): purchases, tickets and gmv, kept current as purchases arrive."""
    sums = _demand_sums()
    return _maintained(feed, ROUTE_HOUR_KEYS, sums, out_path, checkpoint_dir, available_now)


def hourly_route_demand_table(spark: SparkSession, out_path: str) -> DataFrame:
    return current_state(spark, out_path, ROUTE_HOUR_KEYS).select(
        "route", "hour", "purchases", F.col("tickets").cast("long"), F.col("gmv").cast("double")
    )


def carrier_route_share_stream(feed: DataFrame, out_path: str, checkpoint_dir: str, available_now: bool = True) -> str:
    """Per (route, carrier): ticket and gmv totals, kept current; shares are derived on reading."""
    sums = {"tickets": F.sum("tickets"), "gmv": F.sum("gmv")}
    return _maintained(feed, ROUTE_CARRIER_KEYS, sums, out_path, checkpoint_dir, available_now)


def carrier_route_share_table(spark: SparkSession, out_path: str) -> DataFrame:
    """Current shares and fares: the batch share rule applied to the current per-carrier totals."""
    from ticketlens.operators.recommend import carrier_route_share

    return carrier_route_share(current_state(spark, out_path, ROUTE_CARRIER_KEYS))


def customer_features_stream(feed: DataFrame, out_path: str, checkpoint_dir: str, available_now: bool = True) -> str:
    """Per customer: sums and counts behind the behaviour features, kept current as purchases arrive."""
    sums = {
        "purchases": F.count(F.lit(1)),
        "gmv_sum": F.sum("gmv"),
        "tickets_sum": F.sum("tickets"),
        "returns": F.sum(F.col("has_return").cast("int")),
        "known_returns": F.count("has_return"),
        "hour_sum": F.sum("hour"),
    }
    return _maintained(feed, CUSTOMER_KEYS, sums, out_path, checkpoint_dir, available_now)


def customer_features_table(spark: SparkSession, out_path: str) -> DataFrame:
    """Current features; the state holds sums and counts, so the means are exact."""
    n = F.col("purchases").cast("double")
    return current_state(spark, out_path, CUSTOMER_KEYS).select(
        "customer_id",
        "purchases",
        (F.col("gmv_sum").cast("double") / n).alias("avg_gmv"),
        (F.col("tickets_sum").cast("double") / n).alias("avg_tickets"),
        F.try_divide(F.col("returns").cast("double"), F.col("known_returns").cast("double")).alias("return_rate"),
        (F.col("hour_sum").cast("double") / n).alias("avg_hour"),
    )


def segment_hourly_demand_stream(feed: DataFrame, out_path: str, checkpoint_dir: str,
                                 available_now: bool = True) -> str:
    """Per (customer, hour): purchases, tickets and gmv, kept current as purchases arrive."""
    sums = _demand_sums()
    return _maintained(feed, CUSTOMER_HOUR_KEYS, sums, out_path, checkpoint_dir, available_now)


def segment_hourly_demand_table(spark: SparkSession, out_path: str, quantile: float = 0.8) -> DataFrame:
    """The segment-by-hour demand table from the current per-(customer, hour) totals.

    The heavy-user threshold moves as data arrives, so it is recomputed from the
    current totals on every read.
    """
    from ticketlens.operators.demand import flag_activity, hourly_demand

    activity = current_state(spark, out_path, CUSTOMER_HOUR_KEYS)
    return hourly_demand(flag_activity(activity, quantile)).select(
        "segment", "hour", "purchases", "tickets", "gmv", "heavy_purchases", "heavy_ratio", "score"
    )


def customer_journeys_stream(feed: DataFrame, out_path: str, checkpoint_dir: str, available_now: bool = True) -> str:
    """Pieces of customer journeys, one for each customer, day and batch, logged as purchases arrive."""
    return _maintained(feed, journeys.PIECE_KEYS, journeys.piece_figures(), out_path, checkpoint_dir, available_now, journeys.JOURNEY_INPUTS)


def customer_journeys_table(spark: SparkSession, out_path: str) -> DataFrame:
    """Current journeys.  Pieces are merged on reading, so late purchases lengthen journeys or join two into one."""
    return journeys.merge_pieces(spark.read.parquet(out_path))


def daily_sales_stream(feed: DataFrame, out_path: str, checkpoint_dir: str, lateness: str = "2 days",
                       available_now: bool = True) -> str:
    """Daily sales per route by purchase time; a day closes ``lateness`` after the feed passes it.

    Rows for a closed day are dropped by the watermark.  Each closed day is
    appended once to a Parquet file sink.  The last days of a feed stay open and
    are not in the table until later purchases close them.
    """
    valid = feed.where(is_valid()).withColumn("event", event_time("purchased_at")).withWatermark("event", lateness)
    daily = (
        valid.dropDuplicatesWithinWatermark(["purchase_id"])
        .withColumn("route", F.concat(strip_ws("origin"), F.lit(ROUTE_SEPARATOR), strip_ws("destination")))
        .groupBy(F.window("event", "1 day").alias("day"), "route")
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("tickets").alias("tickets"), F.sum("gmv").alias("gmv"))
        .select(
            F.expr("date_from_unix_date(CAST(unix_micros(day.start) DIV 86400000000 AS INT))").alias("sales_date"),
            "route",
            "purchases",
            F.col("tickets").cast("long").alias("tickets"),
            F.col("gmv").cast("double").alias("gmv"),
        )
    )
    writer = (
        daily.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        _run(query)
    return out_path


__all__ = [
    "read_feed",
    "read_table_feed",
    "ingest_stream",
    "hourly_route_demand_stream",
    "carrier_route_share_stream",
    "customer_features_stream",
    "segment_hourly_demand_stream",
    "customer_journeys_stream",
    "customer_journeys_table",
    "daily_sales_stream",
    "current_state",
    "snapshot_state",
    "hourly_route_demand_table",
    "carrier_route_share_table",
    "customer_features_table",
    "segment_hourly_demand_table",
]
