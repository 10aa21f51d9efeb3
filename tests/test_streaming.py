"""Streams against batch results: the stored table, a replay in files, restarts and old backfills."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ticketlens import schemas
from ticketlens.functions.cleaning import clean_purchases
from ticketlens.operators import journeys
from ticketlens.plans import queries as q
from ticketlens.session import new_run_dir
from ticketlens.streaming import feed, queries as streaming

from tests.purchase_rows import frame, purchase

FILES = 6


def write_feed(data: str, feed_dir: str) -> list[str]:
    """The purchases cut by row position into files that arrive in turn; copies fall into different files."""
    table = pq.read_table(os.path.join(data, "purchases.parquet"))
    folders = []
    for i in range(FILES):
        a, b = (table.num_rows * j // FILES for j in (i, i + 1))
        folders.append(os.path.join(feed_dir.removeprefix("file:"), f"chunk={i:03d}"))
        os.makedirs(folders[-1])
        pq.write_table(table.slice(a, b - a), os.path.join(folders[-1], "part.parquet"))
    return folders


def rows(df):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())


@pytest.mark.parametrize("stream, batch", [
    (streaming.streaming_hourly_route_demand, None),
    (streaming.streaming_carrier_route_share, q.carrier_route_share),
    (streaming.streaming_customer_features, q.customer_features),
    (streaming.streaming_segment_hourly_demand, q.hourly_demand),
])
def test_stream_over_the_stored_table_equals_batch(spark, stream, batch):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    got = stream(spark, data)
    if batch is None:
        clean = q._clean(spark, data, q.PIPELINE_INPUTS)
        want = clean.groupBy("route", F.hour("purchased_at").alias("hour")).agg(
            F.count(F.lit(1)), F.sum("tickets"), F.sum("gmv").cast("double"))
    else:
        want = batch(spark, data).select(*got.columns)
    assert rows(got) == rows(want)


def test_each_arriving_file_is_read_once(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    run = new_run_dir(spark, "once")
    write_feed(data, f"{run}/all")
    arriving = feed.read_feed(spark, f"{run}/all/*", max_files_per_trigger=1)
    feed.customer_journeys_stream(arriving, f"{run}/out", f"{run}/checkpoints", available_now=False)
    (query,) = spark.streams.active
    try:
        query.processAllAvailable()
        read = sum(p.numInputRows for p in query.recentProgress)
    finally:
        query.stop()
    assert read == pq.read_metadata(os.path.join(data, "purchases.parquet")).num_rows


def test_odd_and_repeated_rows_over_several_files(spark):
    # Made-up purchases: repeated in one file and in a later one, without a time, invalid, and a file without rows.
    untimed = purchase(4, 2, 9, "A", "B", "Y", 1, 80)
    untimed = (*untimed[:2], None, *untimed[3:])
    first = [purchase(1, 1, 9, " A", "B ", "X", 2, 100), purchase(1, 1, 9, " A", "B ", "X", 2, 100),
             purchase(2, 1, 9, "A", "B", None, 1, 60), purchase(3, None, 9, "A", "B", "X", 1, 60), untimed]
    later = [first[0], untimed, purchase(5, 1, 9, "B", "A", "X", 1, 50, None, day=6), purchase(6, 1, 9, " ", "A", "X", 1, 50),
             purchase(7, 1, 9, "B", "A", "X", 1, 50, day=20)]
    run = new_run_dir(spark, "odd")
    for i, part in enumerate([first, [], later, later]):
        frame(spark, part).coalesce(1).write.parquet(f"{run}/all/chunk={i}")
    arriving = feed.read_feed(spark, f"{run}/all/*", max_files_per_trigger=1)
    got = feed.customer_journeys_table(spark, feed.customer_journeys_stream(arriving, f"{run}/out", f"{run}/checkpoints"))
    key = lambda r: (r[0], str(r[1]))
    want = journeys.customer_journeys(clean_purchases(frame(spark, first + later))).select(*got.columns)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(map(tuple, want.collect()), key=key)
    assert got.count() == 3


def test_old_backfill_arrives_in_full(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    run = new_run_dir(spark, "backfill")
    chunks = write_feed(data, f"{run}/all")
    live = f"{run}/live".removeprefix("file:")
    os.makedirs(live)
    for i, chunk in enumerate([*reversed(chunks), chunks[0]]):  # newest first, and one file delivered twice
        os.symlink(chunk, f"{live}/chunk={i:03d}")
        paths = feed.ingest_stream(feed.read_feed(spark, f"{live}/*"), f"{run}/out", f"{run}/checkpoints")
    got = spark.read.parquet(paths["clean"]).select("purchase_id")
    want = q._clean(spark, data, q.PIPELINE_INPUTS)
    assert got.count() == got.distinct().count() == want.count()


def test_stream_restart_neither_loses_nor_repeats(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    run = new_run_dir(spark, "restart")
    chunks = write_feed(data, f"{run}/all")
    live = f"{run}/live".removeprefix("file:")
    os.makedirs(live)
    # first run sees half of the feed, the second run (same checkpoint) the rest
    for i, chunk in enumerate(chunks):
        os.symlink(chunk, f"{live}/chunk={i:03d}")
        if i == len(chunks) // 2 or i == len(chunks) - 1:
            stream = feed.read_feed(spark, f"{live}/*", max_files_per_trigger=1)
            paths = feed.ingest_stream(stream, f"{run}/out", f"{run}/checkpoints")
    clean = spark.read.schema(schemas.CLEAN_PURCHASES).parquet(paths["clean"])
    batch_ids = spark.read.parquet(os.path.join(data, "purchases.parquet")).select("purchase_id").distinct()
    quarantined = spark.read.parquet(paths["quarantine"])
    assert clean.count() == clean.select("purchase_id").distinct().count()
    assert clean.count() + quarantined.count() == batch_ids.count()


def test_daily_sales_closed_days_never_exceed_batch(spark):
    from ticketlens.functions.cleaning import clean_purchases
    from ticketlens.sources.tables import read_table

    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    got = streaming.streaming_daily_sales_watermarked(spark, data)
    clean = clean_purchases(read_table(spark, data, "purchases"))
    batch = {
        (r.d, r.route): r.n
        for r in clean.groupBy(F.to_date("purchased_at").alias("d"), "route").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    rows = got.collect()
    assert rows
    assert all(r.purchases <= batch[(r.sales_date, r.route)] for r in rows)
    assert len({(r.sales_date, r.route) for r in rows}) == len(rows)


def test_running_aggregates_after_restart_equal_batch(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    run = new_run_dir(spark, "restart-aggregates")
    chunks = write_feed(data, f"{run}/all")
    live = f"{run}/live".removeprefix("file:")
    os.makedirs(live)
    # first run sees half of the feed, the second run (same checkpoints and logs) the rest
    for i, chunk in enumerate(chunks):
        os.symlink(chunk, f"{live}/chunk={i:03d}")
        if i == len(chunks) // 2 or i == len(chunks) - 1:
            stream = feed.read_feed(spark, f"{live}/*", max_files_per_trigger=1)
            shares = feed.carrier_route_share_stream(stream, f"{run}/shares", f"{run}/checkpoints/shares")
            features = feed.customer_features_stream(stream, f"{run}/features", f"{run}/checkpoints/features")
            if i == len(chunks) // 2:
                # a snapshot between the runs; reads then start from it
                assert feed.snapshot_state(spark, shares, feed.ROUTE_CARRIER_KEYS) is not None
                first = feed.snapshot_state(spark, features, feed.CUSTOMER_KEYS)
                assert first is not None

    def rows(df):
        return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())

    want_shares = rows(q.carrier_route_share(spark, data).select(*feed.carrier_route_share_table(spark, shares).columns))
    want_features = rows(q.customer_features(spark, data).select(*feed.customer_features_table(spark, features).columns))
    assert rows(feed.carrier_route_share_table(spark, shares)) == want_shares
    assert rows(feed.customer_features_table(spark, features)) == want_features
    # a later snapshot covers more batches; the tables stay the same
    assert feed.snapshot_state(spark, features, feed.CUSTOMER_KEYS) > first
    assert rows(feed.customer_features_table(spark, features)) == want_features
