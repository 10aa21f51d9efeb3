"""Session helpers: the shared work folder and the Spark settings the jobs expect."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "ticketlens", master: str | None = None) -> SparkSession:
    """A session with adaptive execution on and the UI off.

    Adaptive execution coalesces small shuffle partitions, splits skewed join
    partitions and switches joins to broadcast when a side turns out small at
    run time, so the operators never hard-code a join strategy for tables that
    grow with the data.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage; a local folder would be
    invisible to other machines, so an unset value is an error there.  In local
    mode (one machine) an unset value is filled with a fresh temporary folder.
    """
    configured = (
        spark.conf.get(CHECKPOINT_KEY, None)
        or spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; name a shared folder (for example on HDFS or "
            "object storage) so that jobs can write intermediate and result tables"
        )
    local = tempfile.mkdtemp(prefix="ticketlens-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Path of a Parquet table stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def materialize(df, name: str):
    """Write ``df`` once as Parquet under a fresh folder of the shared folder and return it read back.

    Used where several actions would otherwise each recompute an expensive
    plan.  Unlike ``checkpoint()``, which computes an uncached plan twice (once
    for the action, once for the checkpoint files), this computes it once, and
    the files survive lost executors.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
