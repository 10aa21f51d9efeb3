"""Intermediate tables on shared storage, so that long jobs survive lost executors."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ticketlens.session import new_run_dir

# Removes a query's shuffle files when the query ends, not when the session happens to collect garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """Tables written by one run under the shared folder; ``drop`` removes those no longer needed."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = new_run_dir(spark, name)
        self._made: set[str] = set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet and return it read back, with its lineage cut."""
        path = f"{self.root}/{name}"
        if path in self._made:
            raise ValueError(f"table {name} exists already")
        with _shuffles_removed(self.spark):
            df.write.parquet(path)
        self._made.add(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables that this run wrote."""
        jvm = self.spark.sparkContext._jvm
        for name in names:
            path = f"{self.root}/{name}"
            if path not in self._made:
                raise ValueError(f"table {name} was not written by this run")
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
            self._made.discard(path)


@contextmanager
def _shuffles_removed(spark: SparkSession):
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
