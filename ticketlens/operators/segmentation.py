"""Behavioural customer segments: k-means on standardized purchase features.

Five features per customer -- purchase count and the per-purchase means of
spend, tickets, return legs and hour -- are standardized to mean 0 and unit
variance and clustered with MLlib's distributed k-means.  Segments are then
numbered 0..k−1 by ascending mean spend of their members, so the numbering is
meaningful and stable across refits.

The fit is made independent of input row order: the features are
hash-partitioned by customer to a fixed number of partitions and sorted within
them before fitting, so k-means|| initialisation sees the same rows in the same
places every time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.operators.customers import FEATURE_COLUMNS



def model_features(features: DataFrame) -> DataFrame:
    """Customer features as the model reads them: a NULL return rate counts as 0."""
    return features.withColumn("return_rate", F.coalesce(F.col("return_rate"), F.lit(0.0)))


@dataclass
class SegmentModel:
    """A fitted scaler + k-means pipeline and the map from cluster index to segment number."""

    pipeline: PipelineModel
    numbering: dict[int, int]

    def assign(self, features: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """(customer_id, segment) for each feature row, by nearest fitted centre in the fitted scaling.

        ``keep`` names columns to carry along as they are, NULLs included.
        """
        held = features.withColumn("_kept", F.struct(*keep)) if keep else features
        scored = self.pipeline.transform(model_features(held))
        mapping = F.create_map(*[x for k, v in sorted(self.numbering.items()) for x in (F.lit(k), F.lit(v))])
        segment = mapping[F.col("cluster")].cast("int").alias("segment")
        return scored.select("customer_id", segment, *(["_kept.*"] if keep else []))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the pipeline and, beside it, the (cluster, segment) numbering as a k-row table."""
        self.pipeline.write().overwrite().save(f"{path}/pipeline")
        spark.createDataFrame(sorted(self.numbering.items()), "cluster int, segment int").write.mode(
            "overwrite"
        ).parquet(f"{path}/numbering")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SegmentModel":
        rows = spark.read.parquet(f"{path}/numbering").collect()
        return cls(PipelineModel.load(f"{path}/pipeline"), {r["cluster"]: r["segment"] for r in rows})


def fit_segments(features: DataFrame, k: int = 8, seed: int = 42, max_iter: int = 100,
                 tol: float = 1e-6) -> SegmentModel:
    """Fit the segment model on one row per customer with the five feature columns.

    The standardized vectors are persisted (memory, spilling to disk) for the
    iterations and released afterwards; a lost block is recomputed from lineage.
    The partition count is the session's shuffle partition setting, so it is
    fixed for a given deployment and scales with it.
    """
    partitions = int(features.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prepared = (
        model_features(features)
        .repartition(partitions, "customer_id")
        .sortWithinPartitions("customer_id")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        pipeline = Pipeline(
            stages=[
                VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="raw_features"),
                StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
                KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features",
                       predictionCol="cluster", initSteps=5),
            ]
        ).fit(prepared)
        spend = (
            pipeline.transform(prepared)
            .groupBy("cluster")
            .agg(F.avg("avg_gmv").alias("spend"))
            .collect()
        )
    finally:
        prepared.unpersist()
    order = sorted(spend, key=lambda r: (r["spend"], r["cluster"]))
    return SegmentModel(pipeline, {int(r["cluster"]): i for i, r in enumerate(order)})
