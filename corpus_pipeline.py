"""From raw documents to shards: the stages that turn a crawl into training data.

Every stage reads what the one before it kept and returns documents with the same columns; the last
one returns each document's shard.  ``run`` writes every stage to the shared folder, so a lost
executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketlens.llm import decontaminate, jaccard_join, language, mixing, packing
from ticketlens.llm.work import Workspace
from ticketlens.session import table_path


def keep_recognised_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; text without letters goes."""
    return language.recognised(docs, language.fit_sample(docs))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of similar texts."""
    return jaccard_join.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return decontaminate.without_leaks(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources have their target shares."""
    return mixing.mixed_documents(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's shard and its place there."""
    return packing.pack_shards(docs)


STAGES = [
    ("language identification", keep_recognised_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a data folder."""
    work = Workspace(spark, "pipeline")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        docs = work.save(stage(spark, docs, data_dir), f"stage-{number}")
    return docs
