"""The corpus operations applied to whole tables of a data folder.

Each function takes a session and a folder with ``documents``, ``benchmark`` and ``embeddings`` as
Parquet tables, and returns the result for all their rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm import class_lm, column_bwt, decontaminate, jaccard_join, language, mixing, packing, repeats, secrets, vector_search
from ticketlens.session import table_path

N_SHARDS = 24
NEAREST = 20
QUERY_STEP = 20  # every vector whose id is a multiple asks for its neighbours
LM_FOLDS, LANGUAGE_FOLDS, HELD_OUT_FOLD = 7, 4, 2


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def held_out(folds: int) -> Column:
    """Whether a document is kept from training, by its doc_id alone; a null one counts as empty text."""
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return F.crc32(key.cast("binary")) % folds == HELD_OUT_FOLD


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return jaccard_join.near_duplicates(_read(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return decontaminate.find_leaks(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_lm.score_texts(_read(spark, data_dir, "documents"), held_out(LM_FOLDS))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return mixing.mix_rates(_read(spark, data_dir, "documents"))


def without_earlier_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_bwt.remove_earlier(_read(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors = _read(spark, data_dir, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0), NEAREST)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    return packing.pack_shards(_read(spark, data_dir, "documents"), N_SHARDS)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    docs, held = _read(spark, data_dir, "documents"), held_out(LANGUAGE_FOLDS)
    model = language.fit_sample(docs, ~held)
    found = language.identify(docs, model)
    return found.select("doc_id", held.alias("held_out"), "lang_pred", "score", "accepted")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    return secrets.scan_secrets(_read(spark, data_dir, "documents"))


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeats.remove_repeats(_read(spark, data_dir, "documents"))
