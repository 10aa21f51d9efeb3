"""The stages one after the other, and what each keeps."""

import os

import corpus_pipeline
from ticketlens.llm.work import Workspace

from tests.llm.texts import ODD, documents


def test_stages_follow_each_other(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    work, columns, counts = Workspace(spark, "test-pipeline"), docs.columns, [docs.count()]
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES):
        docs = work.save(stage(spark, docs, folder), f"stage-{n}")
        counts.append(docs.count())
        assert n == len(corpus_pipeline.STAGES) - 1 or docs.columns == columns
    languages, alike, leaks = counts[1:4]
    assert counts[0] >= languages > 0.95 * counts[0] and languages > alike > leaks > 0.5 * counts[0]
    assert counts[5] == counts[4] and {"doc_id", "shard", "slot"} <= set(docs.columns)


def test_odd_and_empty_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert corpus_pipeline.run(spark, folder).count() > 0
    for rows in (ODD, []):
        for _, stage in corpus_pipeline.STAGES:
            stage(spark, documents(spark, rows), folder).collect()
