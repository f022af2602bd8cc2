"""The corpus pipeline over the smallest tables."""

from __future__ import annotations

import os

import corpus_pipeline
from tradewind.llm import sharding


def test_stages_keep_columns_and_take_effect(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    before = spark.read.parquet(f"{root}/documents.parquet")
    after = corpus_pipeline.run(spark, root)
    assert after.columns == [*before.columns, "shard"]
    ids = {r.doc_id for r in after.select("doc_id").collect()}
    assert ids < {r.doc_id for r in before.select("doc_id").collect()} and len(ids) > 50


def test_sharded_documents_are_whole(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    sharded = sharding.document_shards(spark, root)
    assert sharded.columns == [*docs.columns, "shard"]
    assert sharded.drop("shard").exceptAll(docs).count() == 0 and sharded.count() == docs.count()
