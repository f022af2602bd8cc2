"""Prepare a training corpus: from raw documents to mixed, sharded text.

Each stage takes the session, the documents its predecessor kept and the folder
of the side tables, and returns the documents it keeps.  ``run`` writes every
stage's result to the shared checkpoint folder and reads it back, so a lost
executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradewind.llm.decontamination import drop_leaks
from tradewind.llm.mixing import mixed_texts
from tradewind.llm.near_duplicates import drop_near_duplicates
from tradewind.llm.quality import fit_quality, keep_clean
from tradewind.llm.sharding import assign_shards
from tradewind.session import scratch_path


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep clean text, as learned from the rated documents."""
    return keep_clean(docs, fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a test item."""
    return drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source as often as its weight asks for."""
    return mixed_texts(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard that each document belongs to."""
    return assign_shards(docs)


STAGES = [
    ("select quality", select_quality),
    ("remove near duplicates", remove_near_duplicates),
    ("remove benchmark leaks", remove_benchmark_leaks),
    ("mix sources", mix),
    ("assign shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
