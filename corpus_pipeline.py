"""Prepares a document table for training: filters, removes copies and leaks, mixes and shards it.

Each stage takes ``(spark, docs, folder)`` and returns the documents that go on, with
their own columns; the last one adds each document's shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.llm import decontamination, extendible_sharding, fair_mixing, fingerprints, rule_ledger
from tripflow.llm.stage import discard, new_path


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the strict rule policy keeps."""
    return rule_ledger.keep(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return fingerprints.without_near_duplicates(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the folder's ``benchmark`` table."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return fair_mixing.mixed(docs)


def shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their shard."""
    return extendible_sharding.sharded(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark leaks", benchmark_leaks),
    ("source mix", source_mix),
    ("shards", shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``, each stored before the next begins.

    A stage's table is deleted once the next one is stored, so only the result remains.
    """
    docs, before = spark.read.parquet(f"{folder}/documents.parquet"), None
    for name, stage in STAGES:
        path = new_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        if before:
            discard(before)
        docs, before = spark.read.parquet(path), path
    return docs
