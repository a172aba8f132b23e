"""Turn raw documents into shuffled training shards, stage by stage.

Every stage takes (spark, docs, folder) and returns the documents it keeps. ``folder`` holds the
tables that stages need beside the documents: labels and benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.llm import decontaminate, mixing, quality, sharding, similar
from gridlens.llm.queries import table
from gridlens.session import new_output_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.good_documents(docs, table(spark, folder, "labels"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return similar.one_of_each_group(docs)


def drop_test_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold an item of the benchmark."""
    return decontaminate.without_items(docs, table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out documents until the sources meet their target weights."""
    return mixing.mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Shuffle the documents into eight shards of equal length."""
    return sharding.shard_rows(docs, ["doc_id"], 8)


STAGES = [
    ("quality", keep_good),
    ("similar", keep_one_of_similar),
    ("benchmark", drop_test_items),
    ("mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table, each written before the next one reads it."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        path = new_output_dir(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
