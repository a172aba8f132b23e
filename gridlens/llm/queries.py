"""The operators over a folder of corpus tables: ``query(spark, folder) -> DataFrame``.

The folder holds documents, labels, benchmark and pages, each with a .parquet suffix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.llm import (
    decontaminate,
    divergence,
    licenses,
    mixing,
    quality,
    secrets,
    sharding,
    similar,
    warc,
)
from gridlens.session import new_output_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document among eight shards."""
    return sharding.shard_documents(table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document."""
    return secrets.scan_secrets(table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of similar documents and its number of links."""
    return similar.similar_documents(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    return quality.score_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, read these back and list what they hold."""
    path = new_output_dir(spark, "archive")
    warc.write_archive(table(spark, folder, "pages"), path)
    return warc.page_index(warc.read_pages(spark, path))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold an item of the benchmark."""
    return decontaminate.find_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a mix of the sources takes."""
    return mixing.mix_sources(table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements in every document."""
    return licenses.find_licenses(table(spark, folder, "documents"))


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources' word use differs, and which words set each source apart."""
    return divergence.audit_sources(table(spark, folder, "documents"))
