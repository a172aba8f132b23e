"""Reproducible shuffle of a table into shards of equal length.

Rows get global numbers, a keyed Feistel permutation shuffles the numbers, and the shuffled
number alone gives a row's shard and slot. Nobody has to keep a table of the shuffle: the
place of row number ``i`` can be computed anywhere from ``i``, the row count and the seed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.shingles import mix

BUCKET_BITS = 16
ROUNDS = 6


def permute(numbers: np.ndarray, total: int, seed: int) -> np.ndarray:
    """Permute row numbers 0..total-1 among themselves.

    The Feistel network permutes the smallest range of an even number of bits that holds
    ``total``. A value that lands outside the table goes through it again until it is inside
    (cycle walking), which keeps the map one to one.
    """
    half = max(1, (max(total - 1, 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(seed % 2**63))
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        value = out[walking]
        left, right = value >> shift, value & mask
        for key in keys:
            left, right = right, left ^ (mix(right + key) & mask)
        out[walking] = value = (left << shift) | right
        walking = walking[value >= total]
    return out.astype(np.int64)


def number_rows(df: DataFrame, key: list[str], name: str = "row_number") -> DataFrame:
    """Number all rows from 0 without gaps, in an order that only their contents decide.

    Rows are ordered by a hash of ``key``. Its top bits deal them into 65,536 buckets, rows are
    counted per bucket, and each bucket is numbered by itself from its offset. Rows that agree
    in every column are interchangeable. A column called ``name`` is replaced.
    """
    hashed = F.xxhash64(*key)
    bucket = F.shiftrightunsigned(hashed, 64 - BUCKET_BITS)
    # At most 2**BUCKET_BITS rows, whatever the size of the table.
    counts = df.groupBy(bucket.alias("bucket")).agg(F.count("*").alias("n"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("bucket").orderBy("hash", "tie")
    kept = [c for c in df.columns if c.lower() != name.lower()]
    return (
        df.select(F.struct(*kept).alias("row"), bucket.alias("bucket"), hashed.alias("hash"),
                  F.xxhash64(*df.columns).alias("tie"))
        .withColumn("within", F.row_number().over(inside) - 1)
        .join(F.broadcast(offsets), "bucket")
        .select("row.*", (F.col("offset") + F.col("within")).alias(name))
    )


def shard_rows(df: DataFrame, key: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to shards-1) and ``slot`` (0 upward, gapless in each shard).

    Row counts of shards differ by at most one, whatever the sizes or the repeats of rows, and
    the same rows get the same places in every run. Columns called shard and slot are replaced;
    a null key counts as a value. An empty table stays empty.
    """
    df = df.drop("shard", "slot")
    total = df.count()

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), total, seed))

    placed = number_rows(df, key, "slot").withColumn("slot", place("slot"))
    return placed.select(
        *df.columns, (F.col("slot") % shards).cast("int").alias("shard"),
        F.floor(F.col("slot") / shards).alias("slot"))


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text plus one, so that empty and null texts count as well."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def shard_documents(documents: DataFrame, shards: int = 8, seed: int = 0) -> DataFrame:
    """Where each document goes: its shard, slot, size and text checksum, without its text.

    The law is ``rows``: shards hold equal numbers of documents, so a new shard count moves
    documents between all shards and ``grown_shard`` is null.
    """
    narrow = documents.select(
        "doc_id", text_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return shard_rows(narrow, ["doc_id"], shards, seed).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
