"""Exact medians and skewed lookup joins against the plain forms."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from gridlens.operators import exact_medians, lookup_join


def test_medians_equal_the_exact_percentile(spark):
    rng = random.Random(4)
    rows = [(k, rng.choice([rng.lognormvariate(2, 3), float(rng.randint(0, 9))])) for k in "aab" for _ in range(15_000)]
    rows += [("one", 3.5), ("two", 1.0), ("two", 4.0), ("none", None), (None, 2.0), (None, None), ("ties", 1.0), ("ties", 1.0)]
    df = spark.createDataFrame(rows, "key string, value double").repartition(7)
    want = df.groupBy("key").agg(F.percentile("value", 0.5).alias("median"), F.count(F.lit(1)).alias("rows"))
    assert sorted(map(str, exact_medians(df, "key", "value").collect())) == sorted(map(str, want.collect()))
    assert {r.key for r in exact_medians(df, "key", "value", 3).collect()} == {"a", "b"}
    assert exact_medians(df.limit(0), "key", "value").collect() == []


def test_heavy_keys_are_spread_over_many_tasks(spark):
    text = F.col("id").cast("string")
    rows = spark.range(6000).select("id", F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 3 == 1, text).alias("name"))
    lookup = spark.range(4000).select(F.col("id").cast("string").alias("name"), (F.col("id") * 2).alias("value")).union(
        spark.createDataFrame([("hot", -1)], "name string, value long"))
    want = sorted(map(str, rows.join(lookup, "name", "left").select("id", "name", "value").collect()))
    for small_rows in (5000, 10):
        joined = lookup_join(rows, lookup, "name", small_rows=small_rows).select("id", "name", "value")
        assert sorted(map(str, joined.collect())) == want

    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = lookup_join(rows, lookup, "name", small_rows=10)
        tasks = joined.groupBy("name", F.spark_partition_id().alias("task")).count().filter("name = 'hot'").collect()
        assert len(tasks) == 8 and max(r["count"] for r in tasks) < 1000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
