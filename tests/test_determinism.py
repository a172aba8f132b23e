"""The model does not depend on how Spark partitions the work."""

from __future__ import annotations

from gridlens import jobs

from .conftest import data_dir


def _rows(df):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.collect())


def test_model_is_the_same_under_other_partitionings(spark):
    folder = data_dir("odd")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            m = jobs.outage_model_of(spark, folder)
            staged = m.staged_outages.repartition(int(parts))
            m2 = type(m)(m.staged_calls.repartition(int(parts) + 1), staged, m.lookup)
            results.append((_rows(m2.incident), _rows(m2.outage), _rows(m2.grid_area)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1]
