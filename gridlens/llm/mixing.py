"""Mix the sources of a corpus to target weights without repeating any source too often."""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.session import checkpoint_dir

WORDS = r"[^\x20\x09-\x0D]+"
BUCKET_BITS = 12


def water_fill(sizes: dict[Hashable, float], weights: dict[Hashable, float], total: float,
               max_epochs: float) -> dict[Hashable, float]:
    """Share ``total`` by weight, no source above ``max_epochs`` times its size.

    What a full source can't take is shared among the others by weight, again and again until
    none is above its limit. If every source is full, the targets add up to less than total.
    """
    targets = {s: 0.0 for s in sizes}
    open_ = [s for s in sizes if sizes[s] > 0 and weights[s] > 0]
    left = total
    while open_:
        level = left / math.fsum(weights[s] for s in open_)
        full = [s for s in open_ if weights[s] * level > max_epochs * sizes[s]]
        if not full:
            return targets | {s: weights[s] * level for s in open_}
        targets |= {s: max_epochs * sizes[s] for s in full}
        left -= math.fsum(targets[s] for s in full)
        open_ = [s for s in open_ if s not in full]
    return targets


def cyclic_weights(sources: list[str | None], cycle: tuple[float, ...] = (3, 1, 2)) -> dict:
    """Weights that repeat ``cycle`` over the sources by code point, null last."""
    ordered = sorted((s for s in sources if s is not None)) + [None] * (None in sources)
    return {s: cycle[i % len(cycle)] for i, s in enumerate(ordered)}


def word_count(text: Column) -> Column:
    """Words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def seeded_order(seed: int) -> Column:
    """A random order of documents that their contents and the seed decide."""
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def plan_mix(documents: DataFrame, weigh: Callable[[list], dict] = cyclic_weights,
             total_share: float = 1.5, max_epochs: float = 2.0,
             seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """The plan of a mix, one row per source, and the sized documents it was made from.

    A source whose target is 1.4 times its size is taken ``whole`` once, and in seeded random
    order of its documents once more until 0.4 of its words are reached. That happens at the
    order value ``border``, whose document is taken to ``share``.
    """
    spark = documents.sparkSession
    checkpoint_dir(spark)
    sized = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                             seeded_order(seed).alias("order")).checkpoint()
    # One row for each source; the caller states a weight for every one of them.
    sizes = {r.source: r.words for r in
             sized.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    targets = water_fill(sizes, weigh(list(sizes)), total_share * sum(sizes.values()), max_epochs)
    rows = []
    for s, size in sizes.items():
        whole = int(targets[s] // size) if size else 0
        rows.append((s, size, float(targets[s]), whole, round(targets[s] - whole * size)))
    plan = spark.createDataFrame(
        rows, "source string, source_size long, target double, whole long, part long")
    border = _border(by_source(sized, plan))
    return by_source(plan, border, "left").checkpoint(), sized


def by_source(rows: DataFrame, plan: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``plan``, which has one row per weighted source, to rows by their source."""
    plan = plan.withColumnRenamed("source", "plan_source")
    return rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("plan_source")), how) \
        .drop("plan_source")


def _border(planned: DataFrame) -> DataFrame:
    """Per source, the order value at which its part is reached, and the share taken there.

    Sizes are summed per bucket of order values first, so that only the bucket on the border is
    ever put in order, not a whole source.
    """
    bucket = F.shiftright("order", 64 - BUCKET_BITS)
    part = planned.where("part > 0").select("source", "part", "size", "order", bucket.alias("bucket"))

    def reached(sums: DataFrame, by: str) -> DataFrame:
        """The row of each source at which the running sum reaches the part, and what is left."""
        upto = F.sum("words").over(Window.partitionBy("source").orderBy(by))
        return (sums.withColumn("before", upto - F.col("words"))
                .where("before < part and before + words >= part")
                .select("source", by, "words", (F.col("part") - F.col("before")).alias("left")))

    buckets = reached(part.groupBy("source", "part", "bucket").agg(F.sum("size").alias("words")), "bucket")
    inside = by_source(part.drop("part"), buckets.select(
        "source", F.col("bucket").alias("border_bucket"), F.col("left").alias("part"))) \
        .where("bucket = border_bucket")
    orders = inside.groupBy("source", "part", "order").agg(F.sum("size").alias("words"))
    return reached(orders, "order").select(
        "source", F.col("order").alias("border"), (F.col("left") / F.col("words")).alias("share"))


def mix_sources(documents: DataFrame, **options) -> DataFrame:
    """How many words of every document the mix takes, repeats counted, without the texts.

    Options are those of ``plan_mix``. The document on a source's border is taken in part, so
    each source meets its target to the word. Null sources are a source of their own. Null and
    empty texts have size 0 and take 0 words. Repeated rows count each time and share a part
    evenly.
    """
    plan, sized = plan_mix(documents, **options)
    extra = (F.when(F.col("order") < F.col("border"), F.col("size"))
             .when(F.col("order") == F.col("border"), F.floor(F.col("size") * F.col("share")))
             .otherwise(0))
    return by_source(sized, plan).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("whole") * F.col("size") + extra).cast("long").alias("taken"))


def mixed_documents(documents: DataFrame, seed: int = 0, **options) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with its own columns.

    Rows are whole documents: one that the mix takes in part is there for a part of half or
    more. The plan is one row per source, so the texts are neither shuffled nor sorted.
    """
    plan, _ = plan_mix(documents, seed=seed, **options)
    again = F.when(F.col("order") < F.col("border"), 1) \
        .when((F.col("order") == F.col("border")) & (F.col("share") >= 0.5), 1).otherwise(0)
    rows = documents.select(F.struct("*").alias("row"), "source", seeded_order(seed).alias("order"))
    copies = by_source(rows, plan).select("row", (F.col("whole") + again).cast("int").alias("copies"))
    return copies.where("copies > 0").select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")
