"""A tamper-evident manifest of a dataset: one hash tree per source under a common root.

Every document is a leaf. Its place among the leaves of its source is the number of documents of
that source with smaller ids. Bitmaps of the ids tell it: there is one for each 64 ids that occur,
with the number of documents before them. A place is then one lookup and one bit count, and the
documents are never put in order. Runs of 2,187 places are hashed together, seven levels in one
task, and so are the runs of their results until one digest is left.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.session import checkpoint_dir

FAN_IN = 3
LEVELS = 7
RUN = FAN_IN**LEVELS
# Bitmaps are counted in regions of so many, so that no task counts all of a source's.
REGION_BITS = 16
# Documents without an id come before all others, in a bitmap that no id can have.
NO_ID = -(2**58)
NODE = "tree int, place long, copies long, node string, size long"


def encoded(value: Column) -> Column:
    """A value as its length in bytes, a colon and its text; ``-`` if null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))


def leaf(text: str) -> Column:
    """Digest of a document with its text in the given column."""
    return F.sha2(F.concat(*[encoded(F.col(c)) for c in ("doc_id", "source", "lang", "n_chars", text)]), 256)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def count_before(rows: DataFrame, group: list[str], part: Column, order: list[str]) -> DataFrame:
    """Add ``before``: the sum of ``copies`` over the rows of the group that come earlier.

    ``part`` must rise with the order. Parts are summed first, so only one part is in a task.
    """
    rows = rows.withColumn("part", part)
    earlier = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*group, "part").agg(F.sum("copies").alias("n")).select(
        *group, "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    inside = Window.partitionBy(*group, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("before", F.coalesce(F.sum("copies").over(inside), F.lit(0)))
            .join(starts, [*group, "part"])
            .withColumn("before", F.col("before") + F.col("start")).drop("part", "start"))


def id_bitmaps(leaves: DataFrame) -> DataFrame:
    """Bitmaps of the ids of each tree, with the documents before them and the repeats of ids."""
    ids = leaves.groupBy("tree", "word", "bit").agg(F.sum("copies").alias("copies"))
    repeat = F.when(F.col("copies") > 1, F.struct("bit", (F.col("copies") - 1).alias("more")))
    bitmaps = ids.groupBy("tree", "word").agg(
        F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"), F.sum("copies").alias("copies"),
        F.collect_list(repeat).alias("repeats"))
    return count_before(bitmaps, ["tree"], F.shiftright("word", REGION_BITS), ["word"]).drop("copies")


def placed(leaves: DataFrame) -> DataFrame:
    """Add ``place``: how many documents of the same tree come before, by id and then by digest."""
    ranked = leaves.join(id_bitmaps(leaves), ["tree", "word"]).withColumn("place", F.expr(
        "before + bit_count(bits & ~shiftleft(-1L, bit))"
        " + aggregate(filter(repeats, r -> r.bit < bit), 0L, (n, r) -> n + r.more)"))
    shared = F.expr("exists(repeats, r -> r.bit = bit)")
    names = [*leaves.columns, "place"]
    ties = count_before(ranked.where(shared).select(names), ["tree", "word", "bit"],
                        F.substring("node", 1, 3), ["node", "copy"])
    return ranked.where(~shared).select(names).union(
        ties.withColumn("place", F.col("place") + F.col("before")).select(names))


def by_run(nodes: DataFrame) -> DataFrame:
    """Add ``run``; equal leaves are one row for as many places as there are, once in each run."""
    return nodes.withColumn("run", F.expr(
        f"explode(sequence(place div {RUN}, (place + copies - 1) div {RUN}))"))


def slots(run: pd.DataFrame) -> pd.DataFrame:
    """The rows of one run, one for each of its places."""
    first = run["run"] * RUN
    start, end = run["place"].clip(lower=first), (run["place"] + run["copies"]).clip(upper=first + RUN)
    rows = run.assign(place=start).iloc[np.repeat(np.arange(len(run)), end - start)]
    rows["place"] += rows.groupby("place").cumcount()
    return rows.sort_values("place", ignore_index=True)


def hashed(run: pd.DataFrame) -> list[list[str]]:
    """The nodes of a run and of the levels above it, as far as its tree and the run reach."""
    levels, size = [run["node"].tolist()], int(run["size"].iloc[0])
    while size > 1 and len(levels) <= LEVELS:
        below = levels[-1]
        levels.append([digest("".join(below[i:i + FAN_IN])) for i in range(0, len(below), FAN_IN)])
        size = -(-size // FAN_IN)
    return levels


def run_root(run: pd.DataFrame) -> pd.DataFrame:
    """One run as a node of the next round."""
    return pd.DataFrame({"tree": run["tree"].iloc[:1], "place": run["run"].iloc[:1], "copies": 1,
                         "node": hashed(slots(run))[-1], "size": -(-run["size"].iloc[:1] // RUN)})


def siblings(levels: list[list[str]], above: str) -> list[str]:
    """For each node of a run, its siblings up to the root: ``left:right,`` for every level."""
    paths = [above]
    for nodes in reversed(levels[:-1]):
        starts = [i - i % FAN_IN for i in range(len(nodes))]
        paths = [f"{''.join(nodes[s:i])}:{''.join(nodes[i + 1:s + FAN_IN])},{paths[i // FAN_IN]}"
                 for i, s in enumerate(starts)]
    return paths


def folded(node: str, path: str) -> str:
    """The root that a node and its siblings give."""
    for level in path.split(",")[:-1]:
        left, right = level.split(":")
        node = digest(left + node + right)
    return node


def node_paths(run: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    run = slots(run)
    return pd.DataFrame({"tree": run["tree"], "place": run["place"], "top": above["top"].iloc[0],
                         "path": siblings(hashed(run), above["path"].iloc[0])})


def climb(nodes: DataFrame, largest: int) -> DataFrame:
    """For each node its ``path`` to the root of its tree, and that root as ``top``.

    ``largest`` is the size of the largest tree; each round of runs divides it by 2,187.
    """
    if largest <= 1:
        return nodes.select("tree", "place", F.col("node").alias("top"), F.lit("").alias("path"))
    runs = by_run(nodes)
    roots = runs.groupBy("tree", "run").applyInPandas(run_root, NODE).checkpoint()
    above = climb(roots, -(-largest // RUN)).withColumnRenamed("place", "run")
    return runs.groupBy("tree", "run").cogroup(above.groupBy("tree", "run")).applyInPandas(
        node_paths, "tree int, place long, top string, path string")


def checked(run: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    """The proofs of the documents of one run, and the roots that their copies give."""
    run, frame = slots(run), above.iloc[0]
    paths = siblings(hashed(run), frame["path"])
    roots = [folded(*pair) for pair in zip(run["copy"], paths, strict=True)]
    return pd.DataFrame({
        "doc_id": run["doc_id"].astype("Int64"), "leaf": run["node"], "subroot": frame["subroot"],
        "root": frame["root"], "proof_sha256": [digest(p.replace(":", "").replace(",", "")) for p in paths],
        "folded_root": roots, "verified": [r == frame["root"] for r in roots], "place": run["place"]})


def verify_copies(documents: DataFrame, copy: str = "text") -> DataFrame:
    """Put documents into a manifest and check a copy of each text against it.

    ``copy`` names the column that holds the text as it was received. Returns doc_id, leaf (the
    document's digest), subroot (of its source), root, proof_sha256 (digest of the siblings that
    lead from leaf to root), folded_root (what the copy and these siblings give), verified, and
    place among its source's leaves. Changed copies don't change the manifest.

    Null fields are encoded apart from empty ones, and a null source is a tree of its own before
    the others. Documents without an id come first in their tree. Documents that share an id are in
    order of their digests, and equal documents have a leaf each. Other columns are ignored, and no
    documents give no rows.
    """
    checkpoint_dir(documents.sparkSession)
    fields = documents.select(
        "source", "doc_id", F.coalesce(F.shiftright("doc_id", 6), F.lit(NO_ID)).alias("word"),
        F.coalesce(F.expr("cast(doc_id & 63 as int)"), F.lit(0)).alias("bit"),
        leaf("text").alias("node"), leaf(copy).alias("copy"))
    leaves = fields.groupBy(*fields.columns).agg(F.count("*").alias("copies")).checkpoint()
    # One row for each source.
    trees = leaves.groupBy(F.col("source").alias("name")).agg(F.sum("copies").alias("size")) \
        .withColumn("tree", F.row_number().over(Window.orderBy("name")) - 1).checkpoint()
    count, largest = trees.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()
    runs = by_run(placed(leaves.join(trees, F.col("source").eqNullSafe(F.col("name"))).drop("source", "name")))
    runs = runs.checkpoint()
    roots = runs.groupBy("tree", "run").applyInPandas(run_root, NODE).checkpoint()
    inner = climb(roots, -(-largest // RUN)).withColumnRenamed("top", "subroot").checkpoint()
    sources = inner.where("place = 0").select(
        F.lit(0).alias("tree"), F.col("tree").cast("long").alias("place"), F.lit(1).cast("long").alias("copies"),
        F.col("subroot").alias("node"), F.lit(count).cast("long").alias("size"))
    outer = climb(sources, count).select(
        F.col("place").cast("int").alias("tree"), F.col("top").alias("root"), F.col("path").alias("rest"))
    frames = inner.join(outer, "tree").select(
        "tree", F.col("place").alias("run"), "subroot", "root", F.concat("path", "rest").alias("path"))
    return runs.groupBy("tree", "run").cogroup(frames.groupBy("tree", "run")).applyInPandas(
        checked, "doc_id long, leaf string, subroot string, root string, proof_sha256 string,"
                 " folded_root string, verified boolean, place long")
