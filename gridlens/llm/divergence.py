"""Audit how far the word use of the sources of a corpus differs.

Within each language, every source gives each word of the common vocabulary a share, and two sources
are as far apart as these shares are. The words of a source are kept as sorted (term id, share)
arrays, cut into slices of the vocabulary. Two sources' arrays meet in one task for each slice and
are merged: the shorter one is searched in the longer one. That prices the words of both and of either
side. Words that neither has all cost the same and are only counted. All shares and costs are integers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.session import new_output_dir

# Letters and everything outside ASCII make words; only A-Z become lower case.
_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()
PIECE = 1 << 20
HELD_TERMS = 400_000
SLICE_TERMS = 2048


def words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in UTF-8, in lists of about a megabyte."""
    text = text.translate(_LETTERS)
    start = 0
    while start < len(text):
        end = text.find(b" ", start + PIECE)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by group, summed over as much as a task may hold."""
    held: dict[tuple, tuple[Counter, Counter]] = {}
    size = 0

    def sums() -> Iterator[pa.RecordBatch]:
        for (lang, source), (counts, documents) in held.items():
            yield pa.RecordBatch.from_pydict({
                "lang": pa.repeat(lang, len(counts)), "source": pa.repeat(source, len(counts)),
                "term": pa.array(list(counts), pa.binary()), "n": pa.array(list(counts.values()), pa.int64()),
                "documents": pa.array([documents[term] for term in counts], pa.int64())})

    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            counts, documents = held.setdefault((lang, source), (Counter(), Counter()))
            size -= len(counts)
            seen: set[bytes] = set()
            for part in words(text):
                counts.update(part)
                seen.update(part)
            documents.update(seen)
            size += len(counts)
            if size > HELD_TERMS:
                yield from sums()
                held, size = {}, 0
    yield from sums()


def share(count: str, total: str) -> Column:
    """Share of a term in billionths, rounded down, plus one.

    A long division of three digits at a time is exact for up to 9e15 words.
    """
    rest, total, digits = f"({count} + 1)", f"({total} + vocabulary)", []
    for unit in (1_000_000, 1000, 1):
        digits.append(f"{rest} * 1000 div {total} * {unit}")
        rest = f"({rest} * 1000 % {total})"
    return F.expr(f"1L + {' + '.join(digits)}")


def cost(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div {q}")


def merged(ids: np.ndarray, shares: np.ndarray, absent: int, other_ids: np.ndarray,
           other_shares: np.ndarray, other_absent: int) -> tuple[int, int, int]:
    """Costs of one source's terms against another's, and the reverse, and how many terms there are."""
    if len(ids) > len(other_ids):
        back, there, terms = merged(other_ids, other_shares, other_absent, ids, shares, absent)
        return there, back, terms
    at = np.searchsorted(other_ids, ids)
    met = at < len(other_ids)
    met[met] = other_ids[at[met]] == ids[met]
    rest = np.ones(len(other_ids), bool)
    rest[at[met]] = False
    q = np.full(len(ids), other_absent)
    q[met] = other_shares[at[met]]
    p = np.concatenate([shares, np.full(rest.sum(), absent)])
    q = np.concatenate([q, other_shares[rest]])
    apart = (p - q) ** 2
    return int((apart // q).sum()), int((apart // p).sum()), len(p)


def merge_pairs(ids: pd.Series, shares: pd.Series, absent: pd.Series, other_ids: pd.Series,
                other_shares: pd.Series, other_absent: pd.Series) -> pd.DataFrame:
    rows = zip(ids, shares, absent, other_ids, other_shares, other_absent, strict=True)
    return pd.DataFrame([merged(*row) for row in rows], columns=["there", "back", "terms"])


def written(rows: DataFrame, label: str) -> DataFrame:
    """The same rows, read from a table in the shared folder."""
    path = new_output_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def vocabulary(documents: DataFrame, min_documents: int) -> tuple[DataFrame, DataFrame]:
    """Counts of the kept terms by group, and one row for each group with its totals."""
    named = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = named.withColumn("text", F.col("text").cast("binary")).mapInArrow(
        count_terms, "lang string, source string, term binary, n long, documents long")
    counts = counts.repartition("lang", "term").groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    of_lang = Window.partitionBy("lang", "term")
    kept = written(counts.select(
        "lang", "source", F.col("term").cast("string").alias("term"), "n",
        F.sum("n").over(of_lang).alias("lang_n"), F.sum("documents").over(of_lang).alias("lang_documents"),
        (F.min("source").over(of_lang) == F.col("source")).alias("first")) \
        .where(F.col("lang_documents") >= min_documents).drop("lang_documents"), "terms")
    langs = kept.where("first").groupBy("lang").agg(
        F.count("*").alias("vocabulary"), F.sum("lang_n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = named.select("lang", "source").distinct().join(langs, "lang", "left") \
        .join(totals, ["lang", "source"], "left").na.fill(0)
    return kept, written(groups.withColumn(
        "absent", F.when(F.col("vocabulary") > 0, share("0", "total"))), "groups")


def typical_terms(kept: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """The terms that each group uses more than its language does, by cost."""
    rows = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"), share("n", "total").alias("p"),
        share("lang_n", "lang_total").alias("q"))
    return ranked(rows.where("p > q").select("lang", "source", "item", cost("p", "q").alias("value")), "term") \
        .where(F.col("rank") <= top)


def ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value",
                       F.row_number().over(order).alias("rank"))


def sliced_arrays(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """Each group's sorted term ids and shares, one row for each slice of its language's terms."""
    slices = 1 + kept.where("first").count() // SLICE_TERMS
    rows = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", F.pmod(F.xxhash64("term"), F.lit(slices)).alias("slice"), "term",
        share("n", "total").alias("share"))
    ids = F.dense_rank().over(Window.partitionBy("lang", "slice").orderBy("term"))
    arrays = written(rows.withColumn("id", ids).groupBy("lang", "slice", "source").agg(
        F.sort_array(F.collect_list(F.struct("id", "share"))).alias("terms")), "term-arrays")
    # A group without any term of a slice has empty arrays there.
    return arrays.select("lang", "slice").distinct().join(groups, "lang") \
        .join(arrays, ["lang", "slice", "source"], "left").select(
            "lang", "slice", "source", "absent", F.coalesce("terms.id", F.expr("array()")).alias("ids"),
            F.coalesce("terms.share", F.expr("array()")).alias("shares"))


def source_distances(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """How far each source is from every other source of its language."""
    arrays = sliced_arrays(kept, groups)
    pairs = arrays.alias("a").join(arrays.alias("b"), F.expr("a.lang = b.lang and a.slice = b.slice and a.source < b.source"))
    merge = F.pandas_udf(merge_pairs, "there long, back long, terms long")
    costs = pairs.select("a.lang", "a.source", F.col("b.source").alias("item"), merge(
        *[f"{side}.{c}" for side in "ab" for c in ("ids", "shares", "absent")]).alias("cost")) \
        .groupBy("lang", "source", "item").agg(
            *[F.sum(f"cost.{c}").alias(c) for c in ("there", "back", "terms")])
    both = groups.alias("a").join(groups.alias("b"), F.expr("a.lang = b.lang and a.source < b.source")).select(
        "a.lang", "a.source", F.col("b.source").alias("item"), "a.vocabulary",
        F.col("a.absent").alias("p"), F.col("b.absent").alias("q")).join(costs, ["lang", "source", "item"], "left")

    def total(merged_cost: str, p: str, q: str) -> Column:
        neither = (F.col("vocabulary") - F.col("terms")) * cost(p, q)
        return F.coalesce(F.col(merged_cost) + neither, F.lit(0)).alias("value")

    rows = both.select("lang", "source", "item", total("there", "p", "q")).union(
        both.select("lang", "item", "source", total("back", "q", "p")))
    return ranked(rows, "pair")


def audit_sources(documents: DataFrame, min_documents: int = 3, top: int = 200) -> DataFrame:
    """How far apart the sources of each language are, and the words that set each one apart.

    The vocabulary of a language has the terms of at least ``min_documents`` of its documents. With p
    and q as a term's shares in two groups, the term costs (p - q)^2 / q, rounded down. Rows of part
    ``pair`` have another source of the same language as item and the cost of all terms as value.
    Rows of part ``term`` have a term that the source uses more than its whole language does, and only
    the ``top`` most costly ones. ``rank`` counts from 1 in each group and part, ties by item.

    Null texts, languages and sources count as empty ones. Repeated rows are documents of their own. A
    group without terms is still compared; in a language without vocabulary all values are 0. Other
    columns are ignored, and no documents give no rows.
    """
    kept, groups = vocabulary(documents, min_documents)
    return source_distances(kept, groups).union(typical_terms(kept, groups, top))
