"""Join texts that share most of their word n-grams, without comparing all pairs.

1. Every text gets a digest of its set of shingles and a MinHash signature. Texts with equal
   sets form a *class*, and only one text of each class goes on.
2. Classes that agree in a band of their signatures are candidates. In each band's bucket all
   are paired with one central member only, so a large group of edited copies costs as many
   pairs as it has members.
3. A pair's MinHash values are compared a few at a time. It is dropped as soon as the
   probability that it reaches the threshold falls below a tolerance. The Jaccard similarity of
   the rest is computed from their whole shingle sets.
4. Members of a bucket that are still in different groups are then paired with each other. Pairs
   inside a group can't change it, so finding the groups never expands one into all its pairs.
5. A text's links are counted over all texts of its group. Blocks of the group meet each other,
   and matrix products give the exact similarities of two blocks, so no pair becomes a row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.shingles import mix, runs, shingle_hashes
from gridlens.session import checkpoint_dir

BANDS, ROWS = 32, 6
WIDTH = 5
THRESHOLD = 0.8
TOLERANCE = 1e-5
# Most texts and shingles of a block, and into how many blocks smaller groups are cut to share the work.
BLOCK_TEXTS, BLOCK_SHINGLES = 2048, 1_000_000
SHARED_TEXTS, SHARED_BLOCKS = 256, 16

_SEEDS = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64))
_FACTORS = (_SEEDS[::2] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_TERMS = (_SEEDS[1::2] >> np.uint64(32)).astype(np.uint32)


def min_hashes(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """MinHash signatures of consecutive non-empty sets, one row of uint32 values each."""
    starts = np.concatenate(([0], np.cumsum(counts)[:-1]))
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat(low * a + b, starts)
                     for a, b in zip(_FACTORS, _TERMS, strict=True)], axis=1)


def sketch(documents: DataFrame, width: int = WIDTH) -> DataFrame:
    """doc_id, digest and size of the shingle set, signature and band hashes of every document.

    The signature keeps 8 bits of each MinHash value. One in 256 unequal values looks equal then,
    which only leaves a few more pairs to the exact check. A band's hash is that of its values in
    the signature.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        band = mix(np.arange(1, BANDS + 1, dtype=np.uint64))
        for batch in batches:
            ids, texts = batch["doc_id"].array, batch["text"].tolist()
            for part in runs(texts):
                hashes, counts = shingle_hashes(texts[part], width, pad_short=True)
                sets = [np.unique(x).tobytes() for x in np.split(hashes, np.cumsum(counts)[:-1])]
                some = np.flatnonzero(counts > 0)
                signatures, bands = [None] * len(counts), [None] * len(counts)
                if len(some):
                    signed = min_hashes(hashes, counts[some]).astype(np.uint8)
                    keys = np.repeat(band[None], len(signed), 0)
                    for i in range(ROWS):
                        keys = mix(keys + signed[:, i::ROWS])
                    for i, own, key in zip(some, signed, keys.view(np.int64), strict=True):
                        signatures[i], bands[i] = own.tobytes(), key
                yield pd.DataFrame({"doc_id": ids[part], "digest": [xxhash.xxh3_128_digest(s) for s in sets],
                                    "size": [len(s) // 8 for s in sets], "signature": signatures, "bands": bands})

    return documents.select("doc_id", "text").where("doc_id is not null").mapInPandas(
        rows, "doc_id long, digest binary, size long, signature binary, bands array<long>")


def least_matches(threshold: float, tolerance: float, step: int = ROWS * 4) -> dict[int, int]:
    """After how many compared values how many must be equal for a pair to stay.

    With a uniform prior the similarity after m of n matches has a Beta(m+1, n-m+1)
    distribution, whose tail above the threshold is a binomial sum.
    """

    def reaches(m: int, n: int) -> float:
        return math.fsum(math.comb(n + 1, i) * threshold**i * (1 - threshold) ** (n + 1 - i)
                         for i in range(m + 1))

    return {n: next(m for m in range(n + 1) if reaches(m, n) >= tolerance)
            for n in range(step, BANDS * ROWS + 1, step)}


def likely(left: str, right: str, threshold: float, tolerance: float) -> Column:
    """Whether two columns of signatures may still belong to texts that reach the threshold."""
    needed = least_matches(threshold, tolerance)

    @F.pandas_udf("boolean")
    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        a, b = (np.frombuffer(b"".join(x), np.uint8).reshape(len(x), -1) for x in (left, right))
        alive, matches, done = np.arange(len(left)), np.zeros(len(left), int), 0
        for n, least in needed.items():
            matches[alive] += (a[alive, done:n] == b[alive, done:n]).sum(axis=1)
            alive, done = alive[matches[alive] >= least], n
        out = np.zeros(len(left), bool)
        out[alive] = True
        return pd.Series(out)

    return compare(left, right)


def shingle_sets(documents: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """Whole shingle sets, as sorted hashes, of the documents in ``ids``."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in runs(texts):
                hashes, counts = shingle_hashes(texts[part], width, pad_short=True)
                sets = np.split(hashes, np.cumsum(counts)[:-1])
                yield pd.DataFrame({"doc_id": batch["doc_id"].array[part],
                                    "shingles": [np.unique(s).tobytes() for s in sets]})

    return documents.select("doc_id", "text").join(ids, "doc_id", "left_semi") \
        .mapInPandas(rows, "doc_id long, shingles binary")


def jaccard(left: bytes, right: bytes) -> float:
    """Exact Jaccard similarity of two sets of sorted hashes."""
    x, y = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
    both = len(np.intersect1d(x, y, assume_unique=True))
    return both / (len(x) + len(y) - both)


def verify(pairs: DataFrame, documents: DataFrame, width: int, threshold: float) -> DataFrame:
    """The pairs (a, b) whose exact similarity reaches the threshold."""

    @F.pandas_udf("boolean")
    def reaches(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([jaccard(a, b) >= threshold for a, b in zip(left, right, strict=True)], dtype=bool)

    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().checkpoint()
    sets = shingle_sets(documents, broadcast_if_small(ids), width).dropDuplicates(["doc_id"]).checkpoint()
    return (
        pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left")), "a")
        .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right")), "b")
        .where(reaches("left", "right")).select("a", "b")
    )


def connected(links: DataFrame) -> DataFrame:
    """doc_id and group (its smallest doc_id) of all documents that links (a, b) connect.

    Each pass takes the smallest group among a document's neighbours and then that group's own
    group, so long chains halve their length every time.
    """
    edges = links.union(links.select("b", "a")).toDF("doc_id", "near").distinct().checkpoint()
    groups = edges.groupBy("doc_id").agg(F.min("near").alias("near")).select(
        "doc_id", F.least("doc_id", "near").alias("group")).checkpoint()
    small = is_small(groups)
    while True:
        # A small table of groups is broadcast, so that a pass shuffles the neighbours' groups only.
        known = F.broadcast(groups) if small else groups
        near, above = known.toDF("near", "near_group"), known.toDF("next", "above")
        lowest = edges.join(near, "near").groupBy("doc_id").agg(F.min("near_group").alias("lowest"))
        stepped = lowest.join(known, "doc_id").withColumn("next", F.least("group", "lowest"))
        moved = stepped.join(above, "next").select(
            "doc_id", F.least("next", "above").alias("group"), F.col("group").alias("was")).checkpoint()
        groups = moved.select("doc_id", "group")
        if moved.where("group <> was").isEmpty():
            return groups


def in_buckets(sketches: DataFrame) -> DataFrame:
    """bucket, n (its members), a (its centre), b (each member) and b's size, of buckets of two or more.

    The centre is the member that meets most others over all its buckets. In a group of edited
    copies that is the text with the fewest edits, to which the others are closest.
    """
    placed = sketches.select(F.col("doc_id").alias("b"), "size", F.explode("bands").alias("bucket"))
    sizes = placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = placed.join(sizes, "bucket").checkpoint()
    meets = F.sum("n").over(Window.partitionBy("b"))
    centres = members.withColumn("meets", meets).groupBy("bucket").agg(
        (-F.max(F.struct("meets", (-F.col("b")).alias("minus_id")))["minus_id"]).alias("a"))
    return members.join(centres, "bucket").select("bucket", "n", "a", "b", "size")


def shares_earlier_band(left: str, right: str, band: Column) -> Column:
    """Whether two columns of signatures agree in a band before the one at position ``band``."""

    def agree(i: Column) -> Column:
        return (i < band) & (F.substring(left, i * ROWS + 1, F.lit(ROWS)) == F.substring(right, i * ROWS + 1, F.lit(ROWS)))

    return F.exists(F.array(*map(F.lit, range(BANDS))), agree)


def several_groups(members: DataFrame) -> DataFrame:
    """The buckets whose members are in more than one group."""
    return members.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")) \
        .where("low < high").select("bucket")


def still_apart(shared: DataFrame, groups: DataFrame, sketches: DataFrame, documents: DataFrame,
                width: int, threshold: float, tolerance: float) -> DataFrame:
    """Likely pairs (a, b) of a bucket's members that their links left in different groups.

    A text can't share the shingles that no other member of these buckets has. That limits its
    similarity to each of them, so copies with too many edits of their own drop out without being
    compared with the whole group they come from. A pair is compared in its first bucket only.
    """
    others = shared.where("n > 2 and a <> b").select("bucket", F.col("b").alias("doc_id"), "size") \
        .join(broadcast_if_small(groups), "doc_id", "left").withColumn("group", F.coalesce("group", "doc_id"))
    others = others.join(several_groups(others), "bucket", "left_semi").checkpoint()
    sets = shingle_sets(documents, broadcast_if_small(others.select("doc_id").distinct().checkpoint()), width)
    own = sets.dropDuplicates(["doc_id"]).mapInPandas(_shingle_rows, "doc_id long, shingle long") \
        .groupBy("shingle").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n")).where("n = 1") \
        .groupBy("doc_id").agg(F.count("*").alias("own"))
    members = others.join(own, "doc_id", "left") \
        .withColumn("common", F.col("size") - F.coalesce("own", F.lit(0))).drop("own")
    # A member that falls short even with the smallest text of its bucket needs no partner.
    smallest = members.groupBy("bucket").agg(F.min("size").alias("smallest"))
    hopeful = members.join(smallest, "bucket").where(F.col("common") >= threshold * (
        F.col("size") + F.greatest("smallest", "common") - F.col("common"))).drop("smallest").checkpoint()
    columns = ["group", "size", "common", "band", "signature"]
    members = hopeful.join(several_groups(hopeful), "bucket", "left_semi") \
        .join(sketches.select("doc_id", "bands", "signature"), "doc_id") \
        .withColumn("band", F.array_position("bands", F.col("bucket")).cast("int") - 1) \
        .select("bucket", "doc_id", *columns)
    left, right = (members.toDF("bucket", s, *(f"{s}_{c}" for c in columns)) for s in "ab")
    most = F.least("a_common", "b_common")
    # Large buckets are joined in many pieces, so the few pairs that stay are dealt anew.
    return left.join(right, "bucket").where("a_group < b_group") \
        .where(most >= threshold * (F.col("a_size") + F.col("b_size") - most)) \
        .where(~shares_earlier_band("a_signature", "b_signature", F.col("a_band"))) \
        .where(likely("a_signature", "b_signature", threshold, tolerance)) \
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).repartition("a", "b")


def _shingle_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for doc_id, shingles in zip(batch["doc_id"], batch["shingles"], strict=True):
            yield pd.DataFrame({"doc_id": doc_id, "shingle": np.frombuffer(shingles, np.int64)})


def is_small(df: DataFrame, rows: int = 1_000_000) -> bool:
    """Whether a narrow table is small enough to broadcast."""
    return df.count() <= rows


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a small narrow table; leave a larger one to a shuffled join."""
    return F.broadcast(df) if is_small(df) else df


def shared_shingles(left: list[np.ndarray], right: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many shingles each set on the left shares with each one on the right."""
    vocabulary = np.intersect1d(np.concatenate(left), np.concatenate(right))

    def places(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Row and column of every shingle in the vocabulary, by column."""
        flat, rows = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        at = np.searchsorted(vocabulary, flat)
        known = at < len(vocabulary)
        known[known] = vocabulary[at[known]] == flat[known]
        order = np.argsort(at[known], kind="stable")
        return rows[known][order], at[known][order]

    def ones(n: int, rows: np.ndarray, at: np.ndarray, start: int) -> np.ndarray:
        part = slice(*np.searchsorted(at, (start, start + columns)))
        out = np.zeros((n, min(columns, len(vocabulary) - start)), np.float32)
        out[rows[part], at[part] - start] = 1
        return out

    both, one, two = np.zeros((len(left), len(right))), places(left), places(right)
    for start in range(0, len(vocabulary), columns):
        both += ones(len(left), *one, start) @ ones(len(right), *two, start).T
    return both


def count_links(groups: DataFrame, sketches: DataFrame, documents: DataFrame, width: int,
                threshold: float) -> DataFrame:
    """doc_id and links: with how many other texts of its group a text reaches the threshold.

    ``groups`` has doc_id and group of one document of each set of copies. Every text goes once
    to each pair of blocks that its own block is in, and every pair of blocks is a task of its own.
    """

    def degrees(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, low, high = key
        sides = [rows[rows["block"] == i] for i in (low, high)]
        if sides[0].empty or sides[1].empty:
            return pd.DataFrame({"doc_id": [], "links": []}, dtype="int64")
        left, right = ([np.frombuffer(s, np.uint64) for s in side["shingles"]] for side in sides)
        both = shared_shingles(left, right)
        sizes = np.add.outer([len(s) for s in left], [len(s) for s in right])
        linked = both / (sizes - both) >= threshold
        if low == high:
            np.fill_diagonal(linked, False)
            return pd.DataFrame({"doc_id": sides[0]["doc_id"], "links": linked.sum(axis=1)})
        return pd.DataFrame({"doc_id": np.concatenate([side["doc_id"] for side in sides]),
                             "links": np.concatenate([linked.sum(axis=1), linked.sum(axis=0)])})

    sized = sketches.select("doc_id", "size").join(broadcast_if_small(groups), "doc_id")
    n, total = F.count("*"), F.sum("size")
    blocks = sized.groupBy("group").agg(F.greatest(
        F.ceil(n / BLOCK_TEXTS), F.ceil(total / BLOCK_SHINGLES),
        F.least(F.ceil(n / SHARED_TEXTS), F.lit(SHARED_BLOCKS))).alias("blocks")).checkpoint()
    placed = groups.join(broadcast_if_small(blocks), "group").withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.col("blocks"))).checkpoint()
    sets = shingle_sets(documents, broadcast_if_small(placed.select("doc_id")), width).dropDuplicates(["doc_id"])
    return placed.join(sets, "doc_id") \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))) \
        .select("group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                "block", "doc_id", "shingles") \
        .groupBy("group", "low", "high").applyInPandas(degrees, "doc_id long, links long") \
        .groupBy("doc_id").agg(F.sum("links").alias("links"))


def group_similar(documents: DataFrame, width: int = WIDTH, threshold: float = THRESHOLD,
                  tolerance: float = TOLERANCE) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Groups of similar documents.

    The first table has doc_id and first, the smallest doc_id with an equal shingle set, for every
    document. The second has doc_id and group of the first documents that are linked with others;
    group is the smallest doc_id that links connect them with. The third has the sketches of all
    first documents.
    """
    checkpoint_dir(documents.sparkSession)
    sketches = sketch(documents, width).checkpoint()
    copies = sketches.groupBy("digest").agg(F.min("doc_id").alias("first"))
    members = sketches.select("doc_id", "digest").join(copies, "digest").select("doc_id", "first")
    firsts = sketches.join(copies, (sketches.digest == copies.digest) & (sketches.doc_id == copies["first"]),
                           "left_semi").dropDuplicates(["doc_id"]).checkpoint()

    shared = in_buckets(firsts).checkpoint()

    signed = firsts.select("doc_id", "signature")
    pairs = shared.where("a <> b").select("a", "b").distinct() \
        .join(signed.toDF("a", "left"), "a").join(signed.toDF("b", "right"), "b") \
        .where(likely("left", "right", threshold, tolerance)).select("a", "b").checkpoint()
    links = verify(pairs, documents, width, threshold).checkpoint()
    groups = connected(links)
    pairs = still_apart(shared, groups, firsts, documents, width, threshold, tolerance).checkpoint()
    more = verify(pairs, documents, width, threshold).checkpoint()
    if not more.isEmpty():
        groups = connected(links.union(more))
    return members, groups, firsts


def with_classes(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The members with class_id, the group of their first document or else that document."""
    found = groups.withColumnRenamed("doc_id", "first")
    return members.join(found, "first", "left").withColumn("class_id", F.coalesce("group", "first"))


def similar_documents(documents: DataFrame, width: int = WIDTH, threshold: float = THRESHOLD,
                      tolerance: float = TOLERANCE) -> DataFrame:
    """doc_id, class_id and links of every document.

    class_id is the smallest doc_id of all documents that links or equal shingle sets connect it
    with. links counts the different texts of its group that are similar to its own.

    Texts are compared by runs of ``width`` words in lower case; a shorter text has one run of all
    its words. Null and wordless texts are copies of each other. Rows without doc_id are left
    out, and rows that repeat one are one document. The result doesn't depend on partitioning.
    """
    members, groups, firsts = group_similar(documents, width, threshold, tolerance)
    links = count_links(groups, firsts, documents, width, threshold).withColumnRenamed("doc_id", "first")
    return with_classes(members, groups).join(links, "first", "left") \
        .select("doc_id", "class_id", F.coalesce("links", F.lit(0)).alias("links")).dropDuplicates(["doc_id"])


def one_of_each_group(documents: DataFrame, **options) -> DataFrame:
    """One document of each group of similar ones, with all its columns: that of the smallest doc_id.

    Rows that share a doc_id are one document, and one of them stays. Rows without one are told
    apart by their texts, and come after all others in their group.
    """
    unnamed = F.xxhash64("text").bitwiseAND((1 << 62) - 1).bitwiseOR(1 << 62)
    rows = documents.select(F.struct("*").alias("row"), F.coalesce("doc_id", unnamed).alias("doc_id"), "text")
    members, groups, _ = group_similar(rows, **options)
    others = with_classes(members, groups).where("doc_id <> class_id").select("doc_id")
    kept = rows.join(others, "doc_id", "left_anti")
    repeated = rows.groupBy("doc_id").count().where("count > 1").select("doc_id").checkpoint()
    if not repeated.isEmpty():
        # Only the texts of repeated rows are shuffled.
        one = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
        kept = kept.join(repeated, "doc_id", "left_anti").unionByName(one)
    return kept.select("row.*")
