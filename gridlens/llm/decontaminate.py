"""Find test items of a benchmark inside documents of any length.

An item of 15 words is a vanishing part of a document of 20,000, so their MinHash values would
hardly ever agree. Items are therefore partitioned by size, and for each size class a document is
cut into overlapping windows of at most four times an item's length. Wherever an item starts, one
window holds all of it, and enough of the two sets agrees for the MinHash values to meet. Every
candidate is then verified by the exact share of the item's shingles in the whole document.
Items that are shorter than a shingle are found by their exact words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.shingles import mix, runs, shingle_hashes

WIDTH = 5
CONTAINED = 0.8
HASHES = 48
BLOCK = 8
TINY = 4
ITEMS_AT_ONCE = 20_000

_SEEDS = mix(np.arange(1, 2 * HASHES + 1, dtype=np.uint64))
_FACTORS = (_SEEDS[::2] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_TERMS = (_SEEDS[1::2] >> np.uint64(32)).astype(np.uint32)


class ItemIndex:
    """MinHash values of a block of items, by size class."""

    def __init__(self, ids: list[int], texts: list, width: int = WIDTH):
        hashes, counts = shingle_hashes(texts, width, pad_short=False)
        sets = [np.unique(s) for s in np.split(hashes, np.cumsum(counts)[:-1])] if len(texts) else []
        self.short = short_items([i for i, s in zip(ids, sets, strict=True) if not len(s)],
                                 [t for t, s in zip(texts, sets, strict=True) if not len(s)], width)
        self.ids = [i for i, s in zip(ids, sets, strict=True) if len(s)]
        self.sets = [s for s in sets if len(s)]
        self.width = width
        lengths = counts[counts > 0]
        # Items of up to TINY shingles are looked up shingle by shingle.
        tiny = [(h, i) for i in np.flatnonzero(lengths <= TINY) for h in self.sets[i]]
        self.tiny = (np.array([t[0] for t in tiny], np.uint64), np.array([t[1] for t in tiny], np.int64))
        # Class c holds the others of up to BLOCK * 2**c shingles; blocks fit the smallest class.
        classes = np.ceil(np.log2(np.maximum(lengths, BLOCK) / BLOCK)).astype(int)
        classes[lengths <= TINY] = -1
        self.tables: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
        for c in set(classes.tolist()) - {-1}:
            own = np.flatnonzero(classes == c)
            low = [(self.sets[i] >> np.uint64(32)).astype(np.uint32) for i in own]
            tables = []
            for a, b in zip(_FACTORS, _TERMS, strict=True):
                values = np.array([(x * a + b).min() for x in low], np.uint32)
                order = np.argsort(values, kind="stable")
                # Most windows agree with no item; a bitmap of top bits says so cheaply.
                maybe = np.zeros(1 << 16, bool)
                maybe[values >> 16] = True
                tables.append((values[order], own[order], maybe))
            self.tables[c] = tables
        self.block = BLOCK << min(self.tables, default=0)

    def candidates(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Distinct (text, item) pairs with an equal MinHash value in one of the text's windows."""
        found = [np.empty((0, 2), np.int64)]
        for value, item in zip(*self.tiny, strict=True):
            at = np.searchsorted(np.cumsum(counts), np.flatnonzero(hashes == value), "right")
            found.append(np.stack([at, np.full(len(at), item)], axis=1))
        owner = np.flatnonzero(counts > 0)
        if not len(owner) or not self.tables:
            return np.unique(np.concatenate(found), axis=0)
        blocks = -(-counts[owner] // self.block)
        first = np.cumsum(blocks) - blocks
        inside = np.arange(blocks.sum()) - np.repeat(first, blocks)
        starts = np.repeat(np.cumsum(counts[owner]) - counts[owner], blocks) + inside * self.block
        text = np.repeat(owner, blocks)
        low = (hashes >> np.uint64(32)).astype(np.uint32)
        last = np.repeat(first + blocks - 1, blocks)
        here = np.arange(len(starts))
        # The window of two runs of 1, 2, 4... blocks from each block on, inside its text.
        levels = [(c, np.minimum(here + (1 << i), last))
                  for i, c in enumerate(range(min(self.tables), max(self.tables) + 1))]
        for k, (a, b) in enumerate(zip(_FACTORS, _TERMS, strict=True)):
            least = np.minimum.reduceat(low * a + b, starts)
            for c, beyond in levels:
                least = np.minimum(least, least[beyond])
                if c in self.tables:
                    values, items, maybe = self.tables[c][k]
                    hit = np.flatnonzero(maybe[least >> 16])
                    lo = np.searchsorted(values, least[hit], "left")
                    n = np.searchsorted(values, least[hit], "right") - lo
                    if n.any():
                        pick = np.repeat(lo, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                        found.append(np.stack([np.repeat(text[hit], n), items[pick]], axis=1))
        return np.unique(np.concatenate(found), axis=0)

    def search(self, texts: list, contained: float) -> Iterator[tuple[int, int, float]]:
        """(text index, item id, share of the item's shingles that the text holds)."""
        for part in runs(texts):
            for words, items in self.short.items():
                hashes, counts = shingle_hashes(texts[part], words, pad_short=False)
                at = np.flatnonzero(np.isin(hashes, np.fromiter(items, np.uint64)))
                owner = np.searchsorted(np.cumsum(counts), at, "right")
                for t, value in set(zip(owner.tolist(), hashes[at].tolist(), strict=True)):
                    yield from ((part.start + t, item, 1.0) for item in items[value])
            hashes, counts = shingle_hashes(texts[part], self.width, pad_short=False)
            ends = np.cumsum(counts)
            for t, i in self.candidates(hashes, counts):
                share = np.isin(self.sets[i], hashes[ends[t] - counts[t]:ends[t]]).mean()
                if share >= contained:
                    yield part.start + int(t), self.ids[i], float(share)


def short_items(ids: list[int], texts: list, width: int) -> dict[int, dict[int, list[int]]]:
    """Items of fewer than ``width`` words: number of words, hash of these words, and the items."""
    found: dict[int, dict[int, list[int]]] = {}
    for words in range(1, width):
        hashes, counts = shingle_hashes(texts, words, pad_short=False)
        # Exactly one run of this many words is the whole item.
        whole = np.flatnonzero(counts == 1)
        for i, value in zip(whole, hashes[np.cumsum(counts)[whole] - 1].tolist(), strict=True):
            found.setdefault(words, {}).setdefault(value, []).append(ids[i])
    return found


def item_blocks(items: DataFrame, width: int = WIDTH) -> Iterator[ItemIndex]:
    """Indexes of at most 20,000 items each; the documents are searched once for each."""
    rows = []
    for row in items.select("item_id", "text").where("item_id is not null").toLocalIterator():
        rows.append((row.item_id, row.text))
        if len(rows) == ITEMS_AT_ONCE:
            yield ItemIndex(*zip(*rows), width)
            rows = []
    if rows:
        yield ItemIndex([r[0] for r in rows], [r[1] for r in rows], width)


def find_items(documents: DataFrame, items: DataFrame, contained: float = CONTAINED,
               width: int = WIDTH) -> DataFrame:
    """One row per document and item it holds: doc_id, item_id, containment.

    ``containment`` is the share of the item's distinct runs of ``width`` words, in lower case,
    that the whole document has. Items of fewer words must be there word for word, so leave out those
    that any text may hold. Null and empty items match nothing. Repeated documents and items each give their own rows;
    items without an id are left out.
    """

    def searched(index: ItemIndex) -> DataFrame:
        def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = list(index.search(batch["text"].tolist(), contained))
                at = [f[0] for f in found]
                yield pd.DataFrame({"doc_id": batch["doc_id"].array[at], "item_id": [f[1] for f in found],
                                    "containment": [f[2] for f in found]})

        return documents.select("doc_id", "text").mapInPandas(
            rows, "doc_id long, item_id long, containment double")

    out = documents.sparkSession.createDataFrame([], "doc_id long, item_id long, containment double")
    for index in item_blocks(items, width):
        out = out.union(searched(index))
    return out


def holds_item(text: Column, index: ItemIndex, contained: float = CONTAINED) -> Column:
    """Whether a text holds any item of an index."""

    @F.pandas_udf("boolean")
    def held(texts: pd.Series) -> pd.Series:
        out = np.zeros(len(texts), bool)
        out[[f[0] for f in index.search(texts.tolist(), contained)]] = True
        return pd.Series(out)

    return held(text)


def without_items(documents: DataFrame, items: DataFrame, contained: float = CONTAINED,
                  width: int = WIDTH) -> DataFrame:
    """The documents that hold no item, with all their columns; nothing is shuffled."""
    for index in item_blocks(items, width):
        documents = documents.where(~holds_item(F.col("text"), index, contained))
    return documents
