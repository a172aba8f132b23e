"""Score text quality with a generalised additive model with pairwise interactions.

The model is a table of scores for every binned feature and for a few pairs of features. Shallow
trees on one table at a time fill them in turn (cyclic boosting). A text's score is the sum of its
entries, so each feature's part in it can be read off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ("words", "word_length", "distinct_words", "upper", "digits", "stops",
            "symbols", "lines", "compressed")
_UPPER = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_STOPS = b".,;:!?'\"()-"
_SYMBOLS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and b not in _STOPS)
_KINDS = (_UPPER, _DIGITS, _STOPS, _SYMBOLS)


def text_features(texts: list) -> np.ndarray:
    """One row of features for each text, from its whole length; a null text counts as empty."""
    pack = zstandard.ZstdCompressor(level=1).compress
    out = np.zeros((len(texts), len(FEATURES)))
    for row, text in zip(out, texts, strict=True):
        raw = (text or "").encode("utf-8", "surrogatepass")
        words = raw.split()
        if not words:
            continue
        n = len(raw)
        shares = [(n - len(raw.translate(None, kind))) / n for kind in _KINDS]
        row[:] = (np.log1p(len(words)), n / len(words), len(set(words)) / len(words), *shares,
                  raw.count(b"\n") / len(words), len(pack(raw)) / n)
    return out


def _tree(grad: np.ndarray, hess: np.ndarray, depth: int, ridge: float = 5.0) -> np.ndarray:
    """Newton steps of a shallow tree whose splits cut a table of gradient sums along its axes."""

    def value(g: np.ndarray, h: np.ndarray) -> np.ndarray:
        return g * g / (h + ridge)

    best = (1e-9, None, None)
    for axis in range(grad.ndim) if depth else ():
        others = tuple(i for i in range(grad.ndim) if i != axis)
        g, h = grad.sum(others).cumsum(), hess.sum(others).cumsum()
        gain = value(g[:-1], h[:-1]) + value(g[-1] - g[:-1], h[-1] - h[:-1]) - value(g[-1], h[-1])
        if len(gain) and gain.max() > best[0]:
            best = (gain.max(), axis, int(gain.argmax()) + 1)
    _, axis, cut = best
    if axis is None:
        return np.full(grad.shape, -grad.sum() / (hess.sum() + ridge))
    return np.concatenate([_tree(g, h, depth - 1, ridge) for g, h in zip(
        np.split(grad, [cut], axis), np.split(hess, [cut], axis), strict=True)], axis)


@dataclass
class AdditiveModel:
    """Score tables over binned features and over pairs of them."""

    edges: list[np.ndarray]
    base: float
    tables: dict[tuple[int, ...], np.ndarray]

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, bins: int = 32, cycles: int = 150, pairs: int = 6,
            rate: float = 0.1, depth: int = 2) -> AdditiveModel:
        """Learn labels 0 and 1. With one label only, or no rows, the score is constant."""
        share = (y.sum() + 1) / (len(y) + 2)
        model = cls([np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
                    if len(y) else [np.empty(0)] * len(FEATURES), float(np.log(share / (1 - share))), {})
        if len(np.unique(y)) < 2:
            return model
        binned = model.bins(x)
        logit = np.full(len(y), model.base)

        def step(key: tuple[int, ...]) -> tuple[np.ndarray, float]:
            p = 1 / (1 + np.exp(-logit))
            shape = tuple(len(model.edges[i]) + 1 for i in key)
            cell = np.ravel_multi_index([binned[i] for i in key], shape)
            sums = [np.bincount(cell, v, int(np.prod(shape))).reshape(shape) for v in (p - y, p * (1 - p))]
            update = _tree(*sums, depth)
            return update, -float((sums[0] * update).sum())

        def boost(keys: list[tuple[int, ...]]) -> None:
            for _ in range(cycles):
                for key in keys:
                    update = rate * step(key)[0]
                    model.tables[key] = model.tables.get(key, 0) + update
                    logit[:] += update[tuple(binned[i] for i in key)]

        boost([(i,) for i in range(x.shape[1])])
        # Pairs that explain most of what the single features leave.
        ranked = sorted(combinations(range(x.shape[1]), 2), key=lambda k: -step(k)[1])
        boost(ranked[:pairs])
        return model

    def bins(self, x: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, c, "right") for e, c in zip(self.edges, x.T, strict=True)]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1: the sum of table entries through a logistic function."""
        binned = self.bins(x)
        logit = np.full(len(x), self.base)
        for key, table in self.tables.items():
            logit += table[tuple(binned[i] for i in key)]
        return 1 / (1 + np.exp(-logit))


def fold(doc_id: Column) -> Column:
    """0, 1 or 2 by the checksum of a document's id; fold 1 is held out from learning."""
    return F.crc32(doc_id.cast("string")) % 3


def train_quality(documents: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> AdditiveModel:
    """Learn from up to ``max_rows`` labelled documents, chosen by a hash of their ids.

    The sample is the only part of the corpus that the model's fit sees, and its features are a
    few numbers a document. Labels other than 0 and 1 and labels of fold 1 are not used.
    """
    chosen = (
        labels.where("quality in (0, 1)").where(fold(F.col("doc_id")) != 1)
        .select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_rows)
    )

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = pd.DataFrame(text_features(batch["text"].tolist()), columns=FEATURES)
            yield x.assign(quality=batch["quality"].array, doc_id=batch["doc_id"].array)

    schema = ", ".join(f"{f} double" for f in FEATURES) + ", quality int, doc_id long"
    learned = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id") \
        .mapInPandas(rows, schema).toPandas().sort_values(["doc_id", *FEATURES, "quality"])
    return AdditiveModel.fit(learned[list(FEATURES)].to_numpy(float), learned["quality"].to_numpy(float))


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """The model's score of a text, between 0 and 1."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(text_features(texts.tolist())))

    return score(text)


def score_documents(documents: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """doc_id, held_out, score and predicted label of every document.

    Only the text decides the score. Null and empty texts get the score of a text without words.
    Without usable labels every score is 0.5. Repeated rows are scored each.
    """
    model = train_quality(documents, labels, max_rows)
    scored = documents.select("doc_id", quality_score(F.col("text"), model).alias("score"))
    return scored.select("doc_id", F.coalesce(fold(F.col("doc_id")) == 1, F.lit(False)).alias("held_out"),
                         "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def good_documents(documents: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """The documents that the model doesn't reject, with all their columns."""
    model = train_quality(documents, labels, max_rows)
    return documents.where(quality_score(F.col("text"), model) >= 0.5)
