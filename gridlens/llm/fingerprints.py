"""Fingerprint texts so that two fingerprints tell which paragraphs differ.

A fingerprint is an invertible Bloom lookup table. Every paragraph's digest is added to one cell
in each of three parts of the table. Subtracting two tables cancels the paragraphs that both texts
have; cells that then hold a single digest give it away, and taking it out opens further cells
(peeling). If the texts differ in more paragraphs than the table can hold, peeling stops early,
and larger tables of the same two texts are made until one succeeds.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from gridlens.llm.shingles import joined_bytes, mix, runs, stretch_hashes

# A paragraph ends with a line or a sentence, and after 160 bytes at the latest, so that a text
# without breaks still has parts that can stay the same.
_ENDS = np.isin(np.arange(256), list(b"\n.!?"))
LONGEST = 160
PARTS = 3
_FACTORS = mix(np.arange(1, PARTS + 1, dtype=np.uint64)) | np.uint64(1)
CELLS = 15


def paragraph_digests(texts: list) -> tuple[np.ndarray, np.ndarray]:
    """Digests of all paragraphs and the index of the text each is from.

    The n-th repeat of a paragraph in a text has a digest of its own, so repeats count.
    """
    data, ends = joined_bytes(texts)
    stops = np.flatnonzero(_ENDS[data]) + 1
    starts, stops = stops[:-1], stops[1:]
    pieces = -(-(stops - starts) // LONGEST)
    inside = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = np.repeat(starts, pieces) + inside * LONGEST
    stops = np.minimum(starts + LONGEST, np.repeat(stops, pieces))
    # What ends a paragraph isn't part of it, so the break between two texts is in neither.
    stops -= _ENDS[data[stops - 1]]
    some = stops > starts
    starts, stops = starts[some], stops[some]
    keys, owner = stretch_hashes(data, starts, stops), np.searchsorted(ends, starts, "right")
    order = np.lexsort((keys, owner))
    keys, owner = keys[order], owner[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    first = np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))
    return mix(keys + (np.arange(len(keys)) - first).astype(np.uint64)), owner


class Sketches:
    """Tables of several texts end to end: counts, and digests and checksums joined by XOR.

    ``part`` has the number of cells in each of the three parts of every text's table.
    """

    def __init__(self, keys: np.ndarray, owner: np.ndarray, part: np.ndarray):
        self.part = part.astype(np.uint64)
        self.start = PARTS * (np.cumsum(part) - part)
        cells = PARTS * int(part.sum())
        self.count = np.zeros(cells, np.int32)
        self.key = np.zeros(cells, np.uint64)
        self.check = np.zeros(cells, np.uint32)
        self.toggle(keys, owner, 1)

    def toggle(self, keys: np.ndarray, owner: np.ndarray, sign: np.ndarray | int) -> np.ndarray:
        """Add digests to their texts' tables, or take them out; returns the cells touched."""
        check, part, start = checksum(keys), self.part[owner], self.start[owner]
        touched = []
        for i, factor in enumerate(_FACTORS):
            place = (((keys * factor) >> np.uint64(32)) * part) >> np.uint64(32)
            at = start + (place + np.uint64(i) * part).astype(np.int64)
            np.add.at(self.count, at, sign)
            np.bitwise_xor.at(self.key, at, keys)
            np.bitwise_xor.at(self.check, at, check)
            touched.append(at)
        return np.concatenate(touched)

    def minus(self, other: Sketches) -> Sketches:
        """The table of what only one of two texts has; both must have equal parts."""
        out = object.__new__(Sketches)
        out.part, out.start = self.part, self.start
        out.count = self.count - other.count
        out.key, out.check = self.key ^ other.key, self.check ^ other.check
        return out

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Take out all digests that can be told: digests, owners, signs, and texts done."""
        out = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int32))]
        at = np.arange(len(self.count))
        while len(at):
            at = at[np.abs(self.count[at]) == 1]
            at = at[checksum(self.key[at]) == self.check[at]]
            owner = np.searchsorted(self.start, at, "right") - 1
            _, once = np.unique(mix(self.key[at] ^ mix(owner.astype(np.uint64))), return_index=True)
            out.append((self.key[at[once]], owner[once], self.count[at[once]]))
            at = self.toggle(out[-1][0], out[-1][1], -out[-1][2])
        left = np.flatnonzero((self.count != 0) | (self.key != 0))
        done = np.ones(len(self.part), bool)
        done[np.searchsorted(self.start, left, "right") - 1] = False
        return *(np.concatenate(c) for c in zip(*out, strict=True)), done

    def text(self) -> list[str]:
        """One printable fingerprint per text, if all tables have equal sizes."""
        cells = np.concatenate([x.reshape(len(self.part), -1).view(np.uint8) for x in
                                (self.count, self.key, self.check)], axis=1)
        return [base64.b64encode(row.tobytes()).decode() for row in cells]


def sketches(digests: tuple, texts: int) -> Sketches:
    """The fingerprints of texts from their paragraph digests."""
    return Sketches(*digests, np.full(texts, CELLS // PARTS))


def checksum(keys: np.ndarray) -> np.ndarray:
    return (mix(keys ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(32)).astype(np.uint32)


def differences(left: tuple, right: tuple, texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Paragraph digests that only one of two versions has, for several pairs of versions.

    ``left`` and ``right`` are digests and owners as ``paragraph_digests`` gives them. Returns
    digests, owners and signs: 1 if only the left version has it, -1 if only the right one.
    """
    both = sum(np.bincount(side[1], minlength=texts) for side in (left, right))
    keys, owner, sign, done = sketches(left, texts).minus(sketches(right, texts)).peel()
    found = [(keys[done[owner]], owner[done[owner]], sign[done[owner]])]
    room = 0.5
    while len(open_ := np.flatnonzero(~done)):
        # Room for all paragraphs of both versions; more if the draw of cells was unlucky.
        room *= 1.5
        index = np.full(texts, -1)
        index[open_] = np.arange(len(open_))
        part = np.ceil(both[open_] * room / 1.5 + CELLS).astype(np.int64)
        one, two = (Sketches(k[own := index[o] >= 0], index[o[own]], part) for k, o in (left, right))
        keys, owner, sign, now = one.minus(two).peel()
        found.append((keys[now[owner]], open_[owner[now[owner]]], sign[now[owner]]))
        done[open_[now]] = True
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def likeness(left: tuple, right: tuple, texts: int) -> np.ndarray:
    """Share of paragraphs that two versions have in common; 1 for two empty ones."""
    differ = np.bincount(differences(left, right, texts)[1], minlength=texts)
    both = sum(np.bincount(side[1], minlength=texts) for side in (left, right))
    return np.where(both > 0, 1 - differ / np.maximum(both, 1), 1.0)


def compare_versions(versions: DataFrame) -> DataFrame:
    """Fingerprints of texts and their edited versions, and how alike they are.

    ``versions`` has doc_id, text, edited and next_text (any other text). Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next. Equal texts have equal
    fingerprints and a likeness of 1. A null text counts as empty; against a text with
    paragraphs its likeness is 0. Repeated rows are compared each.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, edited, other = (batch[c].tolist() for c in ("text", "edited", "next_text"))
            for part in runs(texts):
                n = part.stop - part.start
                own, new, far = (paragraph_digests(t[part]) for t in (texts, edited, other))
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].array[part],
                    "n_chars": [len(t or "") for t in texts[part]],
                    "edited_sha256": [hashlib.sha256((t or "").encode()).hexdigest() for t in edited[part]],
                    "fingerprint": sketches(own, n).text(),
                    "edited_fingerprint": sketches(new, n).text(),
                    "near_edited": likeness(own, new, n), "near_next": likeness(own, far, n)})

    return versions.select("doc_id", "text", "edited", "next_text").mapInPandas(
        rows, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")
