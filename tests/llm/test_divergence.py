"""The source audit against a plain calculation over all terms; all texts are made up here."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from gridlens.llm import divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {upper: upper + 32 for upper in range(65, 91)}
SCHEMA = "text string, lang string, source string, n long, term string"


def expected(rows: list[tuple], top: int) -> list[tuple]:
    groups: dict = {}
    documents: dict = {}
    for text, lang, source, *_ in rows:
        terms = [t.translate(LOWER) for t in TERM.findall(text or "")]
        groups.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(terms)
        documents.setdefault(lang or "", Counter()).update(set(terms))
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= 3]

        def shares(counts: Counter, kept: list = kept) -> list[int]:
            total = sum(counts[t] for t in kept)
            return [1 + 10**9 * (counts[t] + 1) // (total + len(kept)) for t in kept]

        of_lang = shares(sum(sources.values(), Counter()))
        for name, counts in sources.items():
            own = shares(counts)
            far = [(-sum((p - q) ** 2 // q for p, q in zip(own, shares(sources[other]), strict=True)), other)
                   for other in sources if other != name]
            near = [(-((p - q) ** 2 // q), t) for t, p, q in zip(kept, own, of_lang, strict=True)
                    if counts[t] and p > q]
            for part, found in (("pair", sorted(far)), ("term", sorted(near)[:top])):
                out += [(lang, name, part, item, -value, i) for i, (value, item) in enumerate(found, 1)]
    return out


def test_audit_matches_a_plain_calculation(spark):
    rng = random.Random(3)
    vocabulary = ["Äther", "ÄTHER", "naïve", "x" * 40] + ["".join(rng.choices("abcDE", k=4)) for _ in range(6000)]
    rows = [(" ".join(rng.choices(vocabulary, k=rng.randint(0, 900))) + "\n7-8", rng.choice(["en", "de", None]),
             rng.choice(["a", "b", "c", None]), 1, "extra") for _ in range(60)]
    rows += [(None, "en", "silent", 1, None), ("only one", "fr", "a", 1, None), ("", "fr", "b", None, None)]
    rows += rows[:5]
    got = divergence.audit_sources(spark.createDataFrame(rows, SCHEMA).repartition(4), top=50).collect()
    assert sorted(map(tuple, got)) == sorted(expected(rows, 50))
    assert divergence.audit_sources(spark.createDataFrame([], SCHEMA)).collect() == []


def test_long_texts_are_read_in_pieces():
    text = b"Word " * 900_000 + b"end"
    parts = list(divergence.words(text))
    assert len(parts) > 3 and sum(map(len, parts)) == 900_001 and parts[-1][-1] == b"end"


def test_merge_is_the_same_from_both_sides():
    one, two = np.array([1, 5, 9]), np.array([2, 5, 6, 7, 9])
    left = divergence.merged(one, one * 10, 3, two, two * 7, 4)
    there, back, terms = divergence.merged(two, two * 7, 4, one, one * 10, 3)
    assert left == (back, there, terms) and terms == 6
