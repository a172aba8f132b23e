"""Hashes of words, word shingles and other stretches of many texts at once, in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Letters, digits, underscores and everything outside ASCII make words.
_IN_WORD = np.array([chr(b).isalnum() or b == 95 or b > 127 for b in range(256)])
_BASE = 0x9E3779B97F4A7C15
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the base, and of its inverse modulo 2**64."""
    if len(_POWERS[0]) <= n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            factors = np.full(max(n + 1, 1 << 20), base, np.uint64)
            factors[0] = 1
            _POWERS[i] = np.cumprod(factors)
    return _POWERS[0], _POWERS[1]


def stretch_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the stretches [start, end) of an array of bytes, wherever they lie.

    A stretch is a polynomial in its bytes. The difference of two running sums gives it times a
    power of the base, which the inverse power takes away again.
    """
    up, down = _powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def runs(texts: list, max_chars: int = 1 << 19) -> Iterator[slice]:
    """Slices of consecutive texts of about ``max_chars`` characters; a longer text is alone."""
    start = size = 0
    for i, text in enumerate(texts):
        n = len(text or "")
        if i > start and size + n > max_chars:
            yield slice(start, i)
            start, size = i, 0
        size += n
    if texts:
        yield slice(start, len(texts))


def joined_bytes(texts: list) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, each after a line break, and where each text ends."""
    raw = [b"" if t is None else t.encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"\n" + b"\n".join(raw) + b"\n", np.uint8)
    return data, np.cumsum([len(r) + 1 for r in raw], dtype=np.int64)


def word_hashes(texts: list) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in lower case, in text order, and how many each text has."""
    data, ends = joined_bytes([t and t.lower() for t in texts])
    inside = _IN_WORD[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts = edges[::2]
    counts = np.diff(np.searchsorted(starts, ends), prepend=0)
    return stretch_hashes(data, starts, edges[1::2]), counts


def shingle_hashes(texts: list, width: int, pad_short: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words, in text order, and each text's count of them.

    A text of fewer than ``width`` words has one shingle of all its words with ``pad_short`` and
    none without; a null or wordless text has none.
    """
    flat, lengths = word_hashes(texts)
    if pad_short:
        missing = np.where((lengths > 0) & (lengths < width), width - lengths, 0)
        flat = np.insert(flat, np.repeat(np.cumsum(lengths), missing), 0)
        lengths = lengths + missing
    counts = np.maximum(lengths - width + 1, 0)
    total = len(flat) - width + 1
    if total < 1:
        return np.empty(0, np.uint64), counts
    hashes = flat[:total].copy()
    for i in range(1, width):
        hashes *= np.uint64(_BASE)
        hashes += flat[i : total + i]
    # Shingles that would run into the next text start in its last width - 1 words.
    ends = np.repeat(np.cumsum(lengths), lengths)[:total]
    return mix(hashes[np.arange(total) + width <= ends]), counts
