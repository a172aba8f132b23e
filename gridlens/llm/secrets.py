"""Find credentials in texts, known formats by pattern and unknown ones by how little they compress."""

from __future__ import annotations

import argparse
import base64
import calendar
import configparser
import datetime
import email.message
import hashlib
import http.client
import http.cookiejar
import http.server
import inspect
import logging.config
import mimetypes
import pathlib
import platform
import re
import shutil
import smtplib
import ssl
import subprocess
import tarfile
import threading
import urllib.parse
import urllib.request
import uuid
import zipfile
from collections import Counter
from collections.abc import Iterator
from functools import cache

import pandas as pd
import zstandard
from pyspark.sql import DataFrame

# Patterns of known formats: kind, pattern, its group that must be long enough, that length.
KNOWN = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                          r"""([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
)
NOVEL = "novel"
ORDER = {kind: i for i, kind in enumerate([k[0] for k in KNOWN] + [NOVEL])}

# Words that announce a credential; what follows them closely, also on the next line, is a candidate.
SENSITIVE = re.compile(
    r"pass(?:word|wd|phrase)|pwd|secret|token|api[ _-]?key|credential|authorization|bearer|"
    r"private[ _-]?key|access[ _-]?key|client[ _-]?id|signature", re.IGNORECASE | re.ASCII)
CANDIDATE = re.compile(r"[A-Za-z0-9+/_~-]{8,}={0,2}")
# Words in one case, also joined ones, are names or text of any language.
PLAIN = re.compile(r"(?:[A-Z]?[a-z]+|[A-Z]+)(?:[+/_~-]+(?:[A-Z]?[a-z]+|[A-Z]+))*[+/_~=-]*")
# Where identifiers are cut into words.
CUTS = re.compile(r"(?<=[a-z])(?=[A-Z])|(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])")
# A private key with its heading, its lines (line breaks may be escaped) and its end if it has one.
PRIVATE_KEY = re.compile(
    r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
    r"(?:(?:\s|\\[nr])++(?:(?:Proc-Type|DEK-Info|Version|Comment): [^\n\\]*+|[A-Za-z0-9+/]{16,}+=*+|"
    r"=?[A-Za-z0-9+/]++=*+(?=(?:\s|\\[nr])*+(?:=[A-Za-z0-9+/]{4}(?:\s|\\[nr])*+)?-----END )))*+"
    r"(?:(?:\s|\\[nr])*+-----END [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----)?", re.ASCII)
HEADING = re.compile("-----[A-Z0-9 ]+-----")
REACH = 64
PIECE = 32
AROUND = 256

# Modules of Python whose source shows which identifiers code repeats.
CODE = (argparse, base64, calendar, configparser, datetime, email.message, http.client, http.cookiejar, http.server,
        inspect, logging.config, mimetypes, pathlib, platform, shutil, smtplib, ssl, subprocess, tarfile, threading,
        urllib.parse, urllib.request, uuid, zipfile)
# Random strings of 8 characters or more stay above this, identifiers and dates below it.
LEAST_NOVELTY = 1.12


@cache
def code_words() -> bytes:
    """The words of the identifiers in real code, each identifier once, the most frequent ones last."""
    counts = Counter(_cut(name.replace("_", " ")) for module in CODE
                     for name in re.findall(r"[A-Za-z_]{3,}", inspect.getsource(module)))
    return b" ".join(sorted(counts, key=lambda name: (counts[name], name)))


def _compressor(known: bytes) -> zstandard.ZstdCompressor:
    primed = zstandard.ZstdCompressionDict(known, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=3, dict_data=primed, write_content_size=False)


_code_compressor = cache(_compressor)


def _cut(text: str) -> bytes:
    return CUTS.sub(" ", text).lower().encode("utf-8", "surrogatepass")


def _added(compressor: zstandard.ZstdCompressor, candidate: str) -> float:
    """Compressed bytes per character, beyond those of an empty text.

    Long strings are measured in pieces, so that they cost as much per character as short ones.
    """
    pieces = [_cut(candidate[i:i + PIECE]) for i in range(0, len(candidate), PIECE)]
    return sum(len(compressor.compress(b" " + p)) - len(compressor.compress(b" ")) for p in pieces) / len(candidate)


def novelty(candidate: str, around: str, known: bytes) -> float:
    """Bytes that a candidate adds to real code or to its surroundings, whichever knows it better.

    All are cut into words first. Identifiers and repeats of the text nearby cost little. Random
    strings cost all their characters and the many cuts between them.
    """
    added = _added(_code_compressor(known), candidate)
    return min(added, _added(_compressor(_cut(around)), candidate)) if len(around) >= 8 else added


def find_secrets(text: str | None, least_novelty: float = LEAST_NOVELTY,
                 known: bytes | None = None) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in code points, by start and then kind.

    Known formats are found left to right without overlap within a kind; a match that is too
    short is dropped, and what it covered is not searched again. Other strings are reported as
    ``novel`` if they follow a sensitive word, hold three letters or more, are not plain words,
    overlap no known span and add at least ``least_novelty`` compressed bytes a character. A private
    key block is one such string, whatever known spans it holds. ``known`` has the words that the
    compressor is primed with, by default those of real code.
    """
    if not text:
        return []
    spans = []
    for kind, pattern, group, least in KNOWN:
        if kind == "assign" and ":" not in text and "=" not in text:
            continue
        spans += [(kind, *m.span()) for m in pattern.finditer(text) if len(m[group]) >= least]
    if not SENSITIVE.search(text):
        return sorted(spans, key=lambda s: (s[1], ORDER[s[0]]))
    known = code_words() if known is None else known

    def is_novel(a: int, b: int) -> bool:
        around = text[max(0, a - AROUND):a] + " " + text[b:b + AROUND]
        return novelty(HEADING.sub("", text[a:b]) or " ", around, known) >= least_novelty

    spans += [(NOVEL, *m.span()) for m in PRIVATE_KEY.finditer(text) if is_novel(*m.span())]
    for m in CANDIDATE.finditer(text):
        a, b = m.span()
        if (not PLAIN.fullmatch(m[0]) and len(re.findall("[A-Za-z]", m[0])) >= 3
                and SENSITIVE.search(text[max(0, a - REACH):a])
                and not any(a < e and s < b for _, s, e in spans)
                and is_novel(a, b)):
            spans.append((NOVEL, a, b))
    return sorted(spans, key=lambda s: (s[1], ORDER[s[0]]))


def join_spans(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scan_secrets(documents: DataFrame, least_novelty: float = LEAST_NOVELTY) -> DataFrame:
    """Credentials of every document: counts by known format, all spans, and a digest.

    ``base_sha256`` covers the spans of known formats only, so it stays comparable when the
    search for novel strings is tuned. A null or empty text has no spans. Each input row gives
    one row, repeated ones included.
    """

    known = code_words()

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                spans = find_secrets(text, least_novelty, known)
                base = [s for s in spans if s[0] != NOVEL]
                kinds = [s[0] for s in spans]
                rows.append((kinds.count("assign"), kinds.count("access"), kinds.count("hex"),
                             hashlib.sha256(join_spans(base).encode()).hexdigest(),
                             join_spans(spans), kinds.count(NOVEL)))
            out = pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_novel"])
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out

    return documents.select("doc_id", "text").mapInPandas(
        scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, "
              "spans string, n_novel long")
