"""Web archives and preference pairs; all pages and chat turns are made up here."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import tempfile

from gridlens.llm import preferences, warc


def test_archive_round_trip(spark):
    long = "é<p>" * 12_000 + warc.MARKER + "tail\r\n\r\n"
    html = [(5, "http://a.example/", "same"), (2, None, "same"), (3, "http://b.example/x y", None),
            (4, "u", ""), (9, "u", long), (7, "u", long), (8, "u", warc.MARKER)]
    pages = spark.createDataFrame(html, "page_id long, url string, html string")
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "archive")
    warc.write_archive(pages, path)
    read = warc.read_pages(spark, path)
    payloads = {r.record_id: r.payload for r in read.collect() if r.type == "response"}
    assert payloads["<urn:page:7>"].decode() == long and payloads["<urn:page:8>"].decode() == warc.MARKER
    got = {r.page_id: r for r in warc.page_index(read).collect()}
    first = {}
    for page_id, _, text in sorted(html, key=lambda p: p[0]):
        raw = (text or "").encode()
        digest = base64.b32encode(hashlib.sha1(raw).digest()).decode()
        origin = first.setdefault(digest, page_id)
        row = got[page_id]
        assert (row.payload_bytes, row.payload_digest, row.complete) == (len(raw), digest, True)
        assert (row.record_type, row.refers_to) == (
            ("response", None) if origin == page_id else ("revisit", origin))
    empty = path + "-empty"
    warc.write_archive(pages.limit(0), empty)
    assert warc.read_pages(spark, empty).count() == 0


def test_archives_of_other_tools_lose_no_record(spark):
    """Invented records of either version, each a gzip member of its own."""
    def record(version: str, number: int, body: bytes, kind: str = "response", cut: int = 0) -> bytes:
        block = b"HTTP/1.0 200 OK\r\nContent-Type: image/png\r\n\r\n" + body
        head = (f"WARC/{version}\r\nwarc-type: {kind}\r\nWARC-Record-ID: <urn:uuid:{number}>\r\n"
                f"WARC-Payload-Digest: sha256:abc\r\nContent-Length:  {len(block)}\r\n\r\n")
        return head.encode() + block[:len(block) - cut] + b"\r\n\r\n" * (not cut)

    inside = record("1.0", 9, b"not a record of its own") * 2 + b"WARC/1.WARC/1." + bytes(range(256)) * 300
    bodies = [b"", b"\xff\x00\r\n\r\n", inside, b"last"]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, version in (("a", "1.0"), ("b", "1.1")):
        records = [record(version, 7, b"software: x", "warcinfo")]
        records += [record(version, i, body, cut=3 * (body == b"last")) for i, body in enumerate(bodies)]
        with open(os.path.join(folder, f"{name}.warc.gz"), "wb") as file:
            file.writelines(map(gzip.compress, records))
    with open(os.path.join(folder, "c.warc"), "wb") as file:
        file.write(b"WARC/1.0\r\nno head" + record("1.0", 5, b"after it"))
    got = warc.read_pages(spark, folder).collect()
    whole = sorted(bytes(r.payload) for r in got if r.complete)
    assert whole == sorted(bodies[:3] * 2 + [b"after it"])
    assert sorted(str(r.record_id) for r in got if not r.complete) == ["<urn:uuid:3>", "<urn:uuid:3>", "None"]


def test_chunked_framing_round_trip():
    for size in (0, 1, 4096, 10_000):
        assert warc.unchunked(warc.chunked(b"x" * size)) == b"x" * size


def test_preferences_share_the_longest_common_prompt(spark):
    chat = [("user", "Hi"), ("assistant", "Hello"), ("user", "Why?")]
    rows = [(1, p, i, r, t) for p in (True, False) for i, (r, t) in enumerate(chat)]
    rows += [(1, True, 3, "assistant", "Because."), (1, False, 3, "assistant", None), (1, True, 0, "user", "Hi")]
    rows += [(2, p, i, r, t) for p in (True, False) for i, (r, t) in enumerate(chat)]
    rows += [(3, True, 0, "user", "alone"), (None, True, 0, "user", "x"), (None, False, 0, "user", "x")]
    turns = spark.createDataFrame(rows, "pair_id long, preferred boolean, turn long, role string, text string")
    one, two = sorted(preferences.format_preferences(turns).collect(), key=lambda r: r.pair_id)
    assert one.prompt_turns == 3 and one.prompt.startswith("<|user|>\nHi<|end|>\n<|assistant|>\nHello")
    assert [(p.text, p.train) for p in one.chosen] == [("<|assistant|>\n", False), ("Because.<|end|>\n", True)]
    assert [(p.text, p.train) for p in one.rejected] == [("<|assistant|>\n", False), ("<|end|>\n", True)]
    assert two.prompt_turns == 3 and two.chosen == two.rejected == []
