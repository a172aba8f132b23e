"""Write web pages to WARC archives and put them together again from their records.

A page whose payload an earlier page already has becomes a ``revisit`` record without payload.
Long records are cut into segments: a first record and continuation records that name it as
their origin. Reading groups segments by origin, orders them by number, checks the total length
and undoes the chunked transfer framing of HTTP.

Archives are written and read by Spark's text source, so they can be in any store Spark reaches.
It parts them at the marker that starts a record. Where a payload holds the marker too, the record's
own length tells, and the pieces are joined again. Archives of other tools are read as well: versions
1.0 and 1.1, plain or compressed, with one gzip member for each record or for all of them.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from datetime import UTC, datetime

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MARKER = "WARC/1.1\r\n"
# What the markers of all versions start with.
START = b"WARC/1."
END = "\r\n\r\n"
SEGMENT_BYTES = 16_384
CHUNK_BYTES = 4_096
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = re.compile(r"<urn:page:(-?\d+)>")


def base32_sha1(payload: Column) -> Column:
    """SHA-1 as upper-case base32, the usual form of digests in archives."""
    # Five hexadecimal digits are four digits of base 32; only the alphabet differs.
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """A payload in HTTP's chunked transfer framing."""
    parts = [payload[i:i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a chunked body; raises ValueError if the framing is broken."""
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        part = body[end + 2:end + 2 + size]
        if len(part) < size or body[end + 2 + size:end + 4 + size] != b"\r\n":
            raise ValueError("a chunk ends early")
        out.append(part)
        at = end + 4 + size


def segments(block: bytes, size: int) -> list[bytes]:
    """Cut a block at every ``size`` bytes, and inside each record marker that it holds."""
    cuts = {0, len(block), *range(size, len(block), size)}
    cuts |= {m.start() + 4 for m in re.finditer(re.escape(MARKER.encode()), block)}
    order = sorted(cuts)
    return [block[a:b] for a, b in zip(order, order[1:], strict=False)]


def page_records(page: dict, segment_bytes: int) -> Iterator[bytes]:
    """The records of one page, without the marker before and the empty lines after them."""
    name = f"<urn:page:{page['page_id']}>"
    uri = re.sub(r"\s", "%20", page["url"] or "about:blank")
    common = [f"WARC-Date: {page['date']}", f"WARC-Target-URI: {uri}"]
    digest = f"WARC-Payload-Digest: sha1:{page['digest']}"
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    kind = "Content-Type: application/http; msgtype=response"

    def record(fields: list[str], block: bytes) -> bytes:
        head = "\r\n".join([*fields, *common, f"Content-Length: {len(block)}"])
        return head.encode() + END.encode() + block

    if page["first"] is not None:
        block = f"{http}Content-Length: {len(page['payload'])}\r\n\r\n".encode()
        yield record(["WARC-Type: revisit", f"WARC-Record-ID: {name}", kind, digest,
                      f"WARC-Profile: {IDENTICAL}", f"WARC-Refers-To: <urn:page:{page['first']}>"], block)
        return
    block = f"{http}Transfer-Encoding: chunked\r\n\r\n".encode() + chunked(page["payload"])
    parts = segments(block, segment_bytes)
    first = ["WARC-Type: response", f"WARC-Record-ID: {name}", kind, digest]
    yield record(first + ["WARC-Segment-Number: 1"] * (len(parts) > 1), parts[0])
    for i, part in enumerate(parts[1:], 2):
        yield record(["WARC-Type: continuation", f"WARC-Record-ID: <urn:page:{page['page_id']}:{i}>",
                      f"WARC-Segment-Origin-ID: {name}", f"WARC-Segment-Number: {i}"]
                     + [f"WARC-Segment-Total-Length: {len(block)}"] * (i == len(parts)), part)


def write_archive(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES,
                  least_revisit: int = 0) -> None:
    """Write a record for every row of page_id, url and html to gzipped archives in ``path``.

    The payload is the html in UTF-8; null counts as empty. Of pages with equal payloads of at
    least ``least_revisit`` bytes, that of the smallest page_id is stored and the others refer to
    it. page_id names a record, so a null one raises an error when the archive is written, and
    rows that repeat both id and payload are read back as one page.
    """
    payload = F.coalesce("html", F.lit(""))
    keyed = pages.select(
        F.when(F.col("page_id").isNull(), F.raise_error(F.lit("a page has no page_id")))
        .otherwise(F.col("page_id")).cast("long").alias("page_id"), "url",
        F.encode(payload, "UTF-8").alias("payload"), base32_sha1(F.encode(payload, "UTF-8")).alias("digest"))
    firsts = keyed.where(F.octet_length("payload") >= least_revisit).groupBy("digest") \
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    marked = keyed.join(firsts, "digest", "left").withColumn(
        "first", F.when(F.col("first") < F.col("page_id"), F.col("first")))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["first"] = batch["first"].astype("Int64").astype(object).where(batch["first"].notna(), None)
            yield pd.DataFrame({"record": [
                MARKER.encode() + r for page in batch.to_dict("records")
                for r in page_records(page | {"date": date}, segment_bytes)]})

    marked.mapInPandas(rows, "record binary").select(F.col("record").cast("string")) \
        .write.option("lineSep", END).option("compression", "gzip").text(path)


def bytes_missing(piece: bytes) -> int:
    """How many bytes a record lacks of the length that its head gives."""
    head, _, block = piece.partition(END.encode())
    length = re.search(rb"(?im)^content-length:[ \t]*(\d+)", head)
    return int(length[1]) - len(block) if length else 0


def whole_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Join the pieces of records whose blocks hold the marker; a file's last record may be cut off."""
    held: list[bytes] = []
    file, missing = None, 0
    for batch in batches:
        done = []
        for path, piece in zip(batch["file"], batch["value"], strict=True):
            if missing > 0 and path == file:
                held += [START, piece]
                missing -= len(START) + len(piece)
                continue
            done.append(b"".join(held))
            held, file, missing = [piece], path, bytes_missing(piece)
        yield pd.DataFrame({"value": [record for record in done if record.strip()]})
    yield pd.DataFrame({"value": [b"".join(held)] if b"".join(held).strip() else []})


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in ``path``: their named fields and their block of bytes.

    What can't be read as a record is a row without type.
    """
    pieces = spark.read.option("lineSep", START.decode()).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("value"))
    raw = pieces.mapInPandas(whole_records, "value binary").select(F.col("value").cast("string").alias("value"))
    head = F.substring_index("value", END, 1)

    def field(name: str) -> Column:
        found = F.regexp_extract(head, rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)
        return F.when(found != "", found)

    length = field("Content-Length").cast("int")
    data = F.col("value").cast("binary")
    return raw.select(
        field("WARC-Type").alias("type"), field("WARC-Record-ID").alias("record_id"),
        field("WARC-Segment-Origin-ID").alias("origin_id"),
        field("WARC-Segment-Number").cast("int").alias("segment"),
        field("WARC-Segment-Total-Length").cast("long").alias("total_length"),
        field("WARC-Refers-To").alias("refers_to"),
        F.nullif(F.regexp_extract(field("WARC-Payload-Digest"), "^sha1:([A-Z2-7]{32})$", 1), F.lit("")).alias("digest"),
        field("WARC-Target-URI").alias("uri"),
        F.coalesce(F.substring(data, F.octet_length(head) + len(END) + 1, length), F.lit(b"")).alias("block"),
        F.coalesce(length, F.lit(-1)).alias("length"))


def payload_of(block: bytes) -> tuple[int, bytes]:
    """Length and bytes of the payload in an HTTP response; a revisit's has a length only."""
    head, _, body = block.partition(b"\r\n\r\n")
    if re.search(rb"(?im)^transfer-encoding:\s*chunked", head):
        body = unchunked(body)
    elif not body and (length := re.search(rb"(?im)^content-length:\s*(\d+)", head)):
        return int(length[1]), b""
    return len(body), body


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived response or revisit, with its payload put together and decoded.

    Only segmented records are shuffled. ``complete`` is false, and the payload null, where a
    segment is missing, the total length or the digest disagrees, or the framing is broken. A
    revisit has the length and digest of the payload it refers to, and no payload itself. Unreadable
    stretches of an archive are incomplete rows without type; records that aren't pages are left out.
    """
    records = read_records(spark, path).where("type is null or type in ('response', 'revisit', 'continuation')")
    fields = ["type", "record_id", "refers_to", "digest", "uri"]
    part = F.struct(F.coalesce("segment", F.lit(1)).alias("number"), "length", "block")
    single = records.where("segment is null").select(
        *fields, F.array(part).alias("parts"), F.lit(None).cast("long").alias("total_length"))
    joined = records.where("segment is not null").groupBy(
        F.coalesce("origin_id", "record_id").alias("record_id")).agg(
        *[F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in fields if c != "record_id"],
        F.array_sort(F.collect_set(part)).alias("parts"),
        F.coalesce(F.max("total_length"), F.lit(-1)).alias("total_length"))

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for parts, total, kind, digest in zip(batch["parts"], batch["total_length"], batch["type"],
                                                  batch["digest"], strict=True):
                block = b"".join(p["block"] for p in parts)
                whole = (all(len(p["block"]) == p["length"] and p["number"] == i
                             for i, p in enumerate(parts, 1)) and (pd.isna(total) or total == len(block)))
                try:
                    size, payload = payload_of(block) if whole else (0, b"")
                except ValueError:
                    whole = False
                if whole and kind != "revisit":
                    own = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    whole, digest = digest in (None, own), own
                out.append((size if whole else None, digest if whole else None,
                            payload if whole and kind != "revisit" else None, whole))
            done = pd.DataFrame(out, columns=["payload_bytes", "payload_digest", "payload", "complete"])
            yield batch[["record_id", "uri", "type", "refers_to"]].assign(
                payload_bytes=done["payload_bytes"].astype("Int64").array,
                **{c: done[c].array for c in done.columns[1:]})

    return single.unionByName(joined).mapInPandas(
        rows, "record_id string, uri string, type string, refers_to string, payload_bytes long, "
              "payload_digest string, payload binary, complete boolean")


def page_index(pages: DataFrame) -> DataFrame:
    """What ``read_pages`` says about pages that ``write_archive`` wrote, by their page_id."""

    def number(name: str) -> Column:
        return F.regexp_extract(F.coalesce(name, F.lit("")), RECORD.pattern, 1)

    return pages.select(
        number("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
        F.col("type").alias("record_type"),
        F.when(number("refers_to") != "", number("refers_to")).cast("long").alias("refers_to"),
        "complete").dropDuplicates(["page_id"])
