"""Readers of the raw downloads: yearly ZIP archives of station files, and the
municipality lookup as delimited text.

A ZIP archive ends with a directory of its members, so each station file is a task of its own that
reads only its part of the archive. Archives can be of any size and in any store that Arrow's file
systems open on the executors. The result has the layout that the weather parser reads: (archive,
member, line_no, line).
"""

from __future__ import annotations

import posixpath
import zipfile
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from gridlens import config
from gridlens.sources.lookups import conform_municipality_lookup

BATCH_LINES = 10_000


@dataclass
class Member(InputPartition):
    """One file of an archive."""

    archive: str
    name: str


class ArchiveReader(DataSourceReader):
    """Lines of the members whose names hold a tag, one task for each member."""

    def __init__(self, path: str, tag: str):
        self.path = path
        self.tag = tag

    def partitions(self) -> Sequence[Member]:
        store, root = fs.FileSystem.from_uri(self.path)
        found = store.get_file_info(root)
        files = [found] if found.is_file else store.get_file_info(fs.FileSelector(root))
        members = []
        for path in sorted(f.path for f in files if f.path.endswith(".zip")):
            with store.open_input_file(path) as file, zipfile.ZipFile(file) as archive:
                members += [Member(path, m.filename) for m in archive.infolist()
                            if not m.is_dir() and self.tag in m.filename]
        return members

    def read(self, partition: Member) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        store, _ = fs.FileSystem.from_uri(self.path)
        archive, member = posixpath.basename(partition.archive), posixpath.basename(partition.name)
        with store.open_input_file(partition.archive) as file, zipfile.ZipFile(file).open(partition.name) as text:
            at = 1
            while lines := [line.rstrip(b"\r\n") for line in islice(text, BATCH_LINES)]:
                yield pa.RecordBatch.from_pydict({
                    "archive": pa.repeat(archive, len(lines)), "member": pa.repeat(member, len(lines)),
                    "line_no": pa.array(range(at, at + len(lines)), pa.int32()), "line": pa.array(lines, pa.binary())})
                at += len(lines)


class ArchiveSource(DataSource):
    """``spark.read.format("zip_lines")``: the lines of text files in ZIP archives."""

    @classmethod
    def name(cls) -> str:
        return "zip_lines"

    def schema(self) -> str:
        return "archive string, member string, line_no int, line binary"

    def reader(self, schema: StructType) -> ArchiveReader:
        return ArchiveReader(self.options["path"], self.options.get("memberTag", ""))


def read_weather_archives(spark: SparkSession, path: str, member_tag: str = config.WEATHER_MEMBER_TAG) -> DataFrame:
    """Rows (archive, member, line_no, line bytes) of every matching member of the ZIP archives.

    ``path`` is an archive or a folder of them, as an absolute path or a URI.
    """
    spark.dataSource.register(ArchiveSource)
    return spark.read.format("zip_lines").option("memberTag", member_tag).load(path)


_DELIMITERS = (";", "\t", ",", "|")


def sniff_delimiter(header: str) -> str:
    """The delimiter that splits a header line into the most fields."""
    return max(_DELIMITERS, key=lambda d: (len(header.split(d)), -_DELIMITERS.index(d)))


def read_municipality_csv(spark: SparkSession, path: str) -> DataFrame:
    """A municipality list as delimited text with any accepted header spelling.

    The delimiter is sniffed from the header line; codes are read as text and trimmed,
    the file order becomes ``line_no`` (so the first line of a repeated code wins).
    """
    header = spark.read.text(path).limit(1).first()
    if header is None:
        raise ValueError(f"municipality lookup {path} is empty")
    sep = sniff_delimiter(header[0])
    raw = spark.read.option("header", True).option("sep", sep).option("inferSchema", False).csv(path)
    # The ids grow with the file position across partitions, so they keep the file order.
    numbered = raw.withColumn("line_no", F.monotonically_increasing_id())
    renamed = numbered.toDF(*[c.strip().lower() for c in raw.columns], "line_no")
    return conform_municipality_lookup(renamed)


COORDS_CSV_SCHEMA = "codigo_ibge string, nome string, latitude double, longitude double"


def read_coordinates_csv(spark: SparkSession, path: str) -> DataFrame:
    """The municipality coordinates list (comma-separated, header), code as text."""
    df = spark.read.option("header", True).schema(COORDS_CSV_SCHEMA).csv(path)
    return df.select(F.trim("codigo_ibge").alias("municipality_id"), F.col("nome").alias("name"),
                     "latitude", "longitude")
