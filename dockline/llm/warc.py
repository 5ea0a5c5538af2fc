"""Web archives (WARC 1.1): written by Spark, and read back through a Python data source.

The writer stores a payload once: later records with an equal payload are
revisits that refer to the first.  The reader plans whole files as partitions,
parses a record's headers first and passes over payloads that no one asked for.
"""

from __future__ import annotations

import hashlib
import io
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition

#: Payloads below this size are stored each time.
LEAST_REVISIT_BYTES = 100
#: Small files are read together, up to this size, in one partition.
PARTITION_BYTES = 32 << 20
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_SKIP_BYTES = 1 << 20


def write_archive(
    pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", id_column: str = "page_id", url_column: str = "url", payload_column: str = "html"
) -> None:
    """Write one record per page to gzipped files under ``path``.

    Of pages with equal payloads of at least 100 bytes, the one with the
    smallest id is a ``response`` and the others are a ``revisit`` of it; all
    smaller ones are responses.  A missing payload is empty and a missing
    address stays empty; rows that repeat an id are responses each, or revisits.
    """

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    def one_line(value: Column) -> Column:
        return F.regexp_replace(F.coalesce(value.cast("string"), F.lit("")), r"[\r\n]+", " ")

    payload = F.coalesce(F.col(payload_column), F.lit(""))
    sized = pages.select(
        F.col(id_column).alias("id"), F.col(url_column).alias("url"), payload.alias("payload"), F.octet_length(payload).alias("bytes"), F.sha2(payload, 256).alias("digest")
    )
    first = (
        sized.where(F.col("bytes") >= LEAST_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "first")
    )
    records = sized.join(first, "digest", "left").withColumn("revisit", F.coalesce(F.col("id") != F.col("first"), F.lit(False)))
    # A revisit keeps the response's head, which states the payload's size, and leaves out the payload.
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), line("Content-Length", F.col("bytes").cast("string")), F.lit("\r\n"))
    content = F.concat(head, F.when(F.col("revisit"), "").otherwise(F.col("payload")))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), one_line(F.col("id")), F.lit(">"))),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", one_line(F.col("url"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(
            F.col("revisit"),
            F.concat(line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">"))), line("WARC-Profile", F.lit(_REVISIT))),
        ).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(content).cast("string")),
        F.lit("\r\n"),
        content,
    )
    # Two line ends close a record, so Spark's text writer can write archives.
    records.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


@dataclass
class Files(InputPartition):
    paths: list[str]


def _storage(path: str) -> tuple[FileSystem, str]:
    """The file system and folder of a path, also in the spellings that Hadoop has for S3."""
    return FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", path))


class ArchiveReader(DataSourceReader):
    """Reads records in files of one folder; equality and membership tests on header columns are checked before payloads."""

    HEADERS = {
        "record_type": "warc-type",
        "record_id": "warc-record-id",
        "date": "warc-date",
        "target_uri": "warc-target-uri",
        "payload_digest": "warc-payload-digest",
        "refers_to": "warc-refers-to",
    }

    def __init__(self, options: dict[str, str]) -> None:
        self.path = options["path"]
        self.payload = options.get("payload", "keep")
        if self.payload not in ("keep", "verify", "skip"):
            raise ValueError(f"payload is keep, verify or skip, not {self.payload}")
        self.tests: list[tuple[str, set]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for test in filters:
            name = test.attribute[0] if isinstance(test, (EqualTo, In)) else None
            if name in self.HEADERS:
                self.tests.append((name, {test.value} if isinstance(test, EqualTo) else set(test.value)))
            else:
                yield test

    def partitions(self) -> list[Files]:
        store, folder = _storage(self.path)
        files = [f for f in store.get_file_info(FileSelector(folder, recursive=True)) if f.type == FileType.File and not f.base_name.startswith(("_", "."))]
        groups, size = [Files([])], 0
        for file in sorted(files, key=lambda f: f.path):
            if groups[-1].paths and size + file.size > PARTITION_BYTES:
                groups.append(Files([]))
                size = 0
            groups[-1].paths.append(file.path)
            size += file.size
        return groups

    def read(self, partition: Files) -> Iterator[tuple]:
        store, _ = _storage(self.path)
        for path in partition.paths:
            with store.open_input_stream(path) as stream:
                yield from self._records(io.BufferedReader(stream, 1 << 16))

    def _records(self, stream: io.BufferedReader) -> Iterator[tuple]:
        while first := stream.readline():
            if not first.strip():
                continue
            if not first.startswith(b"WARC/"):
                raise ValueError(f"no WARC record begins with {first[:40]!r}")
            headers, _ = _headers(stream)
            length = int(headers["content-length"])
            row = {column: headers.get(name) for column, name in self.HEADERS.items()}
            for column in ("record_id", "refers_to"):
                row[column] = row[column] and row[column].strip("<>")
            if any(row[column] not in values for column, values in self.tests):
                _skip(stream, length)
                continue
            inner: dict[str, str] = {}
            if headers.get("content-type", "").startswith("application/http"):
                stream_line = stream.readline()
                inner, used = _headers(stream)
                length -= used + len(stream_line)
            size, payload = int(inner.get("content-length", length)), None
            if self.payload == "skip" or row["record_type"] == "revisit":
                _skip(stream, length)
            else:
                payload = stream.read(length)
                if self.payload == "verify":
                    size, found = len(payload), f"sha256:{hashlib.sha256(payload).hexdigest()}"
                    if row["payload_digest"] != found:
                        raise ValueError(f"the payload of {row['record_id']} does not match its digest")
                    payload = None
            yield (*(row[column] for column in self.HEADERS), size, payload)


def _headers(stream: io.BufferedReader) -> tuple[dict[str, str], int]:
    """Header fields by lower-case name up to the empty line, and the bytes read; bytes that aren't UTF-8 show as U+FFFD."""
    found, used = {}, 0
    while line := stream.readline():
        used += len(line)
        if not line.strip():
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found, used


def _skip(stream: io.BufferedReader, length: int) -> None:
    while length > 0 and (part := stream.read(min(length, _SKIP_BYTES))):
        length -= len(part)


class ArchiveSource(DataSource):
    """``spark.read.format("warc")``; option ``payload``: ``keep``, ``verify`` (check digests, return none) or ``skip``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{column} string" for column in ArchiveReader.HEADERS) + ", payload_bytes long, payload binary"

    def reader(self, schema) -> ArchiveReader:
        return ArchiveReader(self.options)


def read_archive(spark: SparkSession, path: str, payload: str = "keep") -> DataFrame:
    """The records under ``path``, one row each; an archive without records gives none.

    Revisits have no payload of their own; ``refers_to`` names the record that
    has it.  Filters on header columns skip payloads if the session has
    ``spark.sql.python.filterPushdown.enabled`` on, as this sets it.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(ArchiveSource)
    return spark.read.format("warc").option("payload", payload).load(path)


def archive_summary(records: DataFrame) -> DataFrame:
    """One row per archived page: size and digest of its payload, and which page it refers to."""

    def page(column: str) -> Column:
        return F.regexp_extract(column, r"^urn:page:(-?\d+)$", 1).try_cast("long")

    return records.select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        F.regexp_replace("payload_digest", "^sha256:", "").alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )
