"""WARC archives as a Spark data source.

Records are written one gzip member each, with the member's compressed and full
size in its ``sl`` extra field, as the WARC standard suggests. A reader thus
takes a record's headers first, and steps over the rest of it when a filter on
the headers rules it out. Archives without that field are read as well, then each
record is decompressed to find the next.

Spark hands filters to Python sources only with the session setting
``spark.sql.python.filterPushdown.enabled``; :func:`read_archive` turns it on.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    In,
    InputPartition,
    IsNotNull,
    WriterCommitMessage,
)

from daybook.sources.workspace import stage

#: A payload that came before is written as a revisit from this size on.
REVISIT_BYTES = 1000

SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, payload_digest string,"
    " refers_to string, payload_bytes long, payload binary"
)

#: Columns that a record's headers alone decide, with the header of each.
HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}

_CHUNK = 1 << 16
_BREAKS = re.compile(r"[\x00-\x1f\x7f]+")


def _member(record: bytes) -> bytes:
    """One gzip member with its own and the record's size in the ``sl`` extra field."""
    packer = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = packer.compress(record) + packer.flush()
    size = 24 + len(body) + 8
    sizes = struct.pack("<HHHII", 12, 0x6C73, 8, size, len(record) & 0xFFFFFFFF)
    return b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff" + sizes + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def _record(row: dict, date: str) -> bytes:
    """A record's bytes: WARC headers, HTTP headers, and the payload unless it is a revisit."""
    revisit = row["record_type"] == "revisit"
    http = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {row['payload_bytes']}\r\n\r\n"
    ).encode()
    body = http if revisit else http + (row["payload"] or b"")
    headers = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": row["target_uri"],
        "WARC-Payload-Digest": f"sha1:{row['payload_digest']}",
        "WARC-Refers-To": row["refers_to"] and f"<{row['refers_to']}>",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(body)),
    }
    lines = [f"{name}: {_BREAKS.sub(' ', value)}" for name, value in headers.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + body + b"\r\n\r\n"


@dataclass
class Written(WriterCommitMessage):
    """The file that one task wrote."""

    name: str


class WarcWriter(DataSourceArrowWriter):
    """Each task writes a file under ``_staged``; the commit moves only those of finished tasks up."""

    def __init__(self, folder: str):
        self.folder = folder
        self.staged = f"_staged-{uuid.uuid4().hex}"
        self.date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator) -> Written:
        system, inner = fs.FileSystem.from_uri(self.folder)
        system.create_dir(f"{inner}/{self.staged}", recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with system.open_output_stream(f"{inner}/{self.staged}/{name}", compression=None, buffer_size=1 << 20) as file:
            for batch in iterator:
                columns = [batch.column(name) for name in batch.schema.names]
                for i in range(batch.num_rows):
                    row = {name: column[i].as_py() for name, column in zip(batch.schema.names, columns)}
                    file.write(_member(_record(row, self.date)))
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        system, inner = fs.FileSystem.from_uri(self.folder)
        for message in filter(None, messages):
            system.move(f"{inner}/{self.staged}/{message.name}", f"{inner}/{message.name}")


@dataclass
class WarcFile(InputPartition):
    """One archive, the share of a task."""

    path: str


def _parse(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _plain(column: str, value: str | None) -> str | None:
    if value is None:
        return None
    if column == "payload_digest":
        return value.partition(":")[2]
    return value.strip("<>") if column in ("record_id", "refers_to") else value


class _Input:
    """A file's bytes with a look ahead."""

    def __init__(self, file):
        self.file, self.held = file, b""

    def peek(self, n: int) -> bytes:
        while len(self.held) < n and (more := self.file.read(max(_CHUNK, n - len(self.held)))):
            self.held += more
        return self.held[:n]

    def skip(self, n: int) -> None:
        if n > len(self.held):
            self.file.seek(self.file.tell() + n - len(self.held))
        self.held = self.held[n:]


def _records(file, wanted):
    """Headers and body of each record whose headers are ``wanted``, from an archive with or without gzip."""
    source = _Input(file)
    while start := source.peek(24):
        if start[:2] != b"\x1f\x8b":
            size = 4096
            while b"\r\n\r\n" not in (head := source.peek(size)) and len(head) == size:
                size *= 2
            headers = _parse(head := head.partition(b"\r\n\r\n")[0])
            source.skip(len(head) + 4)
            length = int(headers["content-length"])
            if wanted(headers):
                yield headers, source.peek(length)
            source.skip(length + 4)
            continue
        sized = start[3] == 4 and start[12:14] == b"sl"
        unpack = zlib.decompressobj(31)
        if sized:
            size = struct.unpack("<I", start[16:20])[0]
            seen = min(size, 4096)
            text = unpack.decompress(source.peek(seen))
            while b"\r\n\r\n" not in text and seen < size:
                more = min(size, 2 * seen)
                text += unpack.decompress(source.peek(more)[seen:])
                seen = more
            headers = _parse(text.partition(b"\r\n\r\n")[0])
            take = wanted(headers)
            if take:
                text += unpack.decompress(source.peek(size)[seen:])
            source.skip(size)
        else:
            text = b""
            while not unpack.eof and (more := source.peek(_CHUNK)):
                text += unpack.decompress(more)
                source.skip(len(more) - len(unpack.unused_data))
            headers = _parse(text.partition(b"\r\n\r\n")[0])
            take = wanted(headers)
        if take:
            body = text.partition(b"\r\n\r\n")[2]
            yield headers, body[: int(headers["content-length"])]


class WarcReader(DataSourceReader):
    """Plans a task per archive and tests filters on headers before it takes a payload."""

    def __init__(self, folder: str):
        self.folder = folder
        self.allowed: list[tuple[str, frozenset]] = []
        self.present: list[str] = []

    def pushFilters(self, filters):
        for condition in filters:
            column = condition.attribute[0] if hasattr(condition, "attribute") else None
            if column in HEADERS and isinstance(condition, EqualTo):
                self.allowed.append((column, frozenset([condition.value])))
            elif column in HEADERS and isinstance(condition, In):
                self.allowed.append((column, frozenset(condition.value)))
            elif column in HEADERS and isinstance(condition, IsNotNull):
                self.present.append(column)
            else:
                yield condition

    def partitions(self) -> list[WarcFile]:
        system, inner = fs.FileSystem.from_uri(self.folder)
        found = system.get_file_info(fs.FileSelector(inner, allow_not_found=True))
        names = sorted(x.base_name for x in found if x.is_file and x.base_name.endswith((".warc", ".warc.gz")))
        return [WarcFile(f"{self.folder}/{name}") for name in names] or [WarcFile("")]

    def read(self, partition: WarcFile):
        if not partition.path:
            return

        def wanted(headers: dict[str, str]) -> bool:
            value = lambda column: _plain(column, headers.get(HEADERS[column]))
            return all(value(c) in values for c, values in self.allowed) and all(
                value(c) is not None for c in self.present
            )

        system, inner = fs.FileSystem.from_uri(partition.path)
        names = [*HEADERS, "payload_bytes", "payload"]
        kinds = [*[pa.string()] * len(HEADERS), pa.int64(), pa.binary()]
        rows: list[tuple] = []
        held = 0
        batch = lambda: pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
        with system.open_input_file(inner) as file:
            for headers, body in _records(file, wanted):
                http, payload = {}, body
                if headers.get("content-type", "").startswith("application/http"):
                    head, _, payload = body.partition(b"\r\n\r\n")
                    http = _parse(head)
                revisit = headers.get("warc-type") == "revisit"
                size = int(http.get("content-length", 0)) if revisit else len(payload)
                plain = (_plain(c, headers.get(h)) for c, h in HEADERS.items())
                rows.append((*plain, size, None if revisit else payload))
                held += len(payload)
                if held > 8 << 20 or len(rows) == 10_000:
                    yield batch()
                    rows, held = [], 0
        if rows:
            yield batch()


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)`` and ``df.write.format("warc").save(folder)``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"].rstrip("/"))

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"].rstrip("/"))


def archive_records(pages: DataFrame) -> DataFrame:
    """The record of each page (``page_id, url, html``): a response, or a revisit of an equal payload.

    Of pages with equal payloads of at least :data:`REVISIT_BYTES` bytes, the one
    with the largest ``page_id`` is the response; if it comes in several equal
    rows, each of them is one. A null ``html`` is an empty payload. Pages with a
    null ``page_id`` are responses and nothing refers to them.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    pages = pages.withColumn("payload_bytes", F.octet_length("payload").cast("long"))
    pages = pages.withColumn("payload_digest", F.sha1("payload"))
    copied = (
        pages.filter((F.col("payload_bytes") >= REVISIT_BYTES) & F.col("page_id").isNotNull())
        .groupBy("payload_digest", "payload_bytes")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    # Staged, its size is known before the join: few copies are broadcast and no payload is shuffled.
    joined = pages.join(stage(copied, "copied"), ["payload_digest", "payload_bytes"], "left")
    revisit = F.coalesce(F.col("page_id") < F.col("original"), F.lit(False))
    name = lambda column: F.concat(F.lit("urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")))
    return joined.select(
        name("page_id").alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.lit(None).cast("string").alias("date"),
        "payload_digest",
        F.when(revisit, name("original")).alias("refers_to"),
        "payload_bytes",
        F.when(~revisit, F.col("payload")).alias("payload"),
    )


def write_archive(pages: DataFrame, folder: str) -> None:
    """Writes a record per page as gzipped archives under ``folder``."""
    pages.sparkSession.dataSource.register(WarcSource)
    archive_records(pages).write.format("warc").mode("append").save(folder)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in ``folder``, with the columns of :data:`SCHEMA`."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").load(folder)


def page_records(records: DataFrame) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` of records read back.

    A response's size and digest come from its payload, a revisit's from its headers.
    """
    page = lambda column: F.try_to_number(F.substring_index(column, ":", -1), F.lit("9" * 19)).cast("long")
    return records.select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        F.when(F.col("payload").isNotNull(), F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )
