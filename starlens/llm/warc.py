"""Web archives: a writer that stores equal pages once, and a Spark data
source that reads records by their headers.

``spark.read.format("warc").option("path", folder)`` gives one row a record.
Conditions on the header columns are checked as soon as a record's header is
parsed; payloads of records that fail them, and all payloads with
``option("payload", "false")``, are skipped over without being read.

Each record is a gzip member of its own, as usual for archives, with its length
in the member's extra field. Plain ``.warc`` files can be read too.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull, StringStartsWith)

from starlens.llm.texts import read_table, staged, text_slices
from starlens.session import fresh_path

# Columns and the header fields they come from.
HEADERS = {"record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri",
           "date": "warc-date", "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + ", payload_bytes long, payload binary"
PUSHDOWN = "spark.sql.python.filterPushdown.enabled"


@dataclass
class ArchiveFile(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.with_payload = options.get("payload", "true").lower() == "true"
        self.conditions: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for condition in filters:
            if isinstance(condition, (EqualTo, In, IsNotNull, StringStartsWith)) and condition.attribute[0] in HEADERS:
                self.conditions.append(condition)
            else:
                yield condition

    def partitions(self) -> list[ArchiveFile]:
        store, base = fs.FileSystem.from_uri(self.path)
        found = store.get_file_info(fs.FileSelector(base, allow_not_found=True))
        return [ArchiveFile(f"{self.path}/{f.base_name}") for f in found if f.base_name.endswith((".warc", ".warc.gz"))]

    def wanted(self, header: dict[str, str]) -> bool:
        for condition in self.conditions:
            value = header.get(HEADERS[condition.attribute[0]])
            if value is None:
                return False
            if isinstance(condition, StringStartsWith) and not value.startswith(condition.value):
                return False
            if isinstance(condition, EqualTo) and value != condition.value:
                return False
            if isinstance(condition, In) and value not in condition.value:
                return False
        return True

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        if partition is None or not getattr(partition, "path", None):
            return  # an empty folder has no partitions
        store, place = fs.FileSystem.from_uri(partition.path)
        rows: list[tuple] = []
        held = 0
        with store.open_input_file(place) as file:
            for header, start, length in records(file):
                if not self.wanted(header):
                    continue
                payload = None
                if self.with_payload and header["warc-type"] != "revisit":
                    payload = block(file, start, length).partition(b"\r\n\r\n")[2]
                    if header.get("warc-payload-digest") != f"sha1:{digest(payload)}":
                        raise ValueError(f"damaged payload of {header.get('warc-record-id')} in {partition.path}")
                rows.append((*(header.get(field) for field in HEADERS.values()),
                             int(header.get("x-payload-length", 0)), payload))
                held += len(payload or b"") + 200
                if held > 8 << 20:
                    yield record_batch(rows)
                    rows, held = [], 0
        if rows:
            yield record_batch(rows)


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(dict(self.options))


def record_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string()] * len(HEADERS) + [pa.int64(), pa.binary()]
    return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                           names=[*HEADERS, "payload_bytes", "payload"])


# The head of a gzip member: magic, flags (extra field), time, system, size of
# the extra field, its name and size, and in it the lengths packed and unpacked.
MEMBER = struct.Struct("<4sIHH2sHII")


def packed_record(record: bytes) -> bytes:
    body = zlib.compress(record, level=1, wbits=-15)
    head = MEMBER.pack(b"\x1f\x8b\x08\x04", 0, 0xFF00, 12, b"SL", 8, MEMBER.size + len(body) + 8, len(record))
    return head + body + struct.pack("<II", zlib.crc32(record), len(record))


def records(file: pa.NativeFile) -> Iterator[tuple[dict[str, str], int, int]]:
    """Header, offset and length of each record, or of the block after its
    header in a plain file. Only headers are unpacked and parsed; the caller may
    move the file's position in between."""
    at, size = 0, file.size()
    while at < size:
        file.seek(at)
        head, length, unpack = file.read(1024), None, None
        if head[:2] == b"\x1f\x8b":
            *_, name, _, length, _ = MEMBER.unpack(head[:MEMBER.size])
            if name != b"SL":
                raise ValueError("a packed record doesn't state its length")
            unpack = zlib.decompressobj(wbits=-15).decompress
            head = unpack(head[MEMBER.size:])
        while b"\r\n\r\n" not in head:
            more = file.read(1024)
            if not more:
                raise ValueError("a record header has no end")
            head += unpack(more) if unpack else more
        head = head[:head.index(b"\r\n\r\n")]
        lines = head.decode("utf-8").split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError("not a WARC record")
        header = {name.lower(): value.strip() for name, _, value in (x.partition(":") for x in lines[1:])}
        if length:
            yield header, at, length
            at += length
        else:
            length = int(header["content-length"])
            yield header, at + len(head) + 4, length
            at += len(head) + 4 + length + 4


def block(file: pa.NativeFile, start: int, length: int) -> bytes:
    """What follows a record's header."""
    file.seek(start)
    data = file.read(length)
    if data[:2] == b"\x1f\x8b":
        return zlib.decompress(data, wbits=31).partition(b"\r\n\r\n")[2][:-4]
    return data


def digest(payload: bytes) -> str:
    """SHA-1 in base32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record without the payload."""
    block = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             b"Content-Length: %d\r\n\r\n" % len(payload))
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}",
             f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}",
             f"WARC-Payload-Digest: sha1:{digest(payload)}", f"X-Payload-Length: {len(payload)}",
             "Content-Type: application/http; msgtype=response"]
    if refers_to is None:
        block += payload
    else:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines.append(f"Content-Length: {len(block)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0,
                   date: str = "2000-01-01T00:00:00Z") -> int:
    """Write one record a page to ``folder`` and return their number.

    Of pages with equal payloads of at least ``least_bytes``, that with the
    smallest ``page_id`` holds the payload and the others refer to it. Null
    html is an empty payload, a null url an empty address. Rows that repeat
    both page and payload are all responses. Further columns are ignored; an
    empty table writes no file. A task writes under a name of its own and then
    renames, so a repeated attempt replaces the file instead of adding one.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    clean = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         html.alias("html"))
    prints = staged(clean.where(F.octet_length("html") >= least_bytes)
                    .select("page_id", F.unhex(F.sha1("html")).alias("digest")), "page-prints")
    first = staged(prints.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
                   .where("n > 1").drop("n"), "page-originals")
    revisits = (prints.join(first, "digest").where("page_id != refers_to")
                .groupBy(F.col("page_id").alias("revisit_id"), F.col("digest").alias("revisit_digest"))
                .agg(F.min("refers_to").alias("refers_to")))
    planned = clean.join(
        revisits, (F.col("page_id") == F.col("revisit_id"))
        & (F.unhex(F.sha1("html")) == F.col("revisit_digest")), "left").select("page_id", "url", "html", "refers_to")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        temporary = f"{base}/{uuid.uuid4().hex}.part"
        out, count = None, 0
        for batch in text_slices(batches, column="html"):
            if out is None:
                store.create_dir(base, recursive=True)
                out = store.open_output_stream(temporary)
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                out.write(packed_record(format_record(*row, date)))
                count += 1
        if out is not None:
            out.close()
            store.move(temporary, f"{base}/pages-{TaskContext.get().partitionId():06d}.warc.gz")
            yield pa.record_batch([pa.array([count], pa.int64())], names=["records"])

    return planned.mapInArrow(run, "records long").agg(F.coalesce(F.sum("records"), F.lit(0))).first()[0]


def read_archives(spark: SparkSession, folder: str, payload: bool = True) -> DataFrame:
    """The records under ``folder``. Turns on filter pushdown for Python data
    sources in the session, which the source relies on."""
    spark.conf.set(PUSHDOWN, "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("path", folder).option("payload", str(payload).lower()).load()


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back, and tell how each is kept."""
    archive = fresh_path(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), archive)
    page = r"<urn:page:(-?\d+)>"
    return read_archives(spark, archive).select(
        F.regexp_extract("record_id", page, 1).cast("long").alias("page_id"), "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"), "record_type",
        F.regexp_extract("refers_to", page, 1).cast("long").alias("refers_to"))
