"""Web archive (WARC) files as a Spark data source, and archiving of pages without repeated payloads.

Files are read in parallel. A record's header is parsed first; if the query's filters on header columns
rule the record out, its payload is neither decompressed nor read. Files written here hold one gzip
member for each record, whose extra field gives the member's size, so a reader can step over it. Other
WARC files, plain or with one gzip member for each record, are read as well.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from cellflow.session import read_table, scratch_path, stored

#: Header fields by column. Filters on these columns are applied before a payload is touched.
HEADERS = {"record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri",
           "date": "warc-date", "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to"}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload_length long, payload binary"
_ARROW = pa.schema([*((c, pa.string()) for c in HEADERS), ("payload_length", pa.int64()), ("payload", pa.binary())])

#: A task starts another file beyond this size, and small files are read together up to it.
FILE_BYTES = 128 << 20
_CHUNK = 64 << 10
_BATCH_BYTES = 8 << 20
_END = b"\r\n\r\n"
#: Gzip header with an extra field "SL", the member's own size as an unsigned 64-bit integer.
_MEMBER = struct.Struct("<4sIBBH2sHQ")


@dataclass
class Files(InputPartition):
    paths: list[tuple[str, int]]


@dataclass
class Written(WriterCommitMessage):
    paths: list[str]


def _member(record: bytes) -> bytes:
    squeeze = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = squeeze.compress(record) + squeeze.flush()
    head = _MEMBER.pack(b"\x1f\x8b\x08\x04", 0, 0, 255, 12, b"SL", 8, _MEMBER.size + len(body) + 8)
    return head + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _inflated(source: pa.NativeFile, at: int, first: bytes, wanted) -> tuple[dict[str, str], bytes | None, int]:
    """Fields, block (None if unwanted) and end of the record in the gzip member at a place."""
    inflate = zlib.decompressobj(31)
    data, read = bytearray(inflate.decompress(first, 4096)), len(first)
    known = _MEMBER.unpack_from(first)[-1] if first[3:4] == b"\x04" and first[12:14] == b"SL" else None
    fields, start = None, 0
    while True:
        if fields is None and (start := data.find(_END)) >= 0:
            fields, start = _fields(bytes(data[:start])), start + len(_END)
            if known and not wanted(fields):
                return fields, None, at + known
        if inflate.eof:
            break
        more = inflate.unconsumed_tail
        if not more:
            more = source.read_at(_CHUNK, at + read)
            read += len(more)
            if not more:
                raise ValueError(f"the archive ends within the record at byte {at}")
        data += inflate.decompress(more, 4096 if fields is None else 0)
    if fields is None:
        raise ValueError(f"no record header at byte {at}")
    length = int(fields["content-length"])
    if len(data) > start + length + len(_END):
        raise ValueError(f"more than one record in the gzip member at byte {at}")
    block = bytes(data[start:start + length]) if wanted(fields) else None
    return fields, block, at + read - len(inflate.unused_data)


def _plain(source: pa.NativeFile, at: int, first: bytes, wanted) -> tuple[dict[str, str], bytes | None, int]:
    data = first
    while (end := data.find(_END)) < 0:
        more = source.read_at(_CHUNK, at + len(data))
        if not more:
            raise ValueError(f"no record header at byte {at}")
        data += more
    fields, start = _fields(data[:end]), at + end + len(_END)
    length = int(fields["content-length"])
    block = source.read_at(length, start) if wanted(fields) else None
    return fields, block, start + length + len(_END)


def read_records(source: pa.NativeFile, size: int, wanted) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record whose fields ``wanted`` accepts."""
    at = 0
    while at < size:
        first = source.read_at(_CHUNK, at)
        parse = _inflated if first.startswith(b"\x1f\x8b") else _plain
        fields, block, at = parse(source, at, first, wanted)
        if block is not None:
            yield fields, block


def _row(fields: dict[str, str], block: bytes) -> tuple:
    length = len(block)
    if "application/http" in fields.get("content-type", ""):
        head, _, block = block.partition(_END)
        length = int(_fields(head).get("content-length", len(block)))
    return (*(fields.get(h) for h in HEADERS.values()), length, block)


class WarcReader(DataSourceReader):
    def __init__(self, path: str):
        self.path = path
        self.accepted: list[tuple[str, frozenset]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            if isinstance(f, EqualTo | In) and f.attribute[0] in HEADERS:
                values = f.value if isinstance(f, In) else [f.value]
                self.accepted.append((HEADERS[f.attribute[0]], frozenset(values)))
            else:
                yield f

    def partitions(self) -> list[Files]:
        store, path = fs.FileSystem.from_uri(self.path)
        found = store.get_file_info(fs.FileSelector(path, recursive=True))
        groups, room = [], 0
        for f in sorted((f for f in found if f.is_file and f.base_name[0] not in "._"), key=lambda f: f.path):
            if not groups or f.size > room:
                groups.append(Files([]))
                room = FILE_BYTES
            groups[-1].paths.append((f.path, f.size))
            room -= f.size
        return groups or [Files([])]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(self.path)
        rows, size = [], 0
        for path, length in partition.paths:
            with store.open_input_file(path) as source:
                for fields, block in read_records(
                        source, length, lambda f: all(f.get(h) in values for h, values in self.accepted)):
                    rows.append(_row(fields, block))
                    size += len(block) + 500
                    if size > _BATCH_BYTES:
                        yield self._batch(rows)
                        rows, size = [], 0
        if rows:
            yield self._batch(rows)

    @staticmethod
    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _ARROW.types,
                                                                         strict=True)], schema=_ARROW)


class WarcWriter(DataSourceArrowWriter):
    """Writes hidden files, which only the commit of the whole job makes visible."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, folder = fs.FileSystem.from_uri(self.path)
        store.create_dir(folder, recursive=True)
        paths: list[str] = []
        out = None
        for batch in iterator:
            columns = [batch.column(c) for c in (*HEADERS, "payload_length", "payload")]
            for i in range(batch.num_rows):
                if out is None:
                    paths.append(f"{folder}/.{uuid.uuid4().hex}.warc.gz")
                    out = store.open_output_stream(paths[-1], compression=None)
                out.write(_member(self._record(*(c[i].as_py() for c in columns))))
                if out.tell() > FILE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        return Written(paths)

    @staticmethod
    def _record(*row) -> bytes:
        headers, length, payload = dict(zip(HEADERS.values(), row[:-2], strict=True)), row[-2], row[-1]
        kind = "request" if headers["warc-type"] == "request" else "response"
        block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n"
        block = block.encode() + (payload or b"")
        lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
        head = "\r\n".join(["WARC/1.1", *(" ".join(line.splitlines()) for line in lines),
                            f"Content-Type: application/http; msgtype={kind}", f"Content-Length: {len(block)}"])
        return head.encode() + _END + block + _END

    def commit(self, messages: list[Written | None]) -> None:
        store, _ = fs.FileSystem.from_uri(self.path)
        for path in (p for m in messages if m for p in m.paths):
            folder, _, name = path.rpartition("/")
            store.move(path, f"{folder}/{name[1:]}")

    def abort(self, messages: list[Written | None]) -> None:
        store, _ = fs.FileSystem.from_uri(self.path)
        for path in (p for m in messages if m for p in m.paths):
            store.delete_file(path)


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(folder)`` and ``df.write.format("warc").mode("append").save(folder)``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"])

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to a folder; use mode append")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` known to a session and let its filters reach the reader."""
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def archive_pages(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write each page as a WARC record, and each payload of ``least_bytes`` or more only once.

    Takes ``page_id``, ``url`` and ``html``; other columns are ignored and null html counts as empty. Of
    the pages with equal payloads, the one with the smallest id becomes a response; the others become
    revisit records that refer to it and carry no payload.
    """
    digest = F.sha1("payload")
    records = pages.select("page_id", "url", F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
                           .alias("payload")).withColumn("digest", digest)
    first = stored(records.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("pages"))
                   .where("pages > 1").select("digest", "first"), "digests")
    repeated = F.coalesce(F.col("page_id") != F.col("first"), F.lit(False))
    revisit = repeated & (F.octet_length("payload") >= least_bytes)
    (records.join(first, "digest", "left").select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        _record_name(F.col("page_id")).alias("record_id"), F.col("url").alias("target_uri"),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        F.concat(F.lit("sha1:"), _base32(F.col("digest"))).alias("payload_digest"),
        F.when(revisit, _record_name(F.col("first"))).alias("refers_to"),
        F.octet_length("payload").cast("long").alias("payload_length"),
        F.when(~revisit, F.col("payload")).alias("payload"))
     .write.format("warc").mode("append").save(path))


def _record_name(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def _page_id(record_name: str) -> Column:
    return F.regexp_extract(record_name, ":([0-9-]+)>", 1).cast("long")


def _base32(digest: Column) -> Column:
    """A hexadecimal SHA-1 digest in base 32: five hexadecimal digits make four of base 32."""
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def run_page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in the work folder and list what the archives hold, page by page."""
    register(spark)
    path = scratch_path(spark, "archive")
    archive_pages(read_table(spark, data_dir, "pages"), path)
    return spark.read.format("warc").load(path).select(
        _page_id("record_id").alias("page_id"),
        F.when(F.col("record_type") == "response", F.octet_length("payload")).otherwise(F.col("payload_length"))
        .cast("long").alias("payload_bytes"),
        F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"), "record_type",
        F.when(F.col("refers_to").isNotNull(), _page_id("refers_to")).alias("refers_to"))
