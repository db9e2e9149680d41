"""Web archives (WARC) as a Spark data source.

An archive is a file of gzip members, one record each. Reading is splittable:
a file is cut into byte ranges, a task looks for gzip's magic bytes in its
range, takes those that decode to a record's header as members, and owns the
records that start inside its range, however far they reach beyond it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

RANGE_BYTES = 32 << 20
BATCH_BYTES = 8 << 20
SUFFIX = ".warc.gz"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)
_ARROW = pa.schema(
    [(name, pa.string()) for name in ("record_id", "record_type", "target_uri", "refers_to", "payload_digest")]
    + [("payload_bytes", pa.int64()), ("payload", pa.binary())]
)
_MAGIC = b"\x1f\x8b\x08"
_STEP = 1 << 16
_UNSAFE = re.compile(r"[\x00-\x20\x7f<>]")


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _in_header(uri: str) -> str:
    """``uri`` without characters that would end its header line."""
    return _UNSAFE.sub(lambda c: f"%{ord(c[0]):02X}", uri)


def encode_record(record_id: str, uri: str | None, refers_to: str | None, payload: bytes, date: str) -> bytes:
    """One gzip member: the record of an HTTP response that brought
    ``payload``. A revisit names the record that holds the same payload and
    has none itself; its HTTP header still states the full length."""
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{_in_header(record_id)}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{base32_sha1(payload)}",
        "Content-Type: application/http;msgtype=response",
    ]
    if uri is not None:
        lines.append(f"WARC-Target-URI: {_in_header(uri)}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{_in_header(refers_to)}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines.append(f"Content-Length: {len(block)}\r\n\r\n")
    packer = zlib.compressobj(wbits=31)
    header = "\r\n".join(lines).encode("utf-8", "replace")
    return packer.compress(header) + packer.compress(block) + packer.compress(b"\r\n\r\n") + packer.flush()


def _fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name; the first of repeated ones counts."""
    found: dict[str, str] = {}
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        name, colon, value = line.partition(":")
        if colon:
            found.setdefault(name.strip().lower(), value.strip())
    return found


def decode_record(member: bytes) -> tuple | None:
    """A row of ``SCHEMA``, or None if ``member`` is no whole record."""
    head, gap, rest = member.partition(b"\r\n\r\n")
    fields = _fields(head)
    length = fields.get("content-length", "")
    if not gap or not length.isascii() or not length.isdigit() or int(length) > len(rest):
        return None
    payload, size = rest[: int(length)], None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        size = _fields(http).get("content-length")
    kind = fields.get("warc-type")
    stated = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    revisit = kind == "revisit"
    return (
        fields.get("warc-record-id", "").strip("<>") or None,
        kind,
        fields.get("warc-target-uri"),
        fields.get("warc-refers-to", "").strip("<>") or None,
        stated if revisit else base32_sha1(payload),
        (int(size) if size and size.isascii() and size.isdigit() else None) if revisit else len(payload),
        payload,
    )


def _gunzip(source, data: bytes, at: int, beyond: int) -> tuple[bytes, int] | None:
    """The record whose gzip member starts at ``data[at]`` and the member's
    end, or None if none does. ``beyond`` is where ``data`` ends in the file,
    from which the rest of the last member is read."""
    unpacker, parts, end = zlib.decompressobj(wbits=31), [], at
    try:
        while not unpacker.eof:
            if end < len(data):
                piece = data[end : end + _STEP]
            else:
                source.seek(beyond + end - len(data))
                piece = source.read(_STEP)
            if not piece:
                return None
            parts.append(unpacker.decompress(piece))
            end += len(piece)
            if len(parts) == 1 and len(parts[0]) >= 5 and not parts[0].startswith(b"WARC/"):
                return None
    except zlib.error:
        return None
    record = b"".join(parts)
    return (record, end - len(unpacker.unused_data)) if record.startswith(b"WARC/") else None


def read_range(source, start: int, end: int) -> Iterator[tuple]:
    """The records that start in bytes ``start`` to ``end`` of an open archive.

    Bytes that are no member are passed over, so records behind a damaged
    one are found again.
    """
    source.seek(start)
    data = source.read(end - start + len(_MAGIC) - 1)
    at = data.find(_MAGIC)
    while 0 <= at < end - start:
        found = _gunzip(source, data, at, start + len(data))
        record = found and decode_record(found[0])
        if record:
            yield record
        at = data.find(_MAGIC, found[1] if record else at + 1)


@dataclass
class ByteRange(InputPartition):
    path: str
    start: int
    end: int


class WarcReader(DataSourceReader):
    def __init__(self, options):
        self.path = options["path"]
        self.range_bytes = int(options.get("range_bytes", RANGE_BYTES))

    def partitions(self) -> list[InputPartition]:
        store, folder = fs.FileSystem.from_uri(self.path)
        files = store.get_file_info(fs.FileSelector(folder, allow_not_found=True))
        ranges = [
            ByteRange(f.path, start, min(start + self.range_bytes, f.size))
            for f in files
            if f.path.endswith(SUFFIX)
            for start in range(0, f.size, self.range_bytes)
        ]
        return ranges or [ByteRange("", 0, 0)]

    def read(self, partition: ByteRange) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        store, _ = fs.FileSystem.from_uri(self.path)
        with store.open_input_file(partition.path) as source:
            rows, held = [], 0
            for record in read_range(source, partition.start, partition.end):
                rows.append(record)
                held += len(record[-1]) + 500
                if held >= BATCH_BYTES:
                    yield self._batch(rows)
                    rows, held = [], 0
            if rows:
                yield self._batch(rows)

    @staticmethod
    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _ARROW.types)], schema=_ARROW)


@dataclass
class WrittenFile(WriterCommitMessage):
    name: str | None


class WarcWriter(DataSourceArrowWriter):
    """Each task writes one file below ``_temporary``; once all have ended,
    their files move into the folder. What a lost or repeated task left
    stays behind, where readers don't look."""

    def __init__(self, options):
        self.path = options["path"]
        self.date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        store, folder = fs.FileSystem.from_uri(self.path)
        out, name = None, f"{uuid.uuid4().hex}{SUFFIX}"
        for batch in iterator:
            if out is None:
                store.create_dir(f"{folder}/_temporary", recursive=True)
                out = store.open_output_stream(f"{folder}/_temporary/{name}", compression=None)
            for row in zip(*(batch.column(c) for c in ("record_id", "target_uri", "refers_to", "payload"))):
                out.write(encode_record(*(v.as_py() for v in row), self.date))
        if out is None:
            return WrittenFile(None)
        out.close()
        return WrittenFile(name)

    def commit(self, messages: list[WrittenFile | None]) -> None:
        store, folder = fs.FileSystem.from_uri(self.path)
        for message in messages:
            if message and message.name:
                store.move(f"{folder}/_temporary/{message.name}", f"{folder}/{message.name}")


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)`` gives the records of the
    folder's archives; writing takes ``record_id``, ``target_uri``,
    ``refers_to`` and ``payload``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options)


def _page_uri(page_id: str) -> F.Column:
    return F.concat(F.lit("urn:x-page:"), F.coalesce(F.col(page_id).cast("string"), F.lit("")))


def _page_id(uri: str) -> F.Column:
    return F.expr(f"try_cast(substring_index({uri}, ':', -1) as bigint)")


def write_pages(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Writes a record per row of ``pages`` (``page_id``, ``url``, ``html``) to
    archives in ``folder``, which must be a new folder that all executors reach.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    smallest ``page_id`` is stored; the others refer to it. Rows that repeat
    its id are stored as well. A null page is an empty payload, a null URL is
    left out, a null id refers to others but is never referred to. An empty
    table makes no file.
    """
    pages.sparkSession.dataSource.register(WarcSource)
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    keyed = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("key"))
    first = (
        keyed.where(F.octet_length("payload") >= least_bytes)
        .groupBy("key")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    stored = F.col("first").isNull() | F.col("first").eqNullSafe(F.col("page_id"))
    keyed.join(first, "key", "left").select(
        _page_uri("page_id").alias("record_id"),
        F.col("url").alias("target_uri"),
        F.when(~stored, _page_uri("first")).alias("refers_to"),
        "payload",
    ).write.format("warc").mode("append").save(folder)


def read_pages(spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The archives' records with the ids of their pages: ``page_id``, and
    ``stored_page_id`` where another page's record holds the payload."""
    spark.dataSource.register(WarcSource)
    records = spark.read.format("warc").option("range_bytes", range_bytes).load(folder)
    return records.withColumns({"page_id": _page_id("record_id"), "stored_page_id": _page_id("refers_to")})
