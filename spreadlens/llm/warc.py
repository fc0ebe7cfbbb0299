"""WARC archives as a Spark data source: ``spark.read.format("warc")`` and ``df.write.format("warc")``.

Register it once per session with ``register(spark)``. Archives are gzip files with one member
for each record, so a reader can start at any member: a large archive is read by many tasks.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition,
                                    WriterCommitMessage)

from spreadlens.llm.common import staged

MAGIC = b"\x1f\x8b\x08"
MANIFEST = "_committed.json"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, "
               "payload_digest string, payload_bytes bigint, payload binary")
WRITE_COLUMNS = ("record_id", "target_uri", "refers_to", "payload_digest", "payload_bytes", "payload")
#: Bytes read at once, and payload bytes after which a reader hands over a batch.
CHUNK, BATCH_BYTES = 1 << 18, 8 << 20


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, the form that archives use."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(record: dict, date: str) -> bytes:
    """One gzip member: a response with its payload, or a revisit, which has HTTP headers only."""
    revisit = record["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {record['payload_bytes']}\r\n\r\n"
    block = http.encode() + (b"" if revisit else record["payload"] or b"")
    headers = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<{record['record_id']}>",
               "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{record['payload_digest']}",
               "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    if record["target_uri"] is not None:
        headers["WARC-Target-URI"] = quote(record["target_uri"], safe="%/:=&?~#+!$,;'@()*[]")
    if revisit:
        headers |= {"WARC-Refers-To": f"<{record['refers_to']}>", "WARC-Profile": REVISIT_PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def fields(head: bytes) -> dict[str, str]:
    """Header lines by lower-case name."""
    pairs = (line.split(":", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in pairs}


def decode_record(data: bytes) -> dict:
    """A record's columns. The digest and length of a response are taken from its payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    warc = fields(head)
    block = rest[:int(warc.get("content-length", len(rest)))]
    payload, http = block, {}
    if warc.get("content-type", "").startswith("application/http"):
        http_head, _, payload = block.partition(b"\r\n\r\n")
        http = fields(http_head)
    revisit = warc.get("warc-type") == "revisit"
    bare = lambda name: warc[name].strip("<>") if name in warc else None
    return {"record_id": bare("warc-record-id"), "record_type": warc.get("warc-type"),
            "target_uri": warc.get("warc-target-uri"), "refers_to": bare("warc-refers-to"),
            "payload_digest": warc.get("warc-payload-digest", "").removeprefix("sha1:") or None if revisit else digest(payload),
            "payload_bytes": int(http.get("content-length", 0)) if revisit else len(payload),
            "payload": None if revisit else payload}


class Tape:
    """A file from one place on, each byte read once. ``held`` from ``at`` on is what has not been passed."""

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        file.seek(start)
        self.file, self.end, self.held, self.at, self.read = file, end, b"", 0, start

    @property
    def place(self) -> int:
        return self.read - len(self.held) + self.at

    def more(self) -> bytes:
        """Read on: up to ``end`` in large chunks, behind it in small ones. Empty at the end of the file."""
        chunk = self.file.read(min(CHUNK, max(self.end - self.read, CHUNK >> 4)))
        self.held, self.at = self.held[self.at:] + chunk, 0
        self.read += len(chunk)
        return chunk

    def to_magic(self) -> bool:
        """Go to the next bytes that a gzip member may start with; False if there are none before ``end``."""
        while (found := self.held.find(MAGIC, self.at)) < 0:
            self.at = max(self.at, len(self.held) - len(MAGIC) + 1)
            if self.place >= self.end or not self.more():
                return False
        self.at = found
        return self.place < self.end

    def member(self) -> bytes | None:
        """The record in the gzip member here, which is then passed; None if no record is here.

        Bytes that look like a member's start also occur inside compressed data, so the first bytes
        must decode to a WARC version line.
        """
        unpacker, parts, chunk = zlib.decompressobj(31), [], self.held[self.at:self.at + CHUNK]
        used = len(chunk)
        while True:
            try:
                parts.append(unpacker.decompress(chunk))
            except zlib.error:
                return None
            if sum(map(len, parts[:2])) >= 5 and len(parts) <= 2 and not b"".join(parts).startswith(b"WARC/"):
                return None
            if unpacker.eof:
                break
            chunk = self.held[self.at + used:self.at + used + CHUNK] or self.more()
            if not chunk:
                return None
            used += len(chunk)
        data = b"".join(parts)
        if not data.startswith(b"WARC/"):
            return None
        self.at += used - len(unpacker.unused_data)
        return data


def records_from(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """Records whose members start in ``[start, end)``; the last may run past ``end``."""
    tape = Tape(file, start, end)
    while tape.to_magic():
        record = tape.member()
        if record is None:
            tape.at += 1
        else:
            yield record


@dataclass
class ByteRange(InputPartition):
    path: str
    start: int
    end: int


class WarcReader(DataSourceReader):
    """Each task owns the records that start in its byte range of an archive."""

    def __init__(self, options: dict):
        self.path, self.split = options["path"], int(options.get("splitbytes", 32 << 20))

    def partitions(self) -> list[InputPartition]:
        store, root = open_store(self.path)
        names = {info.path: info.size for info in store.get_file_info(fs.FileSelector(root, recursive=True))
                 if info.is_file}
        manifests = [name for name in names if name.endswith(f"/{MANIFEST}")]
        if manifests:
            kept = set()
            for name in manifests:
                with store.open_input_stream(name) as file:
                    kept |= {f"{name.rpartition('/')[0]}/{x}" for x in json.loads(file.read())}
            names = {name: size for name, size in names.items() if name in kept}
        return [ByteRange(name, start, min(start + self.split, size)) for name, size in sorted(names.items())
                if name.endswith(".warc.gz") for start in range(0, size, self.split)] or [ByteRange("", 0, 0)]

    def read(self, partition: ByteRange) -> Iterator[pa.RecordBatch]:
        if partition.end == 0:
            return
        schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
                            ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                            ("payload", pa.binary())])
        store, _ = open_store(self.path)
        rows, size = [], 0
        with store.open_input_file(partition.path) as file:
            for data in records_from(file, partition.start, partition.end):
                rows.append(decode_record(data))
                size += len(data)
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


@dataclass
class Written(WriterCommitMessage):
    name: str


class WarcWriter(DataSourceArrowWriter):
    """Each task attempt writes a file of its own; the manifest names those of finished tasks.

    A file that a lost executor left half written is thus never read.
    """

    def __init__(self, options: dict):
        self.path, self.date = options["path"], options.get("date", "1970-01-01T00:00:00Z")

    def write(self, batches: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        store, root = open_store(self.path)
        store.create_dir(root)
        name = f"part-{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(f"{root}/{name}", compression=None) as file:
            for batch in batches:
                for at in range(0, batch.num_rows, 64):
                    for record in batch.slice(at, 64).to_pylist():
                        file.write(encode_record(record, self.date))
        return Written(name)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        store, root = open_store(self.path)
        with store.open_output_stream(f"{root}/{MANIFEST}") as file:
            file.write(json.dumps([m.name for m in messages if m]).encode())


class WarcSource(DataSource):
    """Options: ``path``; ``splitBytes`` for reading; ``date``, the capture time, for writing."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return READ_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(dict(self.options))

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        return WarcWriter(dict(self.options))


def register(spark: SparkSession) -> None:
    spark.dataSource.register(WarcSource)


def archive_records(pages: DataFrame, key: str, url: str, body: str, id_prefix: str = "urn:page:") -> DataFrame:
    """The columns that the writer takes, one row per page.

    A null body is an empty payload. Of pages with equal payloads the one with the smallest key
    keeps it and the others refer to that one. Pages without a key get a random ``urn:uuid:`` as
    record id, and keep a payload only if no page with a key has it. Only digests and keys are
    grouped; Spark can split the join that brings the result back to the pages where one payload
    is very common.
    """
    def rows(own: DataFrame, record: Column) -> DataFrame:
        payload = F.coalesce(F.col(body), F.lit("")).cast("binary")
        return own.select(F.col(key).alias("key"), record.alias("record_id"), F.col(url).cast("string").alias("target_uri"),
                          payload.alias("payload"), F.sha1(payload).alias("sha"))

    record = lambda column: F.concat(F.lit(id_prefix), column.cast("string"))
    # random ids are drawn once, as the pages are read twice below
    nameless = staged(rows(pages.where(F.col(key).isNull()), F.concat(F.lit("urn:uuid:"), F.expr("uuid()"))), "pages-without-key")
    named = rows(pages.where(F.col(key).isNotNull()), record(F.col(key)))
    first = named.groupBy("sha").agg(F.min("key").alias("key")).select("sha", record(F.col("key")).alias("first"), F.lit(0).alias("place")) \
        .union(nameless.groupBy("sha").agg(F.min("record_id").alias("first")).withColumn("place", F.lit(1))) \
        .groupBy("sha").agg(F.min_by("first", "place").alias("first"))
    copy = F.col("record_id") != F.col("first")
    return named.union(nameless).join(first, "sha").select(
        "record_id", "target_uri", F.when(copy, F.col("first")).alias("refers_to"), F.col("sha").alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"), F.when(~copy, F.col("payload")).alias("payload"))


def write_archive(records: DataFrame, path: str) -> None:
    """Write records made by ``archive_records`` as archives under a new folder."""
    register(records.sparkSession)
    to_base32 = F.pandas_udf(lambda hexes: hexes.map(lambda x: base64.b32encode(bytes.fromhex(x)).decode()), "string")
    records.withColumn("payload_digest", to_base32("payload_digest")).select(*WRITE_COLUMNS) \
        .write.format("warc").mode("append").save(path)


def read_archive(spark: SparkSession, path: str, split_bytes: int = 32 << 20) -> DataFrame:
    """One row per record of the archives under ``path``; a revisit has no payload of its own."""
    register(spark)
    return spark.read.format("warc").option("splitBytes", split_bytes).load(path)
