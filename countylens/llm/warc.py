"""Web archive (WARC) files as a Spark data source named ``warc``.

Records are gzip members of their own. Each member says in its header how long
it is, so a reader that only wants some records unpacks the headers of the
others and jumps over their payloads. Filters on the record type, record id,
target address and payload digest reach the reader; so does leaving payloads out.

Paths are anything ``pyarrow.fs`` opens: local folders, s3://, gs://, hdfs://.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter,
                                    In, InputPartition, WriterCommitMessage)

from countylens.session import table_path, work_path

SCHEMA = ("record_type string, record_id string, target_uri string, refers_to string, "
          "payload_digest string, payload_bytes long, payload binary")

# Columns that are header fields of a record; a filter on them is decided before the payload is read.
FIELDS = {"record_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI",
          "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest"}
PARTITION_BYTES = 32 << 20
READ_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
DATE = "2000-01-01T00:00:00Z"
MIN_REVISIT_BYTES = 100


def open_path(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or not path.startswith("file:") else
                                  "file://" + path.removeprefix("file:"))


def gzip_member(data: bytes) -> bytes:
    """One gzip member whose extra field ``sl`` holds its packed and plain length."""
    packer = zlib.compressobj(6, zlib.DEFLATED, -zlib.MAX_WBITS)
    body = packer.compress(data) + packer.flush()
    size = 10 + 2 + 12 + len(body) + 8
    head = b"\x1f\x8b\x08\x04" + bytes(6) + struct.pack("<H2sHII", 12, b"sl", 8, size, len(data) & 0xFFFFFFFF)
    return head + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


def record_bytes(row: dict, date: str) -> bytes:
    """A record as text headers and, for anything with a payload, an HTTP response."""
    payload = row["payload"] if row["payload"] is not None else b""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {row['payload_bytes']}\r\n\r\n").encode()
    values = {name: row[column] for column, name in FIELDS.items() if row[column] is not None}
    values |= {"WARC-Date": date, "Content-Type": "application/http; msgtype=response",
               "Content-Length": len(http) + len(payload)}
    # Line ends inside a value would begin another field.
    head = "".join(f"{name}: {' '.join(str(value).splitlines())}\r\n" for name, value in values.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + http + payload + b"\r\n\r\n"


@dataclass
class Written(WriterCommitMessage):
    """A finished file under its temporary and its final name."""

    temporary: str
    final: str


class WarcWriter(DataSourceArrowWriter):
    """Each task writes one archive under a hidden name; the archives of a finished job get their own."""

    def __init__(self, path: str, date: str):
        self.path, self.date = path, date

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, folder = open_path(self.path)
        store.create_dir(folder, recursive=True)
        name = f"part-{uuid.uuid4().hex}.warc.gz"
        done = Written(f"{folder}/.{name}.unfinished", f"{folder}/{name}")
        with store.open_output_stream(done.temporary, compression=None) as out:
            for batch in iterator:
                for row in batch.to_pylist():
                    out.write(gzip_member(record_bytes(row, self.date)))
        return done

    def commit(self, messages: list[Written | None]) -> None:
        store, _ = open_path(self.path)
        for done in messages:
            if done:
                store.move(done.temporary, done.final)

    def abort(self, messages: list[Written | None]) -> None:
        store, _ = open_path(self.path)
        for done in messages:
            if done:
                store.delete_file(done.temporary)


@dataclass
class Files(InputPartition):
    """Archives that one task reads."""

    paths: list[str]


class Members:
    """The records of an archive, front to back, with payloads unpacked only on demand."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.at, self.size = file, 0, file.size()

    def __iter__(self) -> Iterator[tuple[dict[str, str], Members]]:
        while self.at < self.size:
            self.file.seek(self.at)
            self.packed = self.file.read(READ_BYTES)
            self.read = self.at + len(self.packed)
            self.unpacker = zlib.decompressobj(zlib.MAX_WBITS | 16)
            skip = self._length()
            data = b""
            while b"\r\n\r\n" not in data and not self.unpacker.eof:
                data += self._more(4096)
            head, _, self.rest = data.partition(b"\r\n\r\n")
            lines = [line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:]]
            yield {name.strip().lower(): value.strip() for name, _, value in lines}, self
            if skip:
                self.at += skip
                continue
            while not self.unpacker.eof:
                self._more(READ_BYTES)
            self.at = self.read - len(self.unpacker.unused_data)

    def _length(self) -> int:
        """Packed length of the member, or 0 if its header does not say."""
        if len(self.packed) > 24 and self.packed[3] & 4 and self.packed[12:14] == b"sl":
            return struct.unpack_from("<I", self.packed, 16)[0]
        return 0

    def _more(self, size: int) -> bytes:
        packed = self.unpacker.unconsumed_tail or self.packed
        self.packed = b""
        if not packed:
            packed = self.file.read(READ_BYTES)
            self.read += len(packed)
            if not packed:
                raise EOFError("an archive ends inside a record")
        return self.unpacker.decompress(packed, size)

    def block(self, size: int) -> bytes:
        """The record's content of ``size`` bytes."""
        parts, held = [self.rest], len(self.rest)
        while held < size and not self.unpacker.eof:
            parts.append(self._more(READ_BYTES))
            held += len(parts[-1])
        return b"".join(parts)[:size]


class WarcReader(DataSourceReader):
    """Plans archives into partitions of about equal size and reads the records that pass the filters."""

    def __init__(self, path: str, schema: pa.Schema, payloads: bool):
        self.path, self.schema, self.payloads = path, schema, payloads
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in FIELDS:
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted[f.attribute[0]] = self.wanted.get(f.attribute[0], values) & values
            else:
                yield f

    def partitions(self) -> list[Files]:
        store, folder = open_path(self.path)
        found = store.get_file_info(fs.FileSelector(folder, allow_not_found=True))
        plan, held = [], 0
        for info in sorted(found, key=lambda i: i.base_name):
            if info.is_file and info.base_name[0] not in "._" and info.base_name.endswith(".warc.gz"):
                if not plan or held + info.size > PARTITION_BYTES:
                    plan.append(Files([]))
                    held = 0
                plan[-1].paths.append(info.path)
                held += info.size
        return plan or [Files([])]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        store, _ = open_path(self.path)
        rows, held = [], 0
        for path in partition.paths:
            with store.open_input_file(path) as file:
                for fields, member in Members(file):
                    row = {column: fields.get(name.lower()) for column, name in FIELDS.items()}
                    if any(row[column] not in values for column, values in self.wanted.items()):
                        continue
                    rows.append(row | self._content(fields, member))
                    held += len(rows[-1]["payload"] or b"") + 500
                    if held >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, self.schema)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _content(self, fields: dict[str, str], member: Members) -> dict:
        """The payload, and its full length also where the record leaves it out."""
        size = int(fields.get("content-length", 0))
        has_payload = fields.get("warc-type") != "revisit"
        if "application/http" not in fields.get("content-type", ""):
            return {"payload_bytes": size, "payload": member.block(size) if self.payloads else None}
        http = member.block(size if self.payloads and has_payload else min(size, 4096))
        head, _, payload = http.partition(b"\r\n\r\n")
        lengths = [int(line.split(b":")[1]) for line in head.split(b"\r\n")
                   if line.lower().startswith(b"content-length:")]
        return {"payload_bytes": lengths[0] if lengths else size - len(head) - 4,
                "payload": payload if self.payloads and has_payload else None}


class WarcSource(DataSource):
    """``spark.read.format("warc")`` and ``df.write.format("warc").mode("append")``.

    Options: ``payloads`` (``false`` leaves payloads out) and ``date``, the
    WARC-Date of the records written.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        from pyspark.sql.pandas.types import to_arrow_schema

        return WarcReader(self.options["path"], to_arrow_schema(schema),
                          self.options.get("payloads", "true").lower() != "false")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only ever added to a folder; use mode append")
        return WarcWriter(self.options["path"], self.options.get("date", DATE))


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` known to a session and let filters reach it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def page_records(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """A record for each page; a page whose html an earlier page has is a revisit of that one.

    The earliest page is the one with the smallest page_id. Payloads below
    ``min_bytes`` are always written in full. Null html is an empty payload.
    Exact repeats of a row are all responses, or all revisits of the same page.
    A page without an id is always a response, and its record names no page.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    firsts = (pages.where(F.octet_length("payload") >= min_bytes).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
              .where("first < last").select("digest", "first"))
    # Only ids and digests meet here, so that many copies of one page move no payloads.
    revisits = (pages.select("page_id", "digest").join(firsts, "digest").where("page_id > first")
                .select("page_id", "digest", "first").distinct())
    again = F.col("first").isNotNull()
    return pages.join(revisits, ["page_id", "digest"], "left").select(
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.format_string("<urn:page:%s>", F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"),
        F.col("url").alias("target_uri"),
        F.when(again, F.format_string("<urn:page:%s>", F.col("first").cast("string"))).alias("refers_to"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(~again, F.col("payload")).alias("payload"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page into archives in the shared work folder and report what they hold."""
    register(spark)
    folder = work_path(spark, "warc")
    pages = spark.read.parquet(table_path(root, "pages"))
    page_records(pages).write.format("warc").mode("append").save(folder)
    records = spark.read.format("warc").load(folder).where(F.col("record_type").isin("response", "revisit"))

    def page(column: str):
        found = F.nullif(F.regexp_extract(column, "^<urn:page:(.*)>$", 1), F.lit(""))
        return found.cast(pages.schema["page_id"].dataType)

    digest = F.coalesce(F.sha2("payload", 256), F.substring_index("payload_digest", ":", -1))
    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))
