"""WARC archives as a Spark data source with a chunked record table.

Writing puts one record per row into gzip-compressed archives, many per task.
Reading returns every record as rows of (record id, chunk number): a payload is
streamed in chunks of bounded size, and each row carries the length and the
SHA-1 digest of the payload up to its end.  The last chunk therefore describes
the whole payload, however large, and no record is ever held whole.

    spark.dataSource.register(WarcSource)
    records.write.format("warc").mode("append").save(folder)
    spark.read.format("warc").load(folder)

Archives count only once the write has ended: a manifest names them.  Files of
lost or repeated tasks are never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition,
                                    WriterCommitMessage)

from ..session import new_run_dir, stage
from ..sources.addresses import open_store

CHUNK_BYTES = 1 << 20
ARCHIVE_BYTES = 256 << 20
BATCH_BYTES = 8 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "manifest-{}.json"

#: Columns of a table to be written.  ``refers_to`` names the record whose equal payload stands for this one's.
RECORD = "record_id string, url string, payload string, payload_bytes long, payload_digest string, refers_to string"
CHUNK = ("record_id string, chunk int, record_type string, url string, refers_to string, "
         "payload_bytes long, payload_digest string, last boolean, data binary")


def record_head(record_id: str, url: str | None, digest: str, size: int, refers_to: str | None, date: str) -> bytes:
    """Everything of a record before its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    fields = {
        "WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<urn:record:{quote(record_id)}>", "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=":/?#[]@!$&'()*+,;=%~") if url else None,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Refers-To": f"<urn:record:{quote(refers_to)}>" if refers_to else None, "WARC-Profile": PROFILE if refers_to else None,
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(http) + (0 if refers_to else size),
    }
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n" + http).encode()


@dataclass
class _Written(WriterCommitMessage):
    archives: list[str]


class _Writer(DataSourceArrowWriter):
    def __init__(self, path: str) -> None:
        self.path, self.date = path, datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, batches: Iterator[pa.RecordBatch]) -> _Written:
        store, root = open_store(self.path)
        names, out = [], None
        for batch in batches:
            for i in range(batch.num_rows):
                if out is None or out.tell() > ARCHIVE_BYTES:
                    if out:
                        out.close()
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(f"{root}/{names[-1]}", compression=None)
                row = {c: batch.column(c)[i] for c in batch.schema.names}
                record, url, digest, size, refers = (row[c].as_py() for c in ("record_id", "url", "payload_digest", "payload_bytes", "refers_to"))
                with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=1, mtime=0) as member:
                    member.write(record_head(record, url, digest, size, refers, self.date))
                    if not refers and size:
                        payload = memoryview(row["payload"].as_buffer())
                        for at in range(0, size, CHUNK_BYTES):
                            member.write(payload[at : at + CHUNK_BYTES])
                    member.write(b"\r\n\r\n")
        if out:
            out.close()
        return _Written(names)

    def commit(self, messages: list[_Written | None]) -> None:
        store, root = open_store(self.path)
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root}/{MANIFEST.format(uuid.uuid4().hex)}") as out:
            out.write(json.dumps([n for m in messages if m for n in m.archives]).encode())


@dataclass
class _Archive(InputPartition):
    name: str


class _Reader(DataSourceReader):
    def __init__(self, path: str) -> None:
        self.path = path

    def partitions(self) -> list[_Archive]:
        store, root = open_store(self.path)
        names = []
        for f in store.get_file_info(fs.FileSelector(root)):
            if f.base_name.startswith("manifest-"):
                with store.open_input_stream(f.path) as stream:
                    names += json.loads(stream.read())
        return [_Archive(n) for n in names] or [_Archive("")]

    def read(self, archive: _Archive) -> Iterator[pa.RecordBatch]:
        if not archive.name:
            return
        store, root = open_store(self.path)
        schema = pa.schema([("record_id", pa.string()), ("chunk", pa.int32()), ("record_type", pa.string()), ("url", pa.string()), ("refers_to", pa.string()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("last", pa.bool_()), ("data", pa.binary())])
        rows, held = [], 0
        with store.open_input_stream(f"{root}/{archive.name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
            for row in read_chunks(stream):
                rows.append(row)
                held += len(row[-1]) + 256
                if held >= BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _fields(stream: gzip.GzipFile) -> tuple[dict[str, str], int]:
    """Header fields up to a blank line, and their length."""
    fields, size = {}, 0
    while (line := stream.readline()) not in (b"\r\n", b""):
        size += len(line)
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields, size + len(line)


def read_chunks(stream: gzip.GzipFile, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple]:
    """The rows of an open archive, in the order of ``CHUNK``.  A payload that
    doesn't match its record's digest raises ``ValueError``."""
    name = lambda urn: urn and unquote(urn[len("<urn:record:") : -1])
    while version := stream.readline():
        if version == b"\r\n":
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a record: {version[:40]!r}")
        head, _ = _fields(stream)
        http, used = _fields(stream)
        digest = base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:")).hex()
        what = name(head["warc-record-id"]), head["warc-type"], head.get("warc-target-uri"), name(head.get("warc-refers-to"))
        left, size, chunk, sha = int(head["content-length"]) - used, 0, 0, hashlib.sha1()
        if what[1] == "revisit":
            yield what[0], 0, *what[1:], int(http["content-length"]), digest, True, b""
            continue
        while True:
            data = stream.read(min(left, chunk_bytes))
            if len(data) < min(left, chunk_bytes):
                raise ValueError(f"record {what[0]} is cut off")
            left, size = left - len(data), size + len(data)
            sha.update(data)
            if not left and sha.hexdigest() != digest:
                raise ValueError(f"record {what[0]} doesn't match its digest")
            yield what[0], chunk, *what[1:], size, sha.hexdigest(), not left, data
            if not left:
                break
            chunk += 1


class WarcSource(DataSource):
    """``warc``: writes tables with the columns of ``RECORD``, reads those of ``CHUNK``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return CHUNK

    def reader(self, schema) -> _Reader:
        return _Reader(self.options["path"])

    def writer(self, schema, overwrite: bool) -> _Writer:
        if overwrite:
            raise ValueError("archives are only appended")
        return _Writer(self.options["path"])


def archive_records(pages: DataFrame, smallest_shared: int = 1000, id_col: str = "page_id", url_col: str = "url", text_col: str = "html") -> DataFrame:
    """The records to write for a table of pages, one per row.

    Payloads are the texts in UTF-8, null as empty.  Of pages with equal
    payloads of at least ``smallest_shared`` bytes, that with the largest id
    holds the payload and the others refer to it.  Ids are unique; other
    columns are left out.
    """
    payload = F.coalesce(text_col, F.lit(""))
    given = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    given = given.withColumns({"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": F.sha1(F.col("payload").cast("binary"))})
    shared = given.where(F.col("payload_bytes") >= smallest_shared).groupBy(F.col("payload_digest").alias("_digest")).agg(F.max("id").alias("_first"), F.count("*").alias("n"))
    shared = stage(shared.where("n > 1").select("_digest", "_first"), "warc")
    joined = given.join(shared, F.col("payload_digest") == F.col("_digest"), "left")
    refers = F.when(F.col("_first") != F.col("id"), F.col("_first").cast("string"))
    return joined.select(F.col("id").cast("string").alias("record_id"), "url", F.when(refers.isNull(), F.col("payload")).alias("payload"), "payload_bytes", "payload_digest", refers.alias("refers_to"))


def write_archives(records: DataFrame, folder: str) -> None:
    """Append a table of records to the archives in ``folder``."""
    records.sparkSession.dataSource.register(WarcSource)
    records.write.format("warc").mode("append").save(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The chunk table of the archives in ``folder``."""
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").load(folder)


def round_trip(pages: DataFrame, smallest_shared: int = 1000) -> DataFrame:
    """Archive pages in a fresh shared folder, and describe every record by
    what is read back: record id, type, payload length and digest."""
    folder = new_run_dir(pages.sparkSession, "warc")
    write_archives(archive_records(pages, smallest_shared), folder)
    return read_archives(pages.sparkSession, folder).where("last").drop("data", "last", "chunk")
