"""Web archives as a Spark data source: ``spark.read.format("warc")`` and ``df.write.format("warc")``.

Files hold WARC 1.1 records, each its own gzip member or uncompressed. Reading
plans one task per file or group of small files. Filters on the record type, on
ids and on other header columns are pushed down: a record's header is parsed
first, and the payload of a record that fails them is skipped, not decoded.

Columns: ``record_type``, ``record_id``, ``target_uri``, ``date`` and
``refers_to`` are header fields, ``headers`` has all of them by lower-case name,
``payload_length`` and ``payload_digest`` describe the full payload, which a
revisit record doesn't repeat. ``payload`` is null for revisits, and for all
records if the option ``payload`` is ``false``.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage

HEADER = {"record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri", "date": "warc-date", "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
SCHEMA = "record_type string, record_id string, target_uri string, date string, refers_to string, payload_digest string, payload_length long, headers map<string,string>, payload binary"
ARROW = pa.schema([(c, pa.string()) for c in HEADER] + [("payload_length", pa.int64()), ("headers", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())])
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def record(kind: str, record_id: str, payload: bytes, target_uri: str | None = None, date: str = "1970-01-01T00:00:00Z", refers_to: str | None = None) -> bytes:
    """One record. A revisit names the record that has its payload and keeps only the HTTP header."""
    block = HTTP % len(payload) + (b"" if kind == "revisit" else payload)
    fields = [("WARC-Type", kind), ("WARC-Record-ID", record_id), ("WARC-Date", date), ("WARC-Target-URI", target_uri), ("WARC-Refers-To", refers_to)]
    fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if kind == "revisit" else None)]
    fields += [("WARC-Payload-Digest", "sha256:" + hashlib.sha256(payload).hexdigest()), ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "".join(f"{k}: {' '.join(v.split())}\r\n" for k, v in fields if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _fields(stream: io.BufferedIOBase) -> tuple[dict[str, str], int]:
    """Header lines up to the empty one, by lower-case name, and the bytes that they take."""
    found: dict[str, str] = {}
    name, size = "", 0
    while line := stream.readline():
        size += len(line)
        if line in (b"\r\n", b"\n"):
            break
        text = line.decode("utf-8", "replace").rstrip("\r\n")
        if text[0] in " \t" and name:
            found[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            found[name] = value.strip()
    return found, size


def _skip(stream: io.BufferedIOBase, size: int) -> None:
    while size > 0 and (part := stream.read(min(size, 1 << 20))):
        size -= len(part)


@dataclass
class Files(InputPartition):
    uris: list[str]


@dataclass
class Written(WriterCommitMessage):
    uri: str | None


class Reader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path, self.payload = options["path"], options.get("payload", "true").lower() != "false"
        self.split_bytes = int(options.get("splitbytes", 128 << 20))
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, EqualTo | In) and len(f.attribute) == 1 and f.attribute[0] in HEADER:
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                field = HEADER[f.attribute[0]]
                self.wanted[field] = self.wanted.get(field, values) & values
            else:
                yield f

    def partitions(self) -> list[Files]:
        fs, path = FileSystem.from_uri(self.path)
        scheme = self.path[: len(self.path) - len(path)] if self.path.endswith(path) else ""
        info = fs.get_file_info(path)
        found = [info] if info.type == FileType.File else fs.get_file_info(FileSelector(path, recursive=True))
        groups, size = [], 0
        for f in sorted((f for f in found if f.path.endswith((".warc", ".warc.gz"))), key=lambda f: f.path):
            if not groups or size + f.size > self.split_bytes:
                groups.append(Files([]))
                size = 0
            groups[-1].uris.append(scheme + f.path)
            size += f.size
        return groups or [Files([])]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        out, size = [], 0
        for uri in partition.uris:
            for row in self._records(uri):
                out.append(row)
                size += len(row["payload"] or b"") + 500
                if size > 1 << 24:
                    yield pa.RecordBatch.from_pylist(out, ARROW)
                    out, size = [], 0
        yield pa.RecordBatch.from_pylist(out, ARROW)

    def _records(self, uri: str) -> Iterator[dict]:
        fs, path = FileSystem.from_uri(uri)
        with fs.open_input_stream(path, compression=None) as raw, io.BufferedReader(raw) as plain, gzip.GzipFile(fileobj=plain) if path.endswith(".gz") else plain as stream:
            while line := stream.readline():
                if not line.startswith(b"WARC/"):
                    continue
                headers, _ = _fields(stream)
                left = int(headers.get("content-length", 0))
                if any(_bare(k, headers.get(k)) not in values for k, values in self.wanted.items()):
                    _skip(stream, left)
                    continue
                row = {c: _bare(k, headers.get(k)) for c, k in HEADER.items()} | {"headers": list(headers.items()), "payload": None, "payload_length": left}
                if "application/http" in headers.get("content-type", ""):
                    block = io.BytesIO(stream.read(left)) if self.payload else stream
                    http, size = _fields(block)
                    left -= size
                    row["payload_length"] = int(http.get("content-length", left))
                    if self.payload and row["record_type"] != "revisit":
                        row["payload"] = block.read()
                    left = 0 if self.payload else left
                elif self.payload:
                    row["payload"], left = stream.read(left), 0
                _skip(stream, left)
                yield row


def _bare(field: str, value: str | None) -> str | None:
    """A header value as its column shows it: digests without the name of their algorithm."""
    return value.rpartition(":")[2].lower() if value and field == "warc-payload-digest" else value


class Writer(DataSourceArrowWriter):
    """Writes ``record_type, record_id, target_uri, refers_to, payload`` as one file per task."""

    def __init__(self, options: dict[str, str]):
        self.path, self.gzip = options["path"].rstrip("/"), options.get("compression", "gzip") == "gzip"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        fs, folder = FileSystem.from_uri(self.path)
        fs.create_dir(folder, recursive=True)
        name = f"{folder}/part-{TaskContext.get().partitionId():06d}-{uuid4().hex}.warc" + ".gz" * self.gzip
        with fs.open_output_stream(f"{name}.unfinished", compression=None) as out:
            for batch in iterator:
                for i in range(batch.num_rows):
                    row = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                    data = record(row["record_type"], row["record_id"], row["payload"] or b"", row.get("target_uri"), refers_to=row.get("refers_to"))
                    out.write(gzip.compress(data, 1, mtime=0) if self.gzip else data)
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        """Only files of tasks that ended well get the name that readers look for."""
        fs, _ = FileSystem.from_uri(self.path)
        for m in messages:
            if m is not None:
                fs.move(f"{m.uri}.unfinished", m.uri)

    def abort(self, messages: list[Written | None]) -> None:
        fs, _ = FileSystem.from_uri(self.path)
        for m in messages:
            if m is not None:
                fs.delete_file(f"{m.uri}.unfinished")


class WarcDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: object) -> Reader:
        return Reader(self.options)

    def writer(self, schema: object, overwrite: bool) -> Writer:
        if overwrite:
            raise ValueError("archives are only added to; choose mode append")
        return Writer(self.options)


def register(spark: SparkSession) -> None:
    """Make the format known to a session, with filters pushed down to it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
