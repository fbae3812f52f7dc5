"""WARC archives as a Spark data source: one row per record, one task per file.

    spark.dataSource.register(WarcSource)
    records.write.format("warc").mode("append").save(folder)
    spark.read.format("warc").load(folder)

Files are `.warc.gz` with one gzip member per record, as other WARC tools
expect; uncompressed `.warc` files and WARC 1.0 are read as well.  A task writes
under a hidden name, and only the files of finished tasks get their final names
when the whole job has succeeded, so a lost executor leaves no repeated record.
Records are read as a stream, so memory holds a few of them and not a file.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage)

#: head is the start line and headers of an HTTP message, null for other content.
SCHEMA = ("type string, id string, date string, uri string, concurrent_to array<string>, refers_to string, "
          "payload_digest string, content_type string, head string, payload binary")
COLUMNS = [part.split()[0] for part in SCHEMA.split(", ")]
_KINDS = [pa.list_(pa.string()) if c == "concurrent_to" else pa.binary() if c == "payload" else pa.string()
          for c in COLUMNS]
#: Header of each plain text column.
HEADERS = {"type": "WARC-Type", "id": "WARC-Record-ID", "date": "WARC-Date", "uri": "WARC-Target-URI",
           "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest", "content_type": "Content-Type"}
IDENTIFIERS = {"id", "refers_to"}
BATCH_BYTES, BATCH_RECORDS = 8 << 20, 2_000
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The pyarrow file system of a path as Spark writes it, and the path inside."""
    scheme, colon, rest = path.partition(":")
    if not colon or scheme == "file":
        return fs.LocalFileSystem(), "/" + (rest if colon else path).lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def packed(record: dict) -> bytes:
    """One record in WARC 1.1, uncompressed."""
    payload = record["payload"] or b""
    if record["head"] is not None:
        payload = record["head"].encode("utf-8", "replace") + b"\r\n\r\n" + payload
    lines = ["WARC/1.1"]
    for column, header in HEADERS.items():
        if record[column] is not None:
            # Control characters would end the header.
            value = _UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", record[column])
            lines.append(f"{header}: <{value}>" if column in IDENTIFIERS else f"{header}: {value}")
    lines += [f"WARC-Concurrent-To: <{other}>" for other in record["concurrent_to"] or ()]
    lines.append(f"Content-Length: {len(payload)}")
    return "\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n" + payload + b"\r\n\r\n"


def unpacked(stream: io.BufferedIOBase) -> Iterator[dict]:
    """Every record of an uncompressed stream."""
    names = {header.lower(): column for column, header in HEADERS.items()}
    while line := stream.readline():
        if not line.strip():
            continue  # records are two line ends apart
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a WARC record should begin here: {line[:80]!r}")
        record, size = dict.fromkeys(COLUMNS), 0
        record["concurrent_to"] = []
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            name, value = name.strip().lower(), value.strip()
            if name == "content-length":
                size = int(value)
            elif name == "warc-concurrent-to":
                record["concurrent_to"].append(value.strip("<>"))
            elif name in names:
                column = names[name]
                record[column] = value.strip("<>") if column in IDENTIFIERS else value
        content = stream.read(size)
        if len(content) < size:
            raise ValueError(f"record {record['id']} is cut short")
        if (record["content_type"] or "").startswith("application/http"):
            head, _, content = content.partition(b"\r\n\r\n")
            record["head"] = head.decode("utf-8", "replace")
        record["payload"] = content
        yield record


@dataclass
class _File(InputPartition):
    path: str


@dataclass
class _Written(WriterCommitMessage):
    name: str | None


class _Reader(DataSourceReader):
    def __init__(self, folder: str):
        self.folder = folder

    def partitions(self) -> list[_File]:
        system, inside = file_system(self.folder)
        names = [f.path for f in system.get_file_info(fs.FileSelector(inside))
                 if f.is_file and f.base_name[0] not in "._" and f.base_name.endswith((".warc", ".warc.gz"))]
        return [_File(name) for name in sorted(names)]

    def read(self, partition: _File | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # a folder without archives
            return
        system, _ = file_system(self.folder)
        with system.open_input_stream(partition.path, compression=None) as raw:
            stream = gzip.GzipFile(fileobj=raw) if partition.path.endswith(".gz") else io.BufferedReader(raw)
            rows, size = [], 0
            for record in unpacked(stream):
                rows.append(record)
                size += len(record["payload"])
                if size >= BATCH_BYTES or len(rows) >= BATCH_RECORDS:
                    yield self._batch(rows)
                    rows, size = [], 0
            if rows:
                yield self._batch(rows)

    @staticmethod
    def _batch(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([r[c] for r in rows], kind) for c, kind in zip(COLUMNS, _KINDS)], COLUMNS)


class _Writer(DataSourceArrowWriter):
    def __init__(self, folder: str):
        self.folder = folder

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        system, inside = file_system(self.folder)
        system.create_dir(inside, recursive=True)
        name, out = f"part-{uuid.uuid4().hex}.warc.gz", None
        try:
            for batch in iterator:
                for i in range(batch.num_rows):  # one record at a time keeps memory low
                    if out is None:
                        out = system.open_output_stream(f"{inside}/_{name}", compression=None)
                    record = {c: batch.column(c)[i].as_py() for c in COLUMNS}
                    out.write(gzip.compress(packed(record), 6))
        finally:
            if out is not None:
                out.close()
        return _Written(name if out is not None else None)

    def commit(self, messages: list[_Written | None]) -> None:
        system, inside = file_system(self.folder)
        system.create_dir(inside, recursive=True)
        for message in messages:
            if message and message.name:
                system.move(f"{inside}/_{message.name}", f"{inside}/{message.name}")

    def abort(self, messages: list[_Written | None]) -> None:
        system, inside = file_system(self.folder)
        for message in messages:
            if message and message.name:
                system.delete_file(f"{inside}/_{message.name}")


class WarcSource(DataSource):
    """format("warc"): see the module's docstring.  Writing adds files to the folder."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _Reader(self.options["path"])

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("a WARC folder can only be added to")
        return _Writer(self.options["path"])
