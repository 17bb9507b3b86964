"""WARC archives written from pages and read back as a table of chunks.

Writing: pages with equal payloads are found by digest; one of them is a
response record and the others are revisits that refer to it.  Every task
writes gzipped archives into a shared folder and reports them in a manifest
table, which holds only files of attempts that ended well.

Reading: an archive becomes rows of one record identifier, a chunk number and
a bounded piece of payload, so a record of any size passes in bounded
memory.  Each row carries the size and the digest of the payload so far; the
row marked ``last`` has those of the whole.

Archives are opened through Arrow's file systems, which cover local and
network mounts, HDFS and object stores.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.session import materialize

CHUNK_BYTES = 1 << 20
#: An archive is closed by the record that takes it past this size.
ARCHIVE_BYTES = 1 << 30
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNKS = pa.schema([("record_id", pa.int64()), ("chunk", pa.int64()), ("record_type", pa.string()),
                     ("refers_to", pa.int64()), ("uri", pa.string()), ("data", pa.binary()),
                     ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("last", pa.bool_())])


def _open(uri: str, write: bool):
    system, path = fs.FileSystem.from_uri(uri)
    # Arrow would compress by the file's name; here every record is a gzip member of its own.
    return system.open_output_stream(path, compression=None) if write else system.open_input_stream(path, compression=None)


def _header(fields: dict[str, object]) -> bytes:
    lines = [f"{k}: {str(v).replace(chr(13), '%0D').replace(chr(10), '%0A')}" for k, v in fields.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode("utf-8", "replace")


def _write_record(out, level: int, date: str, key: int, uri: str | None, payload: str | None, size: int,
                  digest: str, original: int | None) -> None:
    """Add one record as a gzip member of its own."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    revisit = original is not None
    with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=level, mtime=0) as member:
        member.write(_header({
            "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{key}>", "WARC-Date": date,
            "WARC-Target-URI": uri, "WARC-Payload-Digest": f"sha1:{digest}",
            "WARC-Profile": _PROFILE if revisit else None, "WARC-Refers-To": f"<urn:page:{original}>" if revisit else None,
            "Content-Type": "application/http; msgtype=response", "Content-Length": len(http) + (0 if revisit else size)}))
        member.write(http)
        if not revisit and payload:
            for start in range(0, len(payload), CHUNK_BYTES):
                member.write(payload[start:start + CHUNK_BYTES].encode())
        member.write(b"\r\n\r\n")


def write(pages: DataFrame, folder: str, date: str, id: str = "page_id", uri: str = "url", payload: str = "html",
          revisit_bytes: int = 0, level: int = 4) -> DataFrame:
    """Write a record for every row of ``pages``; returns the manifest, rows ``(file, records)``.

    ``date`` is the capture time of all records.  The payload is a string
    column, written in UTF-8; null counts as empty.  Of rows with equal
    payloads of at least ``revisit_bytes``, that with the largest ``id`` is the
    response (each of them, if rows repeat it), the others refer to it.  Rows
    with a null id are left out.
    """
    body = F.coalesce(F.col(payload), F.lit(""))
    rows = pages.where(F.col(id).isNotNull()).select(
        F.col(id).cast("long").alias("key"), F.col(uri).alias("uri"), body.alias("payload"),
        F.octet_length(body).cast("long").alias("size"), F.sha1(body.cast("binary")).alias("digest"))
    originals = (rows.where(F.col("size") >= revisit_bytes).groupBy("digest")
                 .agg(F.max("key").alias("original"), F.min("key").alias("other")).where("original != other").drop("other"))
    rows = rows.join(originals, "digest", "left").select(
        "key", "uri", "payload", "size", "digest",
        F.when((F.col("size") >= revisit_bytes) & (F.col("original") != F.col("key")), F.col("original")).alias("original"))

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = None
        for batch in batches:
            for key, target, text, size, digest, original in zip(*batch.columns):
                if out is None:
                    name, records = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
                    out = _open(name, write=True)
                _write_record(out, level, date, key.as_py(), target.as_py(), text.as_py(), size.as_py(),
                              base64.b32encode(bytes.fromhex(digest.as_py())).decode(), original.as_py())
                records += 1
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"file": [name], "records": pa.array([records], pa.int64())})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [name], "records": pa.array([records], pa.int64())})

    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    return materialize(rows.mapInArrow(archive, "file string, records long"), "warc-manifest")


def _headers(stream: io.BufferedReader) -> dict[str, str]:
    """Header fields up to the empty line, by lower-case name; none at the end of the file."""
    fields, line = {}, stream.readline()
    while line and not line.strip():
        line = stream.readline()
    while line and line.strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
        line = stream.readline()
    return fields


def _page(urn: str | None) -> int | None:
    return int(urn.strip("<>").rpartition(":")[2]) if urn else None


def _records(stream: io.BufferedReader, chunk_bytes: int) -> Iterator[dict]:
    while warc := _headers(stream):
        start = stream.tell()
        http = _headers(stream)
        left = int(warc["content-length"]) - (stream.tell() - start)
        row = {"record_id": _page(warc["warc-record-id"]), "record_type": warc["warc-type"], "chunk": 0,
               "refers_to": _page(warc.get("warc-refers-to")), "uri": warc.get("warc-target-uri")}
        if warc["warc-type"] == "revisit":
            yield row | {"data": b"", "payload_bytes": int(http["content-length"]), "last": True,
                         "payload_digest": warc["warc-payload-digest"].removeprefix("sha1:")}
            continue
        digest, done = hashlib.sha1(), 0
        while True:
            data = stream.read(min(left, chunk_bytes))
            if len(data) < min(left, chunk_bytes):
                raise EOFError(f"record {row['record_id']} ends after {done + len(data)} bytes")
            digest.update(data)
            done, left = done + len(data), left - len(data)
            yield row | {"data": data, "payload_bytes": done, "last": not left,
                         "payload_digest": base64.b32encode(digest.digest()).decode()}
            if not left:
                break
            row["chunk"] += 1


def read(manifest: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunk table of the archives in the column ``file`` of ``manifest``.

    ``data`` has at most ``chunk_bytes`` of a payload; that of a revisit is empty.
    """
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                held, size = [], 0
                with _open(name, write=False) as raw, io.BufferedReader(gzip.GzipFile(fileobj=raw)) as stream:
                    for row in _records(stream, chunk_bytes):
                        held.append(row)
                        size += len(row["data"])
                        if size >= 4 * chunk_bytes or len(held) >= 2000:
                            yield pa.RecordBatch.from_pylist(held, schema=_CHUNKS)
                            held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, schema=_CHUNKS)

    files = manifest.select("file").repartition(manifest.sparkSession.sparkContext.defaultParallelism * 4)
    return files.mapInArrow(chunks, "record_id long, chunk long, record_type string, refers_to long, uri string, "
                                    "data binary, payload_bytes long, payload_digest string, last boolean")
