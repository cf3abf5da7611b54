"""WARC archives as a table of payload chunks.

Archives are written and read as streams: a payload of any size passes through
memory in chunks.  A chunk row carries the record's id, the chunk's number and
the digest of the payload so far, so the last row of a record has its full digest.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomgraph.llm.words import slices
from loomgraph.session import checkpoint_dir, stored

CHUNK_BYTES = 1 << 20
_DATE = "2020-01-01T00:00:00Z"
_CHUNKS = ("record_id string, target_uri string, record_type string, refers_to string, chunk int, last boolean, "
           "payload_bytes bigint, payload_digest string, data binary")


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def write_archives(records: DataFrame, path: str) -> DataFrame:
    """Write one compressed archive per task under `path` and return their paths.

    `records` has record_id, target_uri, payload (string; not needed for revisits), its
    size in bytes, digest (SHA-1 in hex) and refers_to (a record id for revisits, else
    null), in the order to write.  Every
    attempt of a task writes a file of its own, and only the files of the attempts
    that Spark accepted are returned, so a lost executor leaves no half archive.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"{path}/{uuid.uuid4().hex}.warc.gz"
        system, place = _open(name)
        out: BinaryIO | None = None
        for batch in slices(batches, "payload"):
            if out is None:
                system.create_dir(place.rpartition("/")[0], recursive=True)
                out = system.open_output_stream(place, compression=None)
            for row in batch.to_pylist():
                _write_record(out, **row)
        if out is not None:
            out.close()
            yield pa.record_batch([pa.array([name])], ["archive"])

    return stored(records.select("record_id", "target_uri", "payload", "size", "digest", "refers_to")
                  .mapInArrow(run, "archive string"), "archives")


def _write_record(out: BinaryIO, record_id: str, target_uri: str | None, payload: str, size: int, digest: str,
                  refers_to: str | None) -> None:
    """One record as a compressed member of its own.  A revisit has the HTTP header only."""
    data = memoryview(payload.encode())
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    kind = "response" if refers_to is None else "revisit"
    fields = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {_DATE}",
              f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
              "Content-Type: application/http; msgtype=response",
              f"Content-Length: {len(http) + (size if refers_to is None else 0)}"]
    if target_uri is not None:
        fields.append("WARC-Target-URI: " + " ".join(target_uri.split()))
    if refers_to is not None:
        fields += [f"WARC-Refers-To: <{refers_to}>",
                   "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    packer = zlib.compressobj(1, wbits=31)
    out.write(packer.compress("\r\n".join([*fields, "", ""]).encode() + http))
    if refers_to is None:
        for at in range(0, len(data), CHUNK_BYTES):
            out.write(packer.compress(data[at : at + CHUNK_BYTES]))
    out.write(packer.compress(b"\r\n\r\n") + packer.flush())


def _fields(stream: BinaryIO) -> tuple[dict[str, str], int]:
    """Header fields up to the blank line, by lower-case name, and their length in bytes."""
    out, size = {}, 0
    while line := stream.readline():
        size += len(line)
        if not (line := line.strip()):
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        out[name.lower()] = value.strip()
    return out, size


def read_chunks(stream: BinaryIO, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple]:
    """Chunk rows of the response and revisit records of an unpacked archive.

    A record with an empty payload has one empty chunk.  A revisit has one chunk
    without data; its size and digest are those its headers state.
    """
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            continue
        fields, _ = _fields(stream)
        left = int(fields["content-length"])
        kind = fields.get("warc-type")
        if kind in ("response", "revisit"):
            http, size = _fields(stream)
            left -= size
            ids = (fields["warc-record-id"].strip("<>"), fields.get("warc-target-uri"), kind,
                   fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None)
            if kind == "revisit":
                yield (*ids, 0, True, int(http["content-length"]), fields["warc-payload-digest"].partition(":")[2], None)
            else:
                digest, seen, number = hashlib.sha1(), 0, 0
                while left or not number:
                    data = stream.read(min(left, chunk_bytes))
                    if left and not data:
                        raise EOFError(f"record {ids[0]} ends early")
                    left -= len(data)
                    seen += len(data)
                    digest.update(data)
                    yield (*ids, number, not left, seen, base64.b32encode(digest.digest()).decode(), data)
                    number += 1
        while left:
            left -= len(stream.read(min(left, chunk_bytes)))


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunk rows of all archives in the column `archive`, one archive at a time in a task."""
    schema = pa.schema([("record_id", pa.string()), ("target_uri", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.string()), ("chunk", pa.int32()), ("last", pa.bool_()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("data", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["archive"].to_pylist():
                system, place = _open(name)
                with system.open_input_stream(place, compression=None) as packed, gzip.open(packed) as stream:
                    rows, size = [], 0
                    for row in read_chunks(stream, chunk_bytes):
                        rows.append(row)
                        size += len(row[-1] or b"") + 500
                        if size > 4 * CHUNK_BYTES:
                            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                            rows, size = [], 0
                    if rows:
                        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    return archives.repartition(max(1, archives.count())).mapInArrow(run, _CHUNKS)


def archive_pages(pages: DataFrame, path: str) -> DataFrame:
    """Archive page_id, url and html, and return the archives' paths.

    A null html is an empty payload.  Of equal payloads the one with the smallest
    page_id is stored and the others refer to it.  Rows that repeat that page_id
    with that payload are stored too.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    source = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    first = source.groupBy("digest").agg(F.min("page_id").alias("first"))
    name = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    again = ~F.col("page_id").eqNullSafe(F.col("first"))
    return write_archives(source.join(first, "digest").select(
        F.coalesce(name("page_id"), F.lit("urn:page:")).alias("record_id"), F.col("url").alias("target_uri"),
        F.when(again, "").otherwise(F.col("payload")).alias("payload"), "digest",
        F.when(again, name("first")).alias("refers_to"), F.octet_length("payload").alias("size")), path)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to archives and read back: size, digest and kind of its record."""
    archives = archive_pages(spark.read.parquet(f"{folder}/pages.parquet"),
                             f"{checkpoint_dir(spark)}/warc-{uuid.uuid4().hex[:12]}")
    number = lambda c: F.expr(f"cast(nullif(substring({c}, 10), '') as bigint)")
    return read_archives(archives).where("last").select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"))
