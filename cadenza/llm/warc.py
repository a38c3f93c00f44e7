"""WARC archives in seekable Zstandard bundles, written and read by Spark tasks.

A bundle is a file of independent Zstandard frames, each holding whole records,
and ends with a seek table: a skippable frame that lists the sizes of all frames.
Any Zstandard tool can unpack it. The index names, for every record, its bundle,
its frame and its offset within the unpacked frame, so that one record costs one
small read. Bundles go to a folder that all executors share; each task writes
files of its own, and only files that the index names count, so repeated or lost
tasks leave nothing wrong behind.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import re
import struct
import urllib.parse
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.session import work_dir

#: Unpacked bytes after which a frame is closed, and packed bytes after which a bundle is.
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 28

#: Magic numbers of the Zstandard seekable format: the skippable frame that holds the seek table, and the table's end.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1

#: A field of our own for addresses that a record can't name as they are, wholly percent-encoded.
ADDRESS = "X-Page-Address"

INDEX = "page_id long, bundle string, frame_start long, frame_bytes long, offset long, length long"
RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


def _id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(urn: str) -> int | None:
    return int(urn[10:-1]) if len(urn) > 11 else None


def record(page_id: int | None, url: str | None, payload: bytes, first: int | None, is_first: bool, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the response with the same payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if is_first else http
    target = urllib.parse.quote(url or "about:blank", safe="%/:=&?~#+!$,;'@()*[]")
    head = {
        "WARC-Type": "response" if is_first else "revisit",
        "WARC-Record-ID": _id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if not is_first:
        head |= {"WARC-Refers-To": _id(first), "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    if url and url != target:  # the address had characters that none may have; keep it as it was
        head[ADDRESS] = urllib.parse.quote(url)
    head |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def parse(data: bytes, at: int = 0) -> tuple[dict, int]:
    """The record that starts at ``at``, as a row of ``RECORD``, and where the next one starts."""
    body = data.index(b"\r\n\r\n", at) + 4
    head = dict(line.split(": ", 1) for line in data[at : body - 4].decode().split("\r\n")[1:])
    end = body + int(head["Content-Length"])
    payload = data.index(b"\r\n\r\n", body) + 4
    http = dict(line.split(": ", 1) for line in data[body : payload - 4].decode().split("\r\n")[1:])
    is_first = head["WARC-Type"] == "response"
    digest = base64.b32encode(hashlib.sha1(data[payload:end]).digest()).decode() if is_first else head["WARC-Payload-Digest"][5:]
    if f"sha1:{digest}" != head["WARC-Payload-Digest"]:
        raise ValueError(f"damaged payload of {head['WARC-Record-ID']}")
    row = {
        "page_id": _page(head["WARC-Record-ID"]),
        "url": urllib.parse.unquote(head[ADDRESS]) if ADDRESS in head else head["WARC-Target-URI"],
        "payload_bytes": int(http["Content-Length"]),
        "payload_digest": digest,
        "record_type": head["WARC-Type"],
        "refers_to": None if is_first else _page(head["WARC-Refers-To"]),
        "payload": data[payload:end] if is_first else None,
    }
    return row, end + 4


class _Bundle:
    """A bundle being written."""

    def __init__(self, folder: str) -> None:
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        files, name = _open(self.path)
        files.create_dir(name.rpartition("/")[0], recursive=True)
        self.out = files.open_output_stream(name, compression=None)
        self.frames, self.size, self.open_bytes, self.open_records = [], 0, bytearray(), []

    def add(self, page_id: int | None, data: bytes) -> None:
        self.open_records.append((page_id, len(self.open_bytes), len(data)))
        self.open_bytes += data

    def close_frame(self) -> list[dict]:
        """Write the open records as one frame; returns their index rows."""
        packed = zstandard.ZstdCompressor(level=3).compress(bytes(self.open_bytes))
        self.out.write(packed)
        rows = [
            {"page_id": p, "bundle": self.path, "frame_start": self.size, "frame_bytes": len(packed), "offset": at, "length": n}
            for p, at, n in self.open_records
        ]
        self.frames.append((len(packed), len(self.open_bytes)))
        self.size += len(packed)
        self.open_bytes, self.open_records = bytearray(), []
        return rows

    def close(self) -> None:
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self.out.close()


def frames(file: pa.NativeFile) -> list[tuple[int, int]]:
    """Start and packed size of each frame, from the seek table at the end of a bundle."""
    end = file.size()
    file.seek(end - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE_MAGIC:
        raise ValueError("no seek table")
    file.seek(end - 9 - 8 * count)
    sizes = [packed for packed, _ in struct.iter_unpack("<II", file.read(8 * count))]
    starts = itertools.accumulate(sizes, initial=0)
    return list(zip(starts, sizes))


def _writer(folder: str, date: str):
    schema = pa.schema([("page_id", pa.int64()), ("bundle", pa.string()), *((n, pa.int64()) for n in ("frame_start", "frame_bytes", "offset", "length"))])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, rows = None, []
        for batch in batches:
            for page_id, url, html, first, is_first in zip(*batch.columns):
                bundle = bundle or _Bundle(folder)
                payload = html.as_buffer().to_pybytes() if html.is_valid else b""
                bundle.add(page_id.as_py(), record(page_id.as_py(), url.as_py(), payload, first.as_py(), is_first.as_py(), date))
                if len(bundle.open_bytes) >= FRAME_BYTES:
                    rows += bundle.close_frame()
                    if bundle.size >= BUNDLE_BYTES:
                        bundle.close()
                        bundle = None
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
        if bundle:
            rows += bundle.close_frame() if bundle.open_records else []
            bundle.close()
        yield pa.RecordBatch.from_pylist(rows, schema)

    return write


def write_archives(pages: DataFrame, folder: str | None = None, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write every page as a WARC record into bundles under ``folder``; returns the index of the records.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored. A
    null html is an empty payload. Of equal payloads, also empty ones, the page with
    the largest id becomes the response and the others revisit it. Rows that repeat
    that id are responses too, and pages without an id count as the smallest.
    ``folder`` must be shared by all executors; by default it is a new one under
    the checkpoint folder.
    """
    spark = pages.sparkSession
    folder = folder or work_dir(spark, "warc")
    pages = pages.select(F.col("page_id").cast("long"), "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("html"))
    pages = pages.withColumn("digest", F.sha1("html"))
    first = pages.groupBy("digest").agg(F.max("page_id").alias("first"))
    rows = pages.join(first, "digest").select("page_id", "url", "html", "first", F.col("page_id").eqNullSafe(F.col("first")).alias("is_first"))
    index = rows.mapInArrow(_writer(folder, date), INDEX)
    path = work_dir(spark, "warc-index")
    index.write.parquet(path)
    return spark.read.schema(INDEX).parquet(path)


def _rows(rows: list[dict]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_pylist(rows, pa.schema(list(zip((c.split()[0] for c in RECORD.split(", ")), kinds))))


def read_archives(index: DataFrame) -> DataFrame:
    """All records of the bundles that ``index`` names, read frame by frame by their seek tables."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch["bundle"].to_pylist()):
            files, name = _open(path)
            with files.open_input_file(name) as file:
                for start, size in frames(file):
                    file.seek(start)
                    data, at, rows = zstandard.ZstdDecompressor().decompress(file.read(size)), 0, []
                    while at < len(data):
                        row, at = parse(data, at)
                        rows.append(row)
                    yield _rows(rows)

    bundles = index.select("bundle").distinct()
    # A task for each bundle: the short list of names alone would end up in one.
    return bundles.repartition(max(1, bundles.count())).mapInArrow(read, RECORD)


def read_records(index: DataFrame) -> DataFrame:
    """Just the records that the rows of ``index`` name, each from its own frame."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                files, name = _open(row["bundle"])
                with files.open_input_file(name) as file:
                    file.seek(row["frame_start"])
                    data = zstandard.ZstdDecompressor().decompress(file.read(row["frame_bytes"]))
                yield _rows([parse(data, row["offset"])[0]])

    return index.mapInArrow(read, RECORD)
