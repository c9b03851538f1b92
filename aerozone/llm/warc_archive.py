"""Web pages in seekable, Zstandard-compressed WARC bundles.

Records are grouped into frames that decompress independently of each other. Every
bundle ends with a seek table (a frame that decompressors skip) of the frames' sizes. An
index maps each record to its bundle, frame and place in the frame, so that one record is
read by decompressing one frame. Bundles are files of bounded size in a folder that all
executors share.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerozone.llm.frames import stored

FRAME_BYTES = 1 << 19
BUNDLE_BYTES = 1 << 26
# Payloads below this size are stored again rather than referred to.
MIN_REVISIT_BYTES = 100

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_FOOTER, _FOOTER_BYTES = "<IBI", 9
_INDEX = "page_id long, bundle string, frame int, start long, length long"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(page_id: int | None, url: str | None, payload: bytes | None, size: int, digest: str, first: int | None, date: str) -> bytes:
    """One WARC record; a revisit (``payload`` is None) keeps the HTTP header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    kind = "response" if payload is not None else "revisit"
    head = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + len(payload or b'')}",
    ]
    if kind == "revisit":
        head += [f"WARC-Profile: {_REVISIT}", f"WARC-Refers-To: <urn:page:{first}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + http + (payload or b"") + b"\r\n\r\n"


class BundleWriter:
    """Writes records into frames and frames into files named after ``prefix``."""

    def __init__(self, fs: pafs.FileSystem, prefix: str) -> None:
        self._fs, self._prefix, self._files = fs, prefix, 0
        self._compressor = zstandard.ZstdCompressor(level=3)
        self._file, self._frame, self._sizes, self._written = None, bytearray(), [], 0

    def add(self, record: bytes) -> tuple[str, int, int, int]:
        """Returns the record's bundle, frame, and start and length in the frame."""
        if self._frame and len(self._frame) + len(record) > FRAME_BYTES:
            self._end_frame()
        if self._file is None:
            self._path = f"{self._prefix}-{self._files:05d}.warc.zst"
            self._file = self._fs.open_output_stream(self._path, compression=None)
            self._files, self._sizes, self._written = self._files + 1, [], 0
        place = (self._path, len(self._sizes), len(self._frame), len(record))
        self._frame += record
        return place

    def _end_frame(self) -> None:
        packed = self._compressor.compress(bytes(self._frame))
        self._file.write(packed)
        self._sizes.append((len(packed), len(self._frame)))
        self._written += len(packed)
        self._frame = bytearray()
        if self._written >= BUNDLE_BYTES:
            self._end_bundle()

    def _end_bundle(self) -> None:
        table = b"".join(struct.pack("<II", *sizes) for sizes in self._sizes) + struct.pack(_FOOTER, len(self._sizes), 0, _SEEKABLE)
        self._file.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self._file.close()
        self._file = None

    def close(self) -> None:
        if self._frame:
            self._end_frame()
        if self._file is not None:
            self._end_bundle()


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, fs: pafs.FileSystem, path: str) -> None:
        self._file = fs.open_input_file(path)
        size = self._file.size()
        frames, _, magic = struct.unpack(_FOOTER, self._file.read_at(_FOOTER_BYTES, size - _FOOTER_BYTES))
        if magic != _SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        table = self._file.read_at(8 * frames, size - _FOOTER_BYTES - 8 * frames)
        self._sizes = list(struct.iter_unpack("<II", table))
        self._starts = [0]
        for packed, _ in self._sizes:
            self._starts.append(self._starts[-1] + packed)

    def frame(self, number: int) -> bytes:
        packed, size = self._sizes[number]
        return zstandard.ZstdDecompressor().decompress(self._file.read_at(packed, self._starts[number]), max_output_size=size)

    def close(self) -> None:
        self._file.close()


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for every row of ``pages`` (page_id, url, html) below ``folder``.

    Returns the stored index: ``page_id``, ``bundle``, ``frame``, ``start`` and ``length``.
    Of records with equal payloads of ``MIN_REVISIT_BYTES`` or more, the one with the
    smallest id is written whole and the others refer to it; rows that repeat that id, or
    have none, are written whole too. A null html is an empty payload. ``date`` is the
    records' WARC-Date.

    A task that runs again writes files of its own, and the index lists only those of
    the attempt that succeeded.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("html"))
    rows = rows.withColumns({"digest": F.sha2("html", 256), "size": F.octet_length("html")})
    copies = rows.where(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    # Only payloads that occur again; their size decides how Spark joins them.
    copies = stored(copies.where("n > 1").select("digest", "first"), "repeated_payloads")
    records = rows.join(copies, "digest", "left").select("page_id", "url", "html", "size", "digest", "first")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pafs.FileSystem.from_uri(folder if "://" in folder else f"file://{folder}")
        fs.create_dir(root, recursive=True)
        task = TaskContext.get()
        writer = BundleWriter(fs, f"{root}/pages-{task.partitionId():05d}-{task.taskAttemptId()}")
        for batch in batches:
            places = []
            for page_id, url, html, size, digest, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                again = first is not None and page_id is not None and page_id > first
                places.append((page_id, *writer.add(_record(page_id, url, None if again else html.encode(), size, digest, first, date))))
            if places:
                columns = [pa.array(c, t) for c, t in zip(zip(*places, strict=True), (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()), strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=["page_id", "bundle", "frame", "start", "length"])
        writer.close()

    return stored(records.mapInArrow(write, _INDEX), "archive_index")


_HEADERS = re.compile(rb"^([A-Za-z-]+): *(.*?)\r$", re.M)
_RECORD = (
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("record_type", pa.string()),
    ("refers_to", pa.int64()),
    ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()),
    ("payload", pa.binary()),
)


def _number(urn: bytes | None) -> int | None:
    digits = (urn or b"").removeprefix(b"<urn:page:").removesuffix(b">")
    return int(digits) if digits else None


def _parse(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = dict(_HEADERS.findall(head + b"\r\n"))
    block = rest[: int(warc[b"Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(dict(_HEADERS.findall(http + b"\r\n"))[b"Content-Length"])
    kind, digest = warc[b"WARC-Type"].decode(), warc[b"WARC-Payload-Digest"].decode().removeprefix("sha256:")
    if kind == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"record {warc[b'WARC-Record-ID'].decode()} is damaged")
    return (
        _number(warc[b"WARC-Record-ID"]),
        warc[b"WARC-Target-URI"].decode(),
        kind,
        _number(warc.get(b"WARC-Refers-To")),
        size,
        digest,
        payload if kind == "response" else None,
    )


def read_records(index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records that the rows of ``index`` (all or some) point to, one row each.

    ``payload`` is null for revisits and where ``payloads`` is false; ``payload_bytes`` and
    ``payload_digest`` are those of the full payload in any case. Each payload is checked
    against its digest.
    """
    wanted = [c for c in _RECORD if payloads or c[0] != "payload"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, _ = pafs.FileSystem.from_uri(folder if "://" in folder else f"file://{folder}")
        reader, at, frame = None, (None, None), b""
        for batch in batches:
            found, held = [], 0
            for bundle, number, start, length in zip(*(batch.column(c).to_pylist() for c in ("bundle", "frame", "start", "length")), strict=True):
                if bundle != at[0]:
                    if reader:
                        reader.close()
                    reader = BundleReader(fs, bundle)
                if (bundle, number) != at:
                    at, frame = (bundle, number), reader.frame(number)
                found.append(_parse(frame[start : start + length])[: len(wanted)])
                held += length if payloads else 0
                if held > FRAME_BYTES * 16:
                    yield _batch(found, wanted)
                    found, held = [], 0
            if found:
                yield _batch(found, wanted)
        if reader:
            reader.close()

    kinds = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}
    # The index is tiny beside the records it points to, so its size must not set the tasks.
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, int(index.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    by_file = index.repartition(tasks, "bundle").sortWithinPartitions("bundle", "frame", "start")
    return by_file.mapInArrow(read, ", ".join(f"{name} {kinds[kind]}" for name, kind in wanted))


def _batch(found: list[tuple], columns: list) -> pa.RecordBatch:
    arrays = [pa.array(c, kind) for c, (_, kind) in zip(zip(*found, strict=True), columns, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, names=[name for name, _ in columns])
