"""Removal of byte strings that an earlier document already has.

A byte goes if a string of 50 bytes that covers it also occurs in a document with a
smaller id. Sorting the suffixes of a whole corpus finds such strings, but no machine
holds them, so the corpus is cut into many small collections first, such that equal
strings always meet:

1. Of the 24-byte strings inside a 50-byte string, the one with the smallest hash is its
   anchor. Equal strings have equal anchors at equal places. Only anchors that occur in
   two documents matter.
2. The text around each such anchor is sent to the collection of its anchor, lined up so
   that anchors share a column.
3. A collection's suffix order is built column by column from the right: each round puts
   one symbol of every text in front and updates the order (the collection's
   Burrows-Wheeler transform is the symbols in that order) and the common prefixes of
   neighbours. Neighbours that share 50 symbols are equal strings. The columns lie in a
   temporary file that is read one after the other.

Texts themselves are never shuffled. They are written once, in numbered parts, and each
later step fetches what concerns a part from the shared folder.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.dataset as pads
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerozone.llm.frames import stored
from aerozone.llm.text_blocks import SpanHasher, Spans, TextBlock, blocks, mix, runs
from aerozone.session import run_folder

STRING_BYTES = 50
ANCHOR_BYTES = 24
# A string has this many places where its anchor can begin.
_PLACES = STRING_BYTES - ANCHOR_BYTES + 1
# Columns of a collection: from the first string around an anchor to the last one's end.
_COLUMNS = STRING_BYTES + _PLACES - 1
_NO_ID = np.iinfo(np.int64).max
_BLOBS = "bucket int, part long, data binary"


@dataclass
class _Anchors:
    """Anchors of a block, with the first and last string start that each one serves."""

    at: np.ndarray
    first: np.ndarray
    last: np.ndarray
    text: np.ndarray
    hashes: np.ndarray


def _anchors(block: TextBlock, hasher: SpanHasher) -> _Anchors:
    n = len(block.data)
    none = np.empty(0, np.int64)
    if n < STRING_BYTES:
        return _Anchors(none, none, none, none, none.astype(np.uint64))
    starts = np.arange(n - ANCHOR_BYTES + 1)
    hashes = hasher(block, Spans(starts, starts + ANCHOR_BYTES, starts))
    # The place in the low half makes the leftmost of equal hashes the smallest.
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | starts.astype(np.uint64)
    reach = 1
    while reach < _PLACES:
        step = min(reach, _PLACES - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    text = np.searchsorted(block.ends, np.arange(len(least)), "right")
    whole = np.flatnonzero(np.arange(len(least)) + STRING_BYTES <= block.ends[text])
    at = (least[whole] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    if not len(at):
        return _Anchors(none, none, none, none, none.astype(np.uint64))
    # Strings that follow each other mostly share their anchor.
    new = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    end = np.concatenate([new[1:], [len(at)]]) - 1
    return _Anchors(at[new], whole[new], whole[end], text[whole[new]], hashes[at[new]])


def _dealt(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """An order that groups keys by bucket, and where each bucket begins in it."""
    bucket = (mix(keys) >> np.uint64(32)).astype(np.int64) % buckets
    order = np.argsort(bucket, kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1))


def _blob_batch(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    buckets, parts, data = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(buckets, pa.int32()), pa.array(parts, pa.int64()), pa.array(data, pa.binary())], names=["bucket", "part", "data"])


def _text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, TextBlock, np.ndarray, np.ndarray]]:
    """Blocks of texts of one part each, with the rows' numbers and ids."""
    for batch in batches:
        part = np.asarray(batch.column("row")) >> 33
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            own = batch.slice(low, high - low)
            row = np.asarray(own.column("row"))
            ids = own.column("id").fill_null(_NO_ID).to_numpy(zero_copy_only=False)
            for block in blocks(own.column("text")):
                yield int(part[low]), block, row[block.first : block.last], ids[block.first : block.last]


# Anchors are told apart by this many bytes; a false match costs some work and no result.
_KEY_BYTES = 6


def _keys(hashes: np.ndarray) -> np.ndarray:
    """Anchor hashes cut to their key, with the lowest bit free."""
    return hashes >> np.uint64(65 - 8 * _KEY_BYTES) << np.uint64(1)


def _pack_keys(keys: np.ndarray) -> bytes:
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES].tobytes()


def _unpack_keys(data: pa.Buffer) -> np.ndarray:
    own = np.frombuffer(data, np.uint8).reshape(-1, _KEY_BYTES)
    return np.pad(own, ((0, 0), (0, 8 - _KEY_BYTES))).view("<u8").ravel()


def _emit_anchors(buckets: int) -> Callable:
    """The distinct anchor keys of each block; the lowest bit tells of a second document."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for part, block, _, _ in _text_blocks(batches):
            found = _anchors(block, hasher)
            keys = _keys(found.hashes)
            order = np.lexsort((found.text, keys))
            keys, text = keys[order], found.text[order]
            new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
            end = np.concatenate([new[1:], [len(keys)]]).astype(np.int64) - 1
            several = (text[end] != text[new]).astype(np.uint64) if len(new) else np.empty(0, np.uint64)
            keys = keys[new]
            order, at = _dealt(keys, buckets)
            keys = (keys | several)[order]
            rows = [(b, part, _pack_keys(keys[at[b] : at[b + 1]])) for b in np.flatnonzero(np.diff(at)).tolist()]
            if rows:
                yield _blob_batch(rows)

    return emit


def _by_part(bucket: int, parts: np.ndarray, data: np.ndarray, pack: Callable = np.ndarray.tobytes) -> pa.Table:
    """One row per part with that part's records."""
    order = np.argsort(parts, kind="stable")
    parts, data = parts[order], data[order]
    cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(parts)] if len(parts) else [0]
    rows = [(bucket, int(parts[a]), pack(data[a:b])) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return pa.Table.from_batches([_blob_batch(rows)] if rows else [], pa.schema([("bucket", pa.int32()), ("part", pa.int64()), ("data", pa.binary())]))


def _read(table: pa.Table, unpack: Callable) -> tuple[int, np.ndarray, np.ndarray]:
    """All records of a bucket, and the part that each came from."""
    each = [unpack(x.as_buffer()) for x in table.column("data")]
    parts = np.repeat(table.column("part").to_numpy(), [len(x) for x in each])
    return table.column("bucket")[0].as_py(), parts, np.concatenate(each)


def _shared_anchors(table: pa.Table) -> pa.Table:
    """Tell each part which of its anchors occur in another document."""
    bucket, parts, keys = _read(table, _unpack_keys)
    plain = keys & ~np.uint64(1)
    order = np.argsort(plain)
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = plain[order[1:]] == plain[order[:-1]]
    shared = (keys & np.uint64(1)).astype(bool)
    shared[order] |= same[1:] | same[:-1]
    return _by_part(bucket, parts[shared], plain[shared], _pack_keys)


class _PartFiles:
    """Reads what a table partitioned by ``part`` holds for one part."""

    def __init__(self, folder: str, unpack: Callable) -> None:
        self._fs, self._root = pafs.FileSystem.from_uri(folder if ":/" in folder else f"file://{folder}")
        self._unpack, self._part, self._found = unpack, None, unpack(pa.py_buffer(b""))

    def __call__(self, part: int, order: str | None = None) -> np.ndarray:
        if part != self._part:
            path = f"{self._root}/part={part}"
            self._part, self._found = part, self._unpack(pa.py_buffer(b""))
            if self._fs.get_file_info(path).type != pafs.FileType.NotFound:
                data = pads.dataset(path, filesystem=self._fs, format="parquet").to_table(columns=["data"]).column("data")
                self._found = np.concatenate([self._found, *(self._unpack(x.as_buffer()) for x in data)])
            self._found = np.sort(self._found, order=order)
        return self._found


# A text around an anchor: where it came from, its first and last string start as columns,
# and its symbols. The byte at column c lies at base + c in its document.
_PIECE = np.dtype([("row", "<i8"), ("id", "<i8"), ("base", "<i8"), ("first", "u1"), ("last", "u1"), ("symbols", "u1", (_COLUMNS,))])
# A run of bytes of a document that goes.
_GONE = np.dtype([("row", "<i8"), ("start", "<i8"), ("end", "<i8")])


def _pack_pieces(pieces: np.ndarray) -> bytes:
    """Pieces field by field, as like symbols compress well."""
    fields = b"".join(np.ascontiguousarray(pieces[name]).tobytes() for name in _PIECE.names)
    return zstandard.ZstdCompressor(level=1).compress(fields)


def _unpack_pieces(data: pa.Buffer) -> np.ndarray:
    fields = zstandard.ZstdDecompressor().decompress(data)
    pieces, at = np.empty(len(fields) // _PIECE.itemsize, _PIECE), 0
    for name in _PIECE.names:
        field = np.frombuffer(fields, _PIECE[name], len(pieces), at)
        pieces[name], at = field, at + _PIECE[name].itemsize * len(pieces)
    return pieces


def _unpack_gone(data: pa.Buffer) -> np.ndarray:
    return np.frombuffer(data, _GONE)


def _emit_pieces(folder: str, buckets: int) -> Callable:
    """The text around each shared anchor.

    Of equal pieces in a block, only those of the smallest id go on. The others are settled
    here and sent to buckets that pass them on, so a passage that a third of all documents share costs its collection
    one piece for each block.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, shared = SpanHasher(), _PartFiles(folder, _unpack_keys)
        for part, block, row, ids in _text_blocks(batches):
            found = _anchors(block, hasher)
            wanted, keys = shared(part), _keys(found.hashes)
            if not len(wanted) or not len(keys):
                continue
            hit = np.flatnonzero(wanted[np.minimum(np.searchsorted(wanted, keys), len(wanted) - 1)] == keys)
            if not len(hit):
                continue
            at, first, last, text, keys = found.at[hit], found.first[hit], found.last[hit], found.text[hit], keys[hit]
            whole = hasher(block, Spans(first, last + STRING_BYTES, text)) ^ mix((at - first).astype(np.uint64))
            owner = ids[text]
            order = np.lexsort((owner, whole))
            new = np.concatenate([[True], whole[order[1:]] != whole[order[:-1]]])
            least = np.empty(len(order), np.int64)
            least[order] = owner[order][np.flatnonzero(new)][np.cumsum(new) - 1]
            begins = block.starts[text]

            rows = []
            settled = owner > least
            if settled.any():
                gone = np.empty(int(settled.sum()), _GONE)
                gone["row"], gone["start"] = row[text[settled]], (first - begins)[settled]
                gone["end"] = (last - begins)[settled] + STRING_BYTES
                rows.append((buckets + part % buckets, part, gone.tobytes()))
            on = np.flatnonzero(~settled)
            pieces = np.zeros(len(on), _PIECE)
            base = at[on] - (_PLACES - 1)
            pieces["row"], pieces["id"], pieces["base"] = row[text[on]], owner[on], base - begins[on]
            pieces["first"], pieces["last"] = first[on] - base, last[on] - base
            where = base[:, None] + np.arange(_COLUMNS)
            inside = (where >= first[on, None]) & (where < last[on, None] + STRING_BYTES)
            pieces["symbols"] = np.where(inside, block.data[np.clip(where, 0, len(block.data) - 1)], 0)
            order, cuts = _dealt(keys[on], buckets)
            pieces = pieces[order]
            rows += [(b, part, _pack_pieces(pieces[cuts[b] : cuts[b + 1]])) for b in np.flatnonzero(np.diff(cuts)).tolist()]
            yield _blob_batch(rows)

    return emit


def _prefix_minima(common: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each entry of a new order, the least common prefix between it and the entry before
    it, in the old order; meaningless where the two don't stand in their old order."""
    low, high = order[:-1] + 1, order[1:] + 1
    forward = low < high
    bounds = np.stack([np.where(forward, low, 0), np.where(forward, high, 1)], axis=1).ravel()
    return np.minimum.reduceat(np.append(common, 0), bounds)[::2]


def repeated_strings(pieces: np.ndarray) -> np.ndarray:
    """Which strings of a collection an earlier document has: a row per piece, a column per
    string start."""
    gone = np.zeros((len(pieces), _PLACES), bool)
    with tempfile.TemporaryFile() as columns:
        for column in range(_COLUMNS - 1, -1, -1):
            columns.write(np.ascontiguousarray(pieces["symbols"][:, column]).tobytes())
        columns.seek(0)
        order = np.arange(len(pieces))
        # Before the first round all suffixes are empty and equal.
        common = np.zeros(len(pieces), np.uint8)
        for column in range(_COLUMNS - 1, -1, -1):
            symbols = np.frombuffer(columns.read(len(pieces)), np.uint8)[order]
            turned = np.argsort(symbols, kind="stable")
            same = symbols[turned[1:]] == symbols[turned[:-1]]
            fresh = np.zeros(len(pieces), np.uint8)
            fresh[1:] = np.where(same, np.minimum(_prefix_minima(common, turned), _COLUMNS - 1) + 1, 0)
            order, common = order[turned], fresh
            if column < _PLACES:
                serves = (pieces["first"][order] <= column) & (pieces["last"][order] >= column)
                ids = np.where(serves, pieces["id"][order], _NO_ID)
                group = np.flatnonzero(common < STRING_BYTES)
                least = np.repeat(np.minimum.reduceat(ids, group), np.diff(np.append(group, len(ids))))
                gone[order, column] = serves & (least < pieces["id"][order])
    return gone


def _compare(buckets: int) -> Callable:
    """Find a collection's repeated strings and tell each part which bytes go."""

    def compare(table: pa.Table) -> pa.Table:
        if table.column("bucket")[0].as_py() >= buckets:
            return table
        return _gone_bytes(*_read(table, _unpack_pieces))

    return compare


def _gone_bytes(bucket: int, parts: np.ndarray, pieces: np.ndarray) -> pa.Table:
    covered = np.zeros((len(pieces), _PLACES + 2), np.int8)
    covered[:, 1:-1] = repeated_strings(pieces)
    change = np.diff(covered, axis=1)
    piece, start = np.nonzero(change == 1)
    _, end = np.nonzero(change == -1)
    out = np.empty(len(piece), _GONE)
    out["row"], out["start"] = pieces["row"][piece], pieces["base"][piece] + start
    out["end"] = pieces["base"][piece] + end - 1 + STRING_BYTES
    return _by_part(bucket, parts[piece], out)


def _cut(folder: str) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        removed = _PartFiles(folder, _unpack_gone)
        for part, block, row, ids in _text_blocks(batches):
            gone = removed(part, "row")
            # A part's rows are numbered in order, and a block holds neighbouring rows.
            gone = gone[np.searchsorted(gone["row"], row[0]) : np.searchsorted(gone["row"], row[-1], "right")]
            begins = block.starts[np.searchsorted(row, gone["row"])]
            depth = np.bincount(begins + gone["start"], minlength=len(block.data) + 1)
            depth -= np.bincount(begins + gone["end"], minlength=len(block.data) + 1)
            goes = np.cumsum(depth[:-1]) > 0
            spans = np.bincount(runs(block, goes).text, minlength=len(row))
            kept = [block.data[a:b][~goes[a:b]].tobytes() for a, b in zip(block.starts.tolist(), block.ends.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, pa.int64(), mask=ids == _NO_ID),
                    pa.array(block.ends - block.starts),
                    pa.array(block.per_text(goes)),
                    pa.array(spans),
                    pa.array(kept, pa.binary()),
                    pa.array([hashlib.sha256(x).hexdigest() for x in kept]),
                ],
                names=["id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"],
            )

    return cut


def _store_by_part(df: DataFrame, name: str) -> str:
    folder = f"{run_folder(df.sparkSession, name)}/{name}.parquet"
    df.select("part", "data").repartition("part").write.partitionBy("part").parquet(folder)
    return folder


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs),
    ``kept`` (the bytes left, which may cut a character) and ``kept_sha256``.

    Strings are judged on the texts as given and never cross documents. Ids are whole
    numbers. Rows with the same id don't count as earlier than each other; a row without an
    id counts as later than all others. A null text is empty.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    row = F.monotonically_increasing_id().alias("row")
    rows = stored(docs.select(row, F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text")), "numbered_texts")
    anchors = rows.mapInArrow(_emit_anchors(buckets), _BLOBS)
    shared = _store_by_part(anchors.groupBy("bucket").applyInArrow(_shared_anchors, _BLOBS), "shared_anchors")
    pieces = rows.mapInArrow(_emit_pieces(shared, buckets), _BLOBS)
    removed = _store_by_part(pieces.groupBy("bucket").applyInArrow(_compare(buckets), _BLOBS), "removed_bytes")
    result = "id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
    return rows.mapInArrow(_cut(removed), result).withColumnRenamed("id", id_col)
