"""Short codes for vectors: each part of a vector becomes the number of its nearest entry in
that part's codebook (product quantization), fitted by K-Means over all vectors.

Most work of K-Means is to find out that nothing has changed. Each part of a vector therefore
keeps a lower bound for its distance to every entry but its own, and the round in which it was
measured. As all former codebooks are kept, the bound falls only by the net way that an entry
has moved since that round, which is shorter than the sum of its steps. Where the distance to
the own entry is still below the bound, no other entry has to be looked at.

All arithmetic that decides is on whole numbers, so results are the same on every machine and
in every order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerozone.llm.frames import schema_of, stored

PARTS, ENTRIES, ROUNDS = 16, 64, 2
SCALE = 256
# Larger components are cut to this size, so that squared distances stay exact.
_LARGEST = 1 << 26
# Bounds are rounded; a part this close to its bound, relative to it, is compared again.
_MARGIN = 1e-6
# The bound where there is no other entry.
_FAR = 1e30


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)


def _lists(values: np.ndarray) -> pa.Array:
    rows, width = values.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * width), pa.array(values.ravel()))


def _nearest(x: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each row, and the distance to the nearest but that one."""
    # The row's own square is the same for all entries.
    square = (book * book).sum(axis=1)
    far = square - 2 * (x @ book.T)
    rows = np.arange(len(x))
    entry = far.argmin(axis=1)
    if len(book) == 1:
        return entry, np.full(len(x), _FAR)
    far[rows, entry] = np.iinfo(np.int64).max
    return entry, np.sqrt((far.min(axis=1) + (x * x).sum(axis=1)).astype(float))


def _moved(books: np.ndarray, since: int) -> np.ndarray:
    """For each part and entry: the longest net way of any other entry since a round."""
    way = np.sqrt(((books[-1] - books[since]).astype(float) ** 2).sum(axis=2))
    longest, order = way.argmax(axis=1), np.sort(way, axis=1)
    others = np.repeat(order[:, -1:], way.shape[1], axis=1)
    others[np.arange(len(way)), longest] = order[:, -2] if way.shape[1] > 1 else 0
    return others


def reassign(x: np.ndarray, books: np.ndarray, entry: np.ndarray, bound: np.ndarray, stamp: np.ndarray) -> tuple[np.ndarray, int]:
    """Move every part of the vectors ``x`` to its nearest entry in the newest of ``books``.

    ``books`` holds all codebooks so far (round, part, entry, component). ``entry``, ``bound``
    and ``stamp`` (vector, part) are brought up to date. Returns the squared distances and
    how many parts had to be compared with all entries.
    """
    moved = np.stack([_moved(books, since) for since in range(len(books))])
    error, compared = np.empty(entry.shape, np.int64), 0
    for part, book in enumerate(books[-1]):
        own = x[:, part]
        error[:, part] = ((own - book[entry[:, part]]) ** 2).sum(axis=1)
        way = moved[stamp[:, part], part, entry[:, part]]
        sure = np.sqrt(error[:, part].astype(float)) + _MARGIN * (bound[:, part] + way) < bound[:, part] - way
        open_ = np.flatnonzero(~sure)
        if len(open_):
            entry[open_, part], bound[open_, part] = _nearest(own[open_], book)
            stamp[open_, part] = len(books) - 1
            error[open_, part] = ((own[open_] - book[entry[open_, part]]) ** 2).sum(axis=1)
            compared += len(open_)
    return error, compared


def _assigned(rows: DataFrame, books: np.ndarray) -> DataFrame:
    """``rows`` with the entries of the newest codebooks, and the bounds for the next ones."""
    parts, width = books.shape[1], books.shape[3]
    kept = [name for name in rows.columns if name not in ("x", "entry", "bound", "stamp", "error")]
    first = "entry" not in rows.columns

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x")).astype(np.int64).reshape(-1, parts, width)
            if first:
                # No bound yet, so all entries are compared.
                entry, bound, stamp = (np.zeros((len(x), parts), kind) for kind in (np.int16, np.float32, np.int16))
            else:
                entry, bound, stamp = (_matrix(batch.column(name)).reshape(-1, parts).copy() for name in ("entry", "bound", "stamp"))
            error, _ = reassign(x, books, entry, bound, stamp)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in kept), batch.column("x"), *map(_lists, (entry, bound, stamp)), pa.array(error.sum(axis=1))],
                names=[*kept, "x", "entry", "bound", "stamp", "error"],
            )

    fields = [rows.schema[name] for name in kept]
    return rows.mapInArrow(assign, schema_of(fields, "x array<int>, entry array<short>, bound array<float>, stamp array<short>, error long"))


def _centres(rows: DataFrame, book: np.ndarray) -> np.ndarray:
    """The codebooks with every used entry moved to the middle of its parts, rounded down."""
    parts, entries, width = book.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * entries, width + 1), np.int64)
        for batch in batches:
            x = _matrix(batch.column("x")).astype(np.int64).reshape(-1, width)
            entry = _matrix(batch.column("entry")).astype(np.int64).reshape(-1, parts)
            place = (entry + np.arange(parts) * entries).ravel()
            for n in range(width):
                # Sums of a batch stay below 2**53, where they are exact.
                total[:, n] += np.bincount(place, x[:, n], parts * entries).astype(np.int64)
            total[:, width] += np.bincount(place, minlength=parts * entries)
        used = np.flatnonzero(total[:, width])
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(total[used, n]) for n in range(width + 1))], names=["place", *names])

    names = [f"s{n}" for n in range(width + 1)]
    partial = rows.select("x", "entry").mapInArrow(sums, "place long, " + ", ".join(f"{name} long" for name in names))
    moved = book.reshape(parts * entries, width).copy()
    # One row for each entry of a codebook, whatever the number of vectors.
    for row in partial.groupBy("place").agg(*[F.sum(name).alias(name) for name in names]).collect():
        moved[row["place"]] = [row[name] // row[names[-1]] for name in names[:-1]]
    return moved.reshape(book.shape)


def compress_vectors(
    vectors: DataFrame,
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    keep: Sequence[str] = (),
) -> tuple[DataFrame, np.ndarray]:
    """Code every vector by fitted codebooks; returns the coded rows and the codebooks.

    Rows have the id, the columns ``keep``, ``code`` (a byte per part) and ``error``, the
    squared distance between the vector and its code, in units of 1 / 256. The codebooks are
    whole numbers (part, entry, component).

    Components are rounded down to 1 / 256, and cut at +-2**18. Vectors that are null or empty
    or hold a null, NaN or infinite component are left out, and so are those of another length
    than that of the smallest id. Codebooks begin with the vectors of the smallest ids; of
    rows that repeat an id, the smallest vector is taken. Rows without an id are coded but
    begin no entry. A table without vectors gives no rows and empty codebooks.
    """
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = F.transform(vector, lambda v: F.greatest(F.lit(-_LARGEST), F.least(F.lit(_LARGEST), F.floor(v.cast("double") * SCALE))).cast("int"))
    rows = vectors.where(vector.isNotNull() & (F.size(vector) > 0) & finite).select(id_col, *keep, whole.alias("x"))
    ids = [r[0] for r in rows.where(F.col(id_col).isNotNull()).select(id_col).distinct().orderBy(id_col).limit(entries).collect()]
    first = sorted(rows.where(F.col(id_col).isin(ids)).groupBy(id_col).agg(F.min("x")).collect()) if ids else []
    coded = F.lit(None).cast("binary").alias("code"), F.lit(None).cast("long").alias("error")
    if not first:
        return rows.where(F.lit(False)).select(id_col, *keep, *coded), np.zeros((parts, 0, 0), np.int64)
    length = len(first[0][1])
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    rows = rows.where(F.size("x") == length)
    book = np.array([x for _, x in first if len(x) == length], np.int64).reshape(-1, parts, length // parts).transpose(1, 0, 2)
    books = book[None]
    for _ in range(rounds):
        rows = stored(_assigned(rows, books), "coded_vectors")
        books = np.concatenate([books, _centres(rows, books[-1])[None]])
    code = F.unhex(F.array_join(F.transform("entry", lambda e: F.lpad(F.hex(e), 2, "0")), ""))
    return _assigned(rows, books).select(id_col, *keep, code.alias("code"), "error"), books[-1]
