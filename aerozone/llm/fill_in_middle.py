"""Fill-in-the-middle training texts: the middle of a document goes behind its two ends.

A document is cut into pieces of some thousand words, each with its place in the output.
A secondary sort (repartition by document, sort by place within the partitions) brings them
into that order, and a task reads them as a stream. Checksums of whole texts therefore need
the memory of one piece, however long a document is. Restoring works the same way: the marks
in the output tell which part a piece belongs to, and a second sort puts the parts back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerozone.llm.text_blocks import TextBlock, blocks, byte_table, runs

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = (PREFIX, MIDDLE, SUFFIX)
SEED = 42
# Of 100 documents, this many are rearranged, and of 100 of those this many begin with the suffix.
REARRANGED, SUFFIX_FIRST = 50, 80
PIECE_WORDS = 8192
_BLANK = byte_table(b" \t\n\v\f\r")
_FACTS = ("id", "n", "form", "prefix_chars", "middle_chars")
_SUMS = ("output_sha256", "restored_sha256")


def _draws(id_col: str, seed: int) -> list[Column]:
    """Four numbers that depend on the seed and the document's id only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, first, 8), 16, 10).cast("long") for first in (1, 9, 17, 25)]


def _parts(block: TextBlock, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The units of each text, where its middle begins and ends, and the ends of all words.

    A unit is a word with the white space before it; white space at the end is one more.
    """
    words = runs(block, ~_BLANK[block.data])
    first = np.searchsorted(words.text, np.arange(len(block.starts) + 1))
    n_words = np.diff(first)
    ends = np.append(words.ends, 0)
    last = np.where(n_words > 0, ends[first[1:] - 1], block.starts)
    n = n_words + (last < block.ends)
    cuts = np.sort(np.stack([low % (n + 1), high % (n + 1)]), axis=0)
    at = np.where(cuts > n_words, block.ends, ends[np.minimum(first[:-1] + cuts, len(ends)) - 1])
    start, end = np.where(cuts == 0, block.starts, at)
    return n, start, end, words.ends


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 33
    pack = zstandard.ZstdCompressor().compress
    for batch in batches:
        for block in blocks(batch.column("text")):
            rows = batch.slice(block.first, len(block.starts))
            forms = rows.column("form").to_pylist()
            n, start, end, word_ends = _parts(block, rows.column("low").to_numpy(), rows.column("high").to_numpy())
            chars = np.zeros(len(block.data) + 1, np.int64)
            np.cumsum((block.data & 0xC0) != 0x80, out=chars[1:])
            raw, owner, place, final, pieces = block.data.tobytes(), [], [], [], []
            spans = zip(forms, block.starts.tolist(), start.tolist(), end.tolist(), block.ends.tolist(), strict=True)
            for row, (form, a, b, c, d) in enumerate(spans):
                prefix, middle, suffix = (PREFIX, a, b), (MIDDLE, b, c), (SUFFIX, c, d)
                order = {"plain": [("", a, d)], "psm": [prefix, suffix, middle], "spm": [suffix, prefix, middle]}[form]
                step = 0
                for mark, low, high in order:
                    inner = word_ends[slice(*np.searchsorted(word_ends, (low, high), "right"))][PIECE_WORDS - 1 :: PIECE_WORDS]
                    edges = [low, *inner[inner < high].tolist(), high]
                    for left, right in zip(edges, edges[1:], strict=False):
                        owner.append(row)
                        place.append(step)
                        final.append(False)
                        pieces.append(pack((mark.encode() if left == low else b"") + raw[left:right]))
                        step += 1
                final[-1] = True
            plain = np.array([form == "plain" for form in forms], bool)
            at = pa.array(owner, pa.int64())
            per_text = [
                pa.array(number + np.arange(len(n))),
                rows.column("id"),
                pa.array(n),
                rows.column("form"),
                pa.array(chars[start] - chars[block.starts], mask=plain),
                pa.array(chars[end] - chars[start], mask=plain),
            ]
            document, *others = [column.take(at) for column in per_text]
            number += len(n)
            yield pa.RecordBatch.from_arrays(
                [document, pa.array(place, pa.int64()), pa.array(final), *others, pa.array(pieces, pa.binary())],
                names=["document", "place", "last", *_FACTS, "piece"],
            )


def cut_for_middle(docs: DataFrame, seed: int = SEED, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The output of every document in pieces: ``document``, ``place`` in it and ``piece``
    (compressed), each with the document's ``id``, ``n`` units, ``form`` and the characters
    of its prefix and middle.

    ``form`` is ``plain`` for texts left as they are: empty or null ones, those that hold a
    mark, and a share drawn by id. Rows that repeat an id are documents of their own, and a
    null id draws like an empty one. ``docs`` has to come from stored tables, so that a task
    that runs again numbers its documents the same way.
    """
    low, high, drawn, first = _draws(id_col, seed)
    text = F.coalesce(F.col(text_col), F.lit(""))
    plain = (text == "") | (drawn % 100 >= REARRANGED)
    for mark in MARKS:
        plain = plain | F.contains(text, F.lit(mark))
    form = F.when(plain, "plain").when(first % 100 < SUFFIX_FIRST, "spm").otherwise("psm")
    rows = docs.select(F.col(id_col).alias("id"), low.alias("low"), high.alias("high"), form.alias("form"), text.alias("text"))
    facts = f"id {rows.schema['id'].dataType.simpleString()}, n long, form string, prefix_chars long, middle_chars long"
    return rows.mapInArrow(_cut, f"document long, place long, last boolean, {facts}, piece binary")


def _sorted(pieces: DataFrame) -> DataFrame:
    return pieces.repartition("document").sortWithinPartitions("document", "place")


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack, held = zstandard.ZstdDecompressor().decompress, []
    for batch in batches:
        take, texts = [], []
        for n, (last, piece) in enumerate(zip(batch.column("last").to_pylist(), batch.column("piece").to_pylist(), strict=True)):
            held.append(unpack(piece))
            if last:
                take.append(n)
                texts.append(b"".join(held).decode())
                held = []
        rows = batch.select(["id", "form"]).take(pa.array(take, pa.int64()))
        yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], names=["id", "form", "text"])


def output_texts(pieces: DataFrame) -> DataFrame:
    """The training text of every document: ``id``, ``form`` and ``text``."""
    kind = pieces.schema["id"].dataType.simpleString()
    return _sorted(pieces).mapInArrow(_join, f"id {kind}, form string, text string")


def _read_output(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum each output up, and give its pieces their places in the original text.

    The row behind a document's last piece carries its sums. A plain output is the original
    text, so its sums are complete here.
    """
    unpack, pack = zstandard.ZstdDecompressor().decompress, zstandard.ZstdCompressor().compress
    digest, part = hashlib.sha256(), 0
    for batch in batches:
        take, places, outputs, restored, pieces = [], [], [], [], []
        columns = [batch.column(name).to_pylist() for name in ("place", "form", "last", "piece")]
        for n, (place, form, last, packed) in enumerate(zip(*columns, strict=True)):
            piece = unpack(packed)
            digest.update(piece)
            if form != "plain":
                mark = piece[: len(PREFIX)].decode(errors="replace")
                if mark in MARKS:
                    part, piece = MARKS.index(mark), piece[len(mark) :]
                    packed = pack(piece)
                take.append(n)
                places.append((part << 40) + place)
                outputs.append(None)
                restored.append(None)
                pieces.append(packed)
            if last:
                take.append(n)
                places.append(len(MARKS) << 40)
                outputs.append(digest.hexdigest())
                restored.append(outputs[-1] if form == "plain" else None)
                pieces.append(None)
                digest = hashlib.sha256()
        rows = batch.take(pa.array(take, pa.int64()))
        kept = [rows.column(name) for name in _FACTS]
        sums = [pa.array(values, pa.string()) for values in (outputs, restored)]
        yield pa.RecordBatch.from_arrays(
            [rows.column("document"), pa.array(places, pa.int64()), *kept, *sums, pa.array(pieces, pa.binary())],
            names=["document", "place", *_FACTS, *_SUMS, "piece"],
        )


def _read_restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the restored texts up; one row per document."""
    unpack, digest = zstandard.ZstdDecompressor().decompress, hashlib.sha256()
    for batch in batches:
        take, restored = [], []
        columns = [batch.column(name).to_pylist() for name in ("piece", "restored_sha256")]
        for n, (piece, known) in enumerate(zip(*columns, strict=True)):
            if piece is not None:
                digest.update(unpack(piece))
                continue
            take.append(n)
            restored.append(known or digest.hexdigest())
            digest = hashlib.sha256()
        rows = batch.take(pa.array(take, pa.int64()))
        kept = [rows.column(name) for name in (*_FACTS, "output_sha256")]
        yield pa.RecordBatch.from_arrays([*kept, pa.array(restored, pa.string())], names=[*_FACTS, *_SUMS])


def check_restoration(pieces: DataFrame) -> DataFrame:
    """Checksums of every output and of the original text restored from it: ``id``, ``n``,
    ``form``, ``prefix_chars``, ``middle_chars``, ``output_sha256`` and ``restored_sha256``.

    The output is read in its order, which tells by the marks where each piece belongs. The
    pieces are then sorted into the order of the original text and read again.
    """
    facts = f"id {pieces.schema['id'].dataType.simpleString()}, n long, form string, prefix_chars long, middle_chars long"
    sums = f"{facts}, output_sha256 string, restored_sha256 string"
    back = _sorted(pieces).mapInArrow(_read_output, f"document long, place long, {sums}, piece binary")
    return _sorted(back).mapInArrow(_read_restored, sums)
