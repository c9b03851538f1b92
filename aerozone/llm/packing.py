"""Packing of documents into fixed windows of tokens, by best-fit decreasing.

A document longer than a window is cut into full windows first. What remains of every
document is placed, longest first, into the open window with the least room that still
holds it. A segment tree over the remaining room finds that window in a few steps.
Each Spark task packs its own share of the pieces, so only a task's last windows can stay
partly empty, however large the corpus is.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerozone.llm.frames import schema_of
from aerozone.llm.text_blocks import SpanHasher, blocks, byte_table, runs

WINDOW_TOKENS = 2048
END_ID = 1
# A block's arrays take some 150 times as much memory.
_BLOCK_BYTES = 1 << 20
_BLANK = byte_table(b" \n")
# Printable ASCII without apostrophes and Latin-1 letters, and how the tokenizer parts them
# before it merges symbols.
_PLAIN = re.compile("[!-&(-~À-ÖØ-öø-ÿ]+")
_PLAIN_PARTS = re.compile("[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")
_REMEMBERED_PARTS = 200_000
_REMEMBERED_WORDS = 1_000_000


class _WordIds:
    """The ids of known words: sorted hashes, and where each word's ids lie in one table."""

    def __init__(self) -> None:
        self.hashes, self.table = np.empty(0, np.uint64), np.empty(0, np.uint32)
        self.offsets, self.sizes = np.empty(0, np.int64), np.empty(0, np.int32)

    def missing(self, hashes: np.ndarray) -> np.ndarray:
        """Which of the hashes, all different, are not known yet."""
        if not len(self.hashes):
            return np.arange(len(hashes))
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.flatnonzero(self.hashes[at] != hashes)

    def add(self, hashes: np.ndarray, coded: list[list[int]]) -> None:
        """Add words that are not known yet, in the order of their hashes."""
        sizes = np.fromiter(map(len, coded), np.int32, len(coded))
        offsets = len(self.table) + np.cumsum(sizes, dtype=np.int64) - sizes
        self.table = np.concatenate([self.table, np.fromiter(chain.from_iterable(coded), np.uint32, int(sizes.sum()))])
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.offsets, self.sizes = (
            np.insert(old, at, new) for old, new in ((self.hashes, hashes), (self.offsets, offsets), (self.sizes, sizes))
        )


def _encoder(tokenizer_path: str, control_tokens: bool):
    """Token ids of all texts of a block, behind each other, and where each text begins.

    The tokenizer treats the parts between blanks independently of each other, and a
    corpus repeats most of its words, so a task remembers the ids of the words it has met.
    Plain words go to the tokenizer's model directly, without its costly normalization.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = not control_tokens
    # Only the tokenizer itself may see the spelling of a control token.
    controls = re.compile("|".join(re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()) or "(?!)")
    hasher, model, met = SpanHasher(), tokenizer.model, _WordIds()
    known: dict[str, list[int]] = {}
    # The model sees a letter beyond ASCII as one symbol for each of its bytes.
    letters = [chr(c) for c in range(0xDF, 0x100) if c != 0xF7]
    as_bytes = str.maketrans({c: tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in letters})

    def plain(word: str) -> list[int]:
        ids = []
        for part in _PLAIN_PARTS.findall(word.lower()):
            if part not in known:
                known[part] = [token.id for token in model.tokenize(part.translate(as_bytes))]
            ids += known[part]
        return ids

    def encode_words(words: list[str]) -> list[list[int]]:
        if len(known) > _REMEMBERED_PARTS:
            known.clear()
        coded = [plain(w) if _PLAIN.fullmatch(w) and not (control_tokens and controls.search(w)) else None for w in words]
        rest = [n for n, ids in enumerate(coded) if ids is None]
        for n, e in zip(rest, tokenizer.encode_batch_fast([words[n] for n in rest], add_special_tokens=False), strict=True):
            coded[n] = e.ids
        return coded

    def encode(block) -> tuple[np.ndarray, np.ndarray]:
        nonlocal met
        words = runs(block, ~_BLANK[block.data])
        hashes, first, which = np.unique(hasher(block, words), return_index=True, return_inverse=True)
        if len(met.hashes) > _REMEMBERED_WORDS:
            met = _WordIds()
        new = met.missing(hashes)
        raw = block.data.tobytes()
        spelled = [raw[a:b].decode() for a, b in zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist(), strict=True)]
        met.add(hashes[new], encode_words(spelled))
        at = np.searchsorted(met.hashes, hashes)
        table, offsets, sizes = met.table, met.offsets[at], met.sizes[at].astype(np.int64)

        each = sizes[which]
        ends = np.zeros(len(each) + 1, np.int64)
        np.cumsum(each, out=ends[1:])
        per_text = np.searchsorted(words.text, np.arange(len(block.starts) + 1))
        # One end id follows each text: shift the texts apart by one place each.
        bounds = ends[per_text] + np.arange(len(per_text))
        ids = np.full(bounds[-1], END_ID, np.uint32)
        within = np.arange(ends[-1]) - np.repeat(ends[:-1], each)
        ids[np.arange(ends[-1]) + np.repeat(words.text, each)] = table[np.repeat(offsets[which], each) + within]
        return ids, bounds

    return encode


def cut_into_pieces(docs: DataFrame, tokenizer_path: str, window: int = WINDOW_TOKENS, text_col: str = "text", keep: Sequence[str] = ("doc_id",), control_tokens: bool = False) -> DataFrame:
    """The token ids of every document, cut into full windows and a rest.

    A text may spell out a control token such as the one that ends a document. With
    ``control_tokens`` it gets that token's id, as the tokenizer does by default; without, it is
    text like any other, so that no document can put control tokens into the training data.

    One row per piece: the columns ``keep``, ``start`` (ids of the document before it),
    ``length``, ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit integers). Every
    document ends with the end id; a null or empty text is that id alone.
    """
    rows = docs.select(*keep, F.col(text_col).alias("_text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer_path, control_tokens)
        for batch in batches:
            for block in blocks(batch.column(batch.num_columns - 1), _BLOCK_BYTES):
                ids, bounds = encode(block)
                tokens = np.diff(bounds)
                pieces = -(-tokens // window)
                row = np.repeat(np.arange(len(tokens)), pieces)
                start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
                length = np.minimum(window, tokens[row] - start)
                # The pieces follow each other as the ids do, so their lengths are the offsets.
                offsets = np.zeros(len(row) + 1, np.int64)
                np.cumsum(length * 4, out=offsets[1:])
                packed = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(row), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(ids, "<u4"))]
                ).cast(pa.binary())
                kept = [c.take(pa.array(row + block.first)) for c in batch.columns[:-1]]
                yield pa.RecordBatch.from_arrays(
                    [*kept, pa.array(start), pa.array(length), pa.array(tokens[row]), packed],
                    names=[*batch.schema.names[:-1], "start", "length", "doc_tokens", "ids"],
                )

    return rows.mapInArrow(cut, schema_of(rows.schema.fields[:-1], "start long, length long, doc_tokens long, ids binary"))


class OpenWindows:
    """Windows that still have room, in a segment tree indexed by how much."""

    def __init__(self, window: int) -> None:
        self._window = window
        self._size = 1 << (window + 1).bit_length()
        self._tree = [0] * (2 * self._size)
        self._open: list[list[int]] = [[] for _ in range(window + 1)]
        self.count = 0

    def _add(self, room: int, change: int) -> None:
        node = room + self._size
        while node:
            self._tree[node] += change
            node >>= 1

    def _tightest(self, length: int) -> int | None:
        """The least room of at least ``length`` that an open window has."""
        tree, node = self._tree, length + self._size
        while not tree[node]:
            # Go up until a subtree on the right, where there is more room, has a window.
            while node & 1 or not tree[node + 1]:
                node >>= 1
                if node <= 1:
                    return None
            node += 1
        while node < self._size:
            node = 2 * node if tree[2 * node] else 2 * node + 1
        return node - self._size

    def place(self, length: int) -> tuple[int, int]:
        """Take ``length`` tokens of room; returns the window's number and the offset in it."""
        room = self._tightest(length)
        if room is None:
            number, room = self.count, self._window
            self.count += 1
        else:
            number = self._open[room].pop()
            self._add(room, -1)
        if room > length:
            self._open[room - length].append(number)
            self._add(room - length, 1)
        return number, self._window - room


def pack_pieces(pieces: DataFrame, window: int = WINDOW_TOKENS, length_col: str = "length") -> DataFrame:
    """Place every piece (at most ``window`` long) into a sequence of at most ``window`` tokens.

    Adds ``sequence_id`` and ``offset``; the pieces of a sequence follow each other without
    gaps from 0. Equal rows get places of their own. The order within a task is total up to
    equal rows, so a task that runs again after an executor is lost packs the same way.
    """
    pieces = pieces.drop("sequence_id", "offset")
    keys = [c for c, kind in pieces.dtypes if kind in ("string", "long", "bigint", "int")]
    dealt = pieces.repartition(F.xxhash64(*keys)).sortWithinPartitions(F.desc(length_col), *keys)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        windows = OpenWindows(window)
        for batch in batches:
            places = [windows.place(n) for n in batch.column(length_col).to_pylist()]
            numbers = pa.array([first + n for n, _ in places], pa.int64())
            offsets = pa.array([at for _, at in places], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, numbers, offsets], names=[*batch.schema.names, "sequence_id", "offset"])

    return dealt.mapInArrow(place, schema_of(pieces.schema.fields, "sequence_id long, offset long"))
