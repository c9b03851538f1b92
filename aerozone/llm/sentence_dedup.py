"""Removal of passages that several documents share, by runs of sentences.

Every run of three consecutive sentences, or of more where they are short, is hashed. Of
equal runs anywhere in the corpus, the first one stays, and the sentences that any other
one covers are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerozone.llm.frames import schema_of, stored
from aerozone.llm.text_blocks import SpanHasher, Spans, TextBlock, blocks, byte_table, runs

RUN_SENTENCES = 3
# Shorter runs ("Yes. No. Yes.") repeat by chance, so they go on until they have this length.
MIN_RUN_CHARS = 40
# A sentence goes on to a full stop or line end. Longer ones, and lists and texts without
# punctuation, are cut into parts of at most this many words.
SENTENCE_WORDS = 12
# A long sentence is cut after each word whose hash is the smallest among so many words on
# either side. That depends on nearby words only, so equal passages get equal cuts wherever
# they begin.
_NEIGHBOURS = 3
_SPACE = byte_table(b" \t\n\v\f\r")
_LINE_END = byte_table(b"\n\v\f\r")
_STOP = byte_table(b".!?")


class _CheckHasher(SpanHasher):
    """Hashes that agree by chance for other spans than those of ``SpanHasher``."""

    BASE = 0x2545F4914F6CDD1D


def _sentence_spans(block: TextBlock, hasher: SpanHasher) -> Spans:
    """The sentences of a block, each from its first word to the end of its last one."""
    words = runs(block, ~_SPACE[block.data])
    if not len(words.text):
        return words
    line_ends = np.zeros(len(block.data) + 1, np.int64)
    np.cumsum(_LINE_END[block.data], out=line_ends[1:])
    last = _STOP[block.data[words.ends - 1]]
    last[:-1] |= (line_ends[words.starts[1:]] > line_ends[words.ends[:-1]]) | (words.text[1:] != words.text[:-1])
    last[-1] = True

    # Ends of sentences count as smallest, so that no cut comes close to one.
    hashes = np.where(last, np.uint64(0), hasher(block, words))
    around = np.pad(hashes, _NEIGHBOURS)
    smallest = np.ones(len(hashes), bool)
    for k in range(1, _NEIGHBOURS + 1):
        smallest &= (hashes < around[_NEIGHBOURS - k :][: len(hashes)]) & (hashes <= around[_NEIGHBOURS + k :][: len(hashes)])
    length = np.diff(np.flatnonzero(last), prepend=-1)
    last |= smallest & np.repeat(length > SENTENCE_WORDS, length)

    # What is still too long is cut after its smallest word within reach, again and again.
    end = np.flatnonzero(last)
    before = np.concatenate([[-1], end[:-1]])
    reach = np.arange(SENTENCE_WORDS - _NEIGHBOURS, _NEIGHBOURS, -1)
    while (far := end - before > SENTENCE_WORDS).any():
        end, before = end[far], before[far]
        before = before + reach[np.argmin(hashes[before[:, None] + reach], axis=1)]
        last[before] = True
    end = np.flatnonzero(last)
    first = np.append(0, end[:-1] + 1)
    return Spans(words.starts[first], words.ends[end], words.text[first])


def _split(texts: pa.Array) -> pa.Array:
    hasher = SpanHasher()
    found = [pa.array([], pa.list_(pa.string()))]
    for block in blocks(texts):
        spans = _sentence_spans(block, hasher)
        inner = spans.starts[1:][spans.text[1:] == spans.text[:-1]]
        begins = np.sort(np.concatenate([block.starts[block.ends > block.starts], inner]))
        # The sentences follow each other as they do in the texts, so no text is copied.
        offsets = np.append(begins, len(block.data)).astype(np.int32)
        parts = pa.StringArray.from_buffers(len(begins), pa.py_buffer(offsets), pa.py_buffer(block.data))
        per_text = np.searchsorted(begins, np.append(block.starts, len(block.data))).astype(np.int32)
        blank = np.bincount(spans.text, minlength=len(block.starts)) == 0
        found.append(pa.ListArray.from_arrays(pa.array(per_text), parts, mask=pa.array(blank)))
    return pa.concat_arrays(found)


def sentences(text: Column) -> Column:
    """The sentences of a text, with the white space around them: joined, they are the text.

    Null for a null or blank text.
    """
    return F.arrow_udf(_split, T.ArrayType(T.StringType()))(text)


def _hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher, check_hasher = SpanHasher(), _CheckHasher()
    for batch in batches:
        for block in blocks(batch.column(1)):
            spans = _sentence_spans(block, hasher)
            n = len(spans.text)
            if not n:
                continue
            chars = np.zeros(len(block.data) + 1, np.int64)
            np.cumsum((block.data & 0xC0) != 0x80, out=chars[1:])
            at = np.arange(n)
            long_enough = np.searchsorted(chars[spans.ends], chars[spans.starts] + MIN_RUN_CHARS)
            until = np.maximum(at + RUN_SENTENCES - 1, long_enough)
            first = np.searchsorted(spans.text, spans.text)
            last = np.searchsorted(spans.text, spans.text, "right") - 1
            # A text of fewer sentences is one run.
            until = np.where((at == first) & (long_enough <= last), np.minimum(until, last), until)
            at = at[until <= last]
            until, first = until[at], first[at]
            run = Spans(spans.starts[at], spans.ends[until], spans.text[at])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(run.text + block.first)),
                    pa.array((at - first).astype(np.int32)),
                    pa.array((until - first).astype(np.int32)),
                    pa.array(hasher(block, run).view(np.int64)),
                    pa.array(check_hasher(block, run).astype(np.uint32).view(np.int32)),
                ],
                names=["id", "at", "until", "key", "check"],
            )


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and the first and last sentence (``at`` and ``until``, from 0) of each run whose
    text occurred earlier, by id and place."""
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    hashed = rows.mapInArrow(_hash_runs, schema_of(rows.schema.fields[:1], "at int, until int, key long, check int"))
    firsts = hashed.groupBy("key", "check").agg(F.min(F.struct("id", "at")).alias("first"), F.count("*").alias("n")).where("n > 1")
    # Stored, so that the join can split a run that very many documents share.
    firsts = stored(firsts.drop("n"), "first_runs")
    return hashed.join(firsts, ["key", "check"]).where(F.struct("id", "at") > F.col("first")).select("id", "at", "until")


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the repeated sentences cut out of the text, ``n_sentences`` and ``n_removed``.

    Which sentences go is judged on the texts as given. Rows without an id are left as they
    are and don't count as first. Rows that repeat an id count as one document, so exact
    repeats of a row are left as they are. A null or blank text has no sentences and stays.
    """
    covered = F.flatten(F.collect_set(F.sequence("at", "until")))
    removed = repeated_runs(docs, id_col, text_col).groupBy(F.col("id").alias("_id")).agg(F.array_distinct(covered).alias("_removed"))
    rest = [c for c in docs.columns if c not in (text_col, "n_sentences", "n_removed")]
    # The other columns travel in a struct, where their names cannot clash.
    whole = docs.select(F.struct(*rest).alias("_rest"), F.col(id_col).alias("_doc"), F.col(text_col).alias("_text"))
    split = whole.join(removed, F.col("_doc") == F.col("_id"), "left").select(
        "_rest", "_text", "_removed", F.coalesce(sentences(F.col("_text")), F.array().cast("array<string>")).alias("_parts")
    )
    every = F.when(F.size("_parts") > 0, F.sequence(F.lit(0), F.size("_parts") - 1)).otherwise(F.array().cast("array<int>"))
    split = split.withColumn("_kept", F.array_except(every, F.coalesce("_removed", F.array().cast("array<int>"))))
    text = F.when(F.col("_removed").isNull(), F.col("_text")).otherwise(F.array_join(F.transform("_kept", lambda i: F.get("_parts", i)), ""))
    return split.select(
        "_rest.*",
        text.alias(text_col),
        F.size("_parts").alias("n_sentences"),
        (F.size("_parts") - F.size("_kept")).alias("n_removed"),
    )
