"""Host-level quality rules.

Every document is measured by a few rules. Failures are summed by host, each host's
failure rate is pulled towards the rate of all hosts (a beta prior fitted to the hosts
themselves, so that a host with three documents isn't judged by three documents), and
the verdict on a host holds for all of its documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerozone.llm.frames import schema_of, stored
from aerozone.llm.text_blocks import SpanHasher, Spans, TextBlock, blocks, by_text, byte_table, ngrams, runs

MIN_WORDS = 20
WINDOW_WORDS = 8
MAX_REPEAT_PERCENT = 30
# A document also counts against its host beyond these shares.
MAX_SYMBOLS_PER_WORD = 0.1
# Short lines repeat by chance, the more so the longer a text is, but hold few of its characters.
MAX_DUPLICATE_LINE_CHARS = 0.3
MEAN_WORD_CHARS = (2.0, 16.0)
# A host is rejected when over this share of its documents is expected to fail. On a host
# below the lower share, a document that fails a rule beyond the base ones stays.
MAX_HOST_FAILURES = 0.5
TRUSTED_HOST_FAILURES = 0.02

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Needed to judge a document, but not part of the result.
_DUP_LINE_CHARS = "_dup_line_chars"
_SPACE = byte_table(b" \t\n\v\f\r")
_SYMBOL = byte_table(b"#*$%&|<>")


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Marks every key that occurs twice or more."""
    order = np.argsort(keys)
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order[1:]] == keys[order[:-1]]
    out = np.zeros(len(keys), bool)
    out[order] = same[1:] | same[:-1]
    return out


def _measure(block: TextBlock, hasher: SpanHasher) -> list[np.ndarray]:
    texts = len(block.starts)
    in_word = ~_SPACE[block.data]
    words = runs(block, in_word)
    chars = np.zeros(len(block.data) + 1, np.int64)
    np.cumsum(in_word & ((block.data & 0xC0) != 0x80), out=chars[1:])
    symbols = block.per_text(_SYMBOL[block.data])

    filled = np.zeros(len(block.data) + 1, np.int64)
    np.cumsum(in_word, out=filled[1:])
    lines = runs(block, block.data != 10)
    worded = filled[lines.ends] > filled[lines.starts]
    lines = Spans(lines.starts[worded], lines.ends[worded], lines.text[worded])
    line_keys = by_text(hasher(block, lines), lines.text)
    _, first = np.unique(line_keys, return_index=True)
    again = np.ones(len(line_keys), bool)
    again[first] = False
    line_chars = (chars[lines.ends] - chars[lines.starts])[again]

    windows, at = ngrams(hasher(block, words), words.text, WINDOW_WORDS)
    at = at[_repeats(by_text(windows, words.text[at]))]
    depth = np.zeros(len(words.text) + 1, np.int64)
    depth[at] += 1
    depth[at + WINDOW_WORDS] -= 1
    repeated = np.cumsum(depth[:-1]) > 0
    return [
        np.bincount(words.text, minlength=texts),
        chars[block.ends] - chars[block.starts],
        symbols,
        np.bincount(lines.text[again], minlength=texts),
        np.bincount(words.text[repeated], minlength=texts),
        np.bincount(lines.text[again], line_chars, minlength=texts),
    ]


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = SpanHasher()
    for batch in batches:
        found = [_measure(block, hasher) for block in blocks(batch.column(batch.num_columns - 1))]
        if not found:
            continue
        columns = [pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*found, strict=True)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], names=[*batch.schema.names[:-1], *MEASURES, _DUP_LINE_CHARS])


def measure_documents(docs: DataFrame, keep: Sequence[str] = ("doc_id", "source"), text_col: str = "text") -> DataFrame:
    """The columns ``keep`` and the measures of every whole text, one row per input row.

    Words are runs of anything but ASCII white space. ``n_dup_lines`` counts lines with a
    word that equal an earlier line, ``_dup_line_chars`` the characters of their words;
    ``n_repeat_words`` counts words in windows of eight words that the text holds twice or
    more. A null text is empty and measures zero.
    """
    rows = docs.select(*keep, F.col(text_col).alias("_text"))
    measures = ", ".join(f"{name} long" for name in (*MEASURES, _DUP_LINE_CHARS))
    return rows.mapInArrow(_measure_batches, schema_of(rows.schema.fields[:-1], measures))


def base_failed() -> Column:
    """Too short, or largely made of repeated passages: the document itself is no use."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def rule_failed() -> Column:
    """Any rule that counts against a document and its host."""
    length = F.col("word_chars") / F.greatest(F.col("n_words"), F.lit(1))
    return (
        base_failed()
        | (F.col("n_symbols") > MAX_SYMBOLS_PER_WORD * F.col("n_words"))
        | (F.col(_DUP_LINE_CHARS) > MAX_DUPLICATE_LINE_CHARS * F.col("word_chars"))
        | ~length.between(*MEAN_WORD_CHARS)
    )


def host_verdicts(measures: DataFrame, host_col: str = "source") -> DataFrame:
    """``host``, ``n_docs``, ``n_failed``, ``failure_rate`` (shrunk) and ``verdict``.

    The verdict is ``reject`` (all documents go), ``trust`` (only the base rules count) or
    ``strict`` (a document that fails any rule goes).

    The prior is Beta(a, b) with the mean and spread of the hosts' own rates (method of
    moments). When the rates spread less than chance alone explains, the prior weighs as
    much as an average host.
    """
    hosts = measures.groupBy(F.col(host_col).alias("host")).agg(F.count("*").alias("n_docs"), F.sum(rule_failed().cast("long")).alias("n_failed"))
    rate = F.col("n_failed") / F.col("n_docs")
    prior = hosts.agg(
        (F.sum("n_failed") / F.sum("n_docs")).alias("mean"),
        F.var_pop(rate).alias("spread"),
        F.avg(1 / F.col("n_docs")).alias("per_doc"),
        F.avg("n_docs").alias("typical"),
    )
    chance = F.col("mean") * (1 - F.col("mean"))
    beyond = F.col("spread") - chance * F.col("per_doc")
    weight = F.when(beyond > 0, F.greatest(chance / beyond - 1, F.lit(1.0))).otherwise(F.col("typical"))
    # The prior is one row, so joining it to the hosts adds a column and no rows.
    judged = hosts.join(F.broadcast(prior.select("mean", weight.alias("weight"))))
    shrunk = (F.col("n_failed") + F.col("mean") * F.col("weight")) / (F.col("n_docs") + F.col("weight"))
    verdict = F.when(shrunk > MAX_HOST_FAILURES, "reject").when(shrunk < TRUSTED_HOST_FAILURES, "trust").otherwise("strict")
    return judged.select("host", "n_docs", "n_failed", shrunk.alias("failure_rate"), verdict.alias("verdict"))


def _with_verdicts(measures: DataFrame, hosts: DataFrame, host_col: str) -> DataFrame:
    """Join the hosts' verdicts back to the measured documents and decide on each."""
    by_host = F.when(F.col("verdict") == "reject", False).when(F.col("verdict") == "strict", ~rule_failed()).otherwise(True)
    verdicts = hosts.select(F.col("host").alias("_host"), "failure_rate", "verdict")
    return (
        measures.join(verdicts, F.col(host_col).eqNullSafe(F.col("_host")), "left")
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & by_host)
        .drop("_host", _DUP_LINE_CHARS)
    )


def judge_documents(docs: DataFrame, id_col: str = "doc_id", host_col: str = "source", text_col: str = "text") -> DataFrame:
    """The id, the host, the measures, ``failure_rate``, ``verdict``, ``base_failed`` and ``kept``.

    ``kept`` is false for a document that fails the base rules, for all documents of a
    rejected host, and for documents of a strict host that fail any rule. Documents without
    a host (null) are judged together as one host. Repeated rows are judged alike; an empty
    table gives an empty result.
    """
    measures = stored(measure_documents(docs, [id_col, host_col], text_col), "quality_measures")
    return _with_verdicts(measures, host_verdicts(measures, host_col), host_col)


def keep_good_documents(docs: DataFrame, host_col: str = "source", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``judge_documents`` keeps.

    Texts are measured twice, once for their hosts and once for themselves; that is cheaper
    than shuffling them to meet their verdicts.
    """
    hosts = stored(host_verdicts(measure_documents(docs, [host_col], text_col), host_col), "host_verdicts")
    rows = docs.select(F.struct("*").alias("_row"), F.col(host_col).alias("_source"), F.col(text_col).alias("_whole"))
    measures = measure_documents(rows, ["_row", "_source"], "_whole")
    return _with_verdicts(measures, hosts, "_source").where("kept").select("_row.*")
