"""Secrets in texts, found through a trigram index.

Running every rule's regular expression over every text is slow, and most texts hold no
secret. From each expression follows a Boolean query over trigrams that every match must
contain ("tok" and "oke" and "ken", or ...). Each batch of texts gets an inverted index of
the trigrams that the queries ask for; intersecting and joining its postings leaves the
few texts in which a rule can match at all. Rules without a mandatory trigram, such as
plain runs of hexadecimal digits, scan every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerozone.llm.frames import schema_of
from aerozone.llm.text_blocks import TextBlock, blocks


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret. Matches are found left to right without overlap; those whose
    ``group`` is shorter than ``min_chars`` are dropped afterwards."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 0


SECRET_RULES = (
    SecretRule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_chars=18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
    SecretRule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END (?:[A-Z]+ )*PRIVATE KEY-----)?"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    SecretRule("forge_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("maps_key", r"AIza[A-Za-z0-9_-]{35}"),
)
SPAN_TYPE = "array<struct<kind:string,start:int,end:int>>"

# A trigram query is a trigram, ("and", queries), ("or", queries), or None: no condition.
# The strings that a part of a pattern can match are followed up to this many.
_MAX_STRINGS = 64


def _join(how: str, parts: list) -> object:
    """Combine queries. None holds always: it drops out of "and" and decides an "or"."""
    if how == "or" and (not parts or any(p is None for p in parts)):
        return None
    parts = list(dict.fromkeys(p for p in parts if p is not None))
    return None if not parts else parts[0] if len(parts) == 1 else (how, tuple(parts))


def _holds(strings: set[str]) -> object:
    """The query for a text that holds one of ``strings``."""
    return _join("or", [_join("and", [s[i : i + 3] for i in range(len(s) - 2)]) for s in sorted(strings)])


def _strings(op: str, value: object) -> set[str] | None:
    """All strings that a single-character part matches, if they are few."""
    if op == "LITERAL":
        return {chr(value).lower()}
    if op == "IN" and all(str(o) == "LITERAL" for o, _ in value):
        return {chr(v).lower() for _, v in value}
    return None


def _walk(parsed: Sequence) -> tuple[set[str] | None, object]:
    """The strings that ``parsed`` matches (None: too many) and a query for its matches."""
    known: set[str] = {""}
    whole, found = True, []
    for op, value in parsed:
        name, inner, query = str(op), None, None
        if name == "SUBPATTERN":
            inner, query = _walk(value[3])
        elif name == "BRANCH":
            each = [_walk(branch) for branch in value[1]]
            inner = set().union(*(s for s, _ in each)) if all(s is not None for s, _ in each) else None
            query = _join("or", [_holds(s) if s is not None else q for s, q in each])
        elif name == "MAX_REPEAT":
            least, most, body = value
            strings, query = _walk(body)
            query = query if least else None
            if strings is not None and most == 1:
                inner = strings | {""} if not least else strings
        else:
            inner = _strings(name, value)
        if inner is not None and len(known) * len(inner) <= _MAX_STRINGS:
            known = {a + b for a in known for b in inner}
            continue
        found += [_holds(known), _holds(inner) if inner is not None else query]
        known, whole = {""}, False
    return (known, _holds(known)) if whole else (None, _join("and", [*found, _holds(known)]))


def trigram_query(pattern: str) -> object:
    """What trigrams (lower case) a text must hold for ``pattern`` to match; None: any."""
    return _walk(re._parser.parse(pattern, re.ASCII))[1]


def _trigrams(query: object) -> set[str]:
    if query is None or isinstance(query, str):
        return {query} - {None}
    return set().union(*map(_trigrams, query[1]))


class TrigramIndex:
    """Postings of the asked-for trigrams over the texts of a block."""

    LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint32)

    def __init__(self, asked: Sequence[str]) -> None:
        self._number = {t: n + 1 for n, t in enumerate(asked)}
        self._slot = np.zeros(1 << 24, np.uint16)
        for t, n in self._number.items():
            a, b, c = t.encode()
            self._slot[a << 16 | b << 8 | c] = n

    def read(self, block: TextBlock) -> None:
        x = self.LOWER[block.data]
        slots = self._slot[x[:-2] << 16 | x[1:-1] << 8 | x[2:]] if len(x) > 2 else np.empty(0, np.uint16)
        at = np.flatnonzero(slots)
        text = np.searchsorted(block.ends, at, "right")
        inside = at + 3 <= block.ends[text]
        pairs = np.unique(slots[at[inside]].astype(np.int64) << 32 | text[inside])
        number, self._texts = pairs >> 32, pairs & 0xFFFFFFFF
        self._from = np.searchsorted(number, np.arange(len(self._number) + 2))
        self._all = np.arange(len(block.starts))

    def find(self, query: object) -> np.ndarray:
        """The texts that satisfy a query, in order."""
        if query is None:
            return self._all
        if isinstance(query, str):
            n = self._number[query]
            return self._texts[self._from[n] : self._from[n + 1]]
        how, parts = query
        found = self.find(parts[0])
        for part in parts[1:]:
            found = np.intersect1d(found, self.find(part)) if how == "and" else np.union1d(found, self.find(part))
        return found


def _scanner(rules: Sequence[SecretRule]):
    queries = [trigram_query(rule.pattern) for rule in rules]
    # Trigrams beyond ASCII aren't a fixed number of bytes; dropping a condition only adds candidates.
    queries = [q if all(t.isascii() for t in _trigrams(q)) else None for q in queries]
    asked = sorted(set().union(*map(_trigrams, queries)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TrigramIndex(asked)
        compiled = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            spans: list[list] = [[] for _ in range(len(texts))]
            for block in blocks(texts):
                index.read(block)
                for rule, regex, query in zip(rules, compiled, queries, strict=True):
                    for row in index.find(query).tolist():
                        text = texts[block.first + row].as_py() or ""
                        for m in regex.finditer(text):
                            if len(m[rule.group]) >= rule.min_chars:
                                spans[block.first + row].append((rule.kind, *m.span()))
            order = {rule.kind: n for n, rule in enumerate(rules)}
            for found in spans:
                found.sort(key=lambda s: (s[1], order[s[0]]))
            rows = pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in found] for found in spans], pa.list_(kind))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], rows], names=[*batch.schema.names[:-1], "spans"])

    return scan


def scan_secrets(docs: DataFrame, rules: Sequence[SecretRule] = SECRET_RULES, text_col: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``spans``: every secret's kind, start and end (exclusive) in
    code points, by start and then in the order of the rules. One row per input row.

    Spans of different kinds may overlap. A null or empty text has none.
    """
    rows = docs.select(*keep, F.col(text_col).alias("_text"))
    return rows.mapInArrow(_scanner(rules), schema_of(rows.schema.fields[:-1], f"spans {SPAN_TYPE}"))


def spans_text(kinds: Sequence[str] | None = None) -> Column:
    """``kind:start:end`` of the spans (of some kinds), joined by commas."""
    spans = F.col("spans") if kinds is None else F.filter("spans", lambda s: s["kind"].isin(list(kinds)))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact_secrets(docs: DataFrame, rules: Sequence[SecretRule] = SECRET_RULES, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mark``; overlapping ones by one."""
    rows = docs.select(F.struct("*").alias("_row"), F.col(text_col).alias("_text"))
    found = scan_secrets(rows, rules, "_text", ["_row"]).withColumn("_whole", F.col("_row")[text_col])
    # Walk the spans in order; from holds where the text goes on after the last secret.
    state = "struct<done:string,from:int>"
    start = F.expr(f"cast(struct('' as done, 0 as `from`) as {state})")

    def step(acc: Column, s: Column) -> Column:
        before = F.substring(F.col("_whole"), acc["from"] + 1, s["start"] - acc["from"])
        done = F.when(s["start"] < acc["from"], acc["done"]).otherwise(F.concat(acc["done"], before, F.lit(mark)))
        return F.when(s["end"] <= acc["from"], acc).otherwise(F.struct(done.alias("done"), s["end"].alias("from")))

    clean = F.aggregate("spans", start, step, lambda acc: F.concat(acc["done"], F.substring(F.col("_whole"), acc["from"] + 1, F.length("_whole"))))
    text = F.when(F.size("spans") == 0, F.col("_whole")).otherwise(clean).alias(text_col)
    return found.select(*(text if c == text_col else F.col("_row")[c].alias(c) for c in docs.columns))
