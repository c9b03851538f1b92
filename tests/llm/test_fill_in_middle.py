"""Fill-in-the-middle texts against the rule written out in plain Python. Texts are made up."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

from aerozone.llm import fill_in_middle

UNIT = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
DOCS = "doc_id long, text string, id string, piece string"


def _expected(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    n = len(units)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return n, "plain", None, None, text
    if h4 % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def _texts():
    odd = [None, "", " ", "\n\t ", "one", " one", "one ", "é ü x 漢字 😀 end\n", "a <P> b", "<", "P> <S", "< <M", "x\x0by\x0c z\r\n"]
    long = " ".join(f"wörd{n}" for n in range(30_000))
    return [*odd * 6, long, long + " ", *[f"w{n} x y  z\n{n}" for n in range(60)], "nospace" * 40_000]


def test_outputs_and_restoration(spark):
    rows = [(n, text, "clash", "clash") for n, text in enumerate(_texts())]
    rows += [rows[-1], rows[-2], (None, "no id here", "", ""), (7, "same id, other text", "", "")]
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    pieces = fill_in_middle.cut_for_middle(docs)
    want = Counter((r[0], *_expected(r[0], r[1])) for r in rows)

    texts = fill_in_middle.output_texts(pieces).collect()
    assert Counter((r.id, r.form, r.text) for r in texts) == Counter({(i, form, text): 0 for i, _, form, _, _, text in want}) + Counter(
        (i, form, text) for i, _, form, _, _, text in want.elements()
    )
    assert {r.form for r in texts} == {"plain", "spm", "psm"}

    checked = fill_in_middle.check_restoration(pieces).collect()
    sha = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    source = Counter((r[0], *_expected(r[0], r[1])[:4], sha(_expected(r[0], r[1])[4]), sha(r[1])) for r in rows)
    assert Counter(tuple(r) for r in checked) == source


def test_long_documents_travel_in_several_pieces(spark):
    text = " ".join(["word"] * 50_000)
    docs = spark.createDataFrame([(n, text) for n in range(8)], "doc_id long, text string")
    pieces = fill_in_middle.cut_for_middle(docs)
    assert pieces.count() >= 8 * 6
    assert {r.restored_sha256 for r in fill_in_middle.check_restoration(pieces).collect()} == {hashlib.sha256(text.encode()).hexdigest()}


def test_no_documents(spark):
    docs = spark.createDataFrame([], DOCS)
    assert fill_in_middle.check_restoration(fill_in_middle.cut_for_middle(docs)).count() == 0
