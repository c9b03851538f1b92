"""The whole corpus pipeline and odd inputs of single operators. All rows are made up."""

from __future__ import annotations

import os
import random
import struct

import pytest

import corpus_pipeline
from aerozone.llm import html_text, near_duplicates, packing, secret_scan, sentence_dedup, url_filters
from aerozone.llm.frames import split_by_ids, without_ids

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK = "item_id long, text string"
_RANDOM = random.Random(13)
_WORDS = ["".join(_RANDOM.choices("abcdefghilmnoprstu", k=_RANDOM.randint(3, 8))) for _ in range(2000)]


def _prose(n):
    return " ".join(_RANDOM.choices(_WORDS, k=n))


@pytest.fixture()
def tokenizer():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return path, Tokenizer.from_file(path)


def test_documents_pass_all_stages(spark, tmp_path, tokenizer):
    item, base = _prose(40), _prose(150)
    # An invented password for the secret scan.
    secret = f"{_prose(60)} password = Xq7Lm2Rt9Zw4Kb {_prose(60)}"
    texts = [base, base, f"{base} one more", f"{_prose(60)} {item} {_prose(60)}", secret, "too short", None, "", *[_prose(120) for _ in range(40)]]
    rows = [(n, text, "en", f"host{n % 3}", len(text or "")) for n, text in enumerate(texts)]
    rows.append(rows[-1])
    folder = str(tmp_path)
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], BENCHMARK).write.parquet(f"{folder}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert sorted({p.doc_id for p in pieces}) == [0, 4, *range(8, len(texts))]
    assert len(pieces) == len({p.doc_id for p in pieces})
    (kept,) = [p for p in pieces if p.doc_id == 4]
    (redacted,) = secret_scan.redact_secrets(spark.createDataFrame([rows[4]], DOCS)).collect()
    assert "Xq7Lm2Rt9Zw4Kb" not in redacted.text and redacted.text.startswith(secret[:100])
    ids = [*tokenizer[1].encode(redacted.text, add_special_tokens=False).ids, 1]
    assert kept.ids == struct.pack(f"<{len(ids)}I", *ids)


def test_an_empty_table_passes_all_stages(spark, tmp_path, tokenizer):
    folder = str(tmp_path)
    spark.createDataFrame([], DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], BENCHMARK).write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_control_tokens_are_text_unless_wanted(spark, tokenizer):
    path, plain = tokenizer
    texts = ["a<|endoftext|>b c", "x <|startoftext|> y", "<|endoftext|>", "none here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for wanted in (True, False):
        plain.encode_special_tokens = not wanted
        found = {p.doc_id: p.ids for p in packing.cut_into_pieces(docs, path, control_tokens=wanted).collect()}
        for n, text in enumerate(texts):
            ids = [*plain.encode(text, add_special_tokens=False).ids, 1]
            assert found[n] == struct.pack(f"<{len(ids)}I", *ids)


def test_rows_are_split_by_ids(spark):
    rows = spark.range(2000).selectExpr("nullif(id, 7) as doc_id", "id as _bits", "'x' as _row")
    ids = spark.range(0, 2000, 10).selectExpr("id as other")
    likely, rest = split_by_ids(rows, ids, "doc_id")
    assert {r.doc_id for r in likely.collect()} >= {r.other for r in ids.collect()}
    # The filter has 16 bits for each id, so about one other row in 16 is taken for one.
    assert likely.count() < 200 + 1800 // 8 and likely.count() + rest.count() == 2000
    kept = without_ids(rows, ids, "doc_id")
    assert kept.columns == rows.columns and kept.count() == 1800


def test_clashing_column_names_are_kept(spark):
    pages = spark.createDataFrame([(1, "http://a.net/x", "one", "two")], "page_id long, url string, _url string, word string")
    (row,) = url_filters.filter_urls(pages, url_filters.site_rules(spark)).collect()
    assert (row._url, row.word, row.verdict) == ("one", "two", "block")
    shared = ". ".join(_prose(12) for _ in range(6))
    docs = spark.createDataFrame([(1, shared, "a", "b"), (2, f"{_prose(9)}. {shared}", "c", "d")], "doc_id long, text string, _id string, _text string")
    found = {r.doc_id: r for r in sentence_dedup.remove_repeated_passages(docs).collect()}
    assert (found[2]._id, found[2]._text) == ("c", "d")
    assert found[1].n_removed == 0 and found[2].n_removed > 0


def test_repeated_rows_of_clean_documents_stay_once(spark):
    rows = [(1, _prose(50)), (2, _prose(50))]
    docs = spark.createDataFrame([*rows, rows[1], rows[1]], "doc_id long, text string")
    assert sorted(r.doc_id for r in near_duplicates.drop_near_duplicates(docs).collect()) == [1, 2]


BODY = [f"{_prose(30)}." for _ in range(5)]
_LINKS = "".join(f"<li><a href=/{n}>Link {n}</a></li>" for n in range(12))


def test_links_around_the_text_of_a_plain_page_go():
    text = "".join(f"<p>{p}</p>" for p in BODY)
    page = f"<div><ul>{_LINKS}</ul></div><div><h1>Title</h1>{text}</div><div><ul>{_LINKS}</ul></div>"
    assert html_text.main_text(page) == "\n\n".join(["Title", *BODY])
    # What lies between two regions stays, also if it is short.
    page = f"<div>{text}<p>Yes.</p>{text}</div>"
    assert html_text.main_text(page) == "\n\n".join([*BODY, "Yes.", *BODY])


def test_articles_side_by_side_are_all_kept():
    page = f"<div><article><p>{BODY[0]}</p></article><article><p>{BODY[1]}</p></article></div><p>Bye</p>"
    assert html_text.main_text(page) == f"{BODY[0]}\n\n{BODY[1]}"


def test_a_share_price_is_text_and_share_buttons_are_not():
    price = "The share price rose to 35 pounds on Monday."
    page = f"<article><p>{BODY[0]}</p><div class='share-price'>{price}</div><div class='share'><a>Mail</a> <a>Post</a></div></article>"
    assert html_text.main_text(page) == f"{BODY[0]}\n\n{price}"


def test_secrets_in_no_documents(spark):
    assert secret_scan.scan_secrets(spark.createDataFrame([], DOCS)).count() == 0
