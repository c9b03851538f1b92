"""Shards are even, slots have no gaps and equal texts stay together. All texts are made up."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from aerozone.llm import shard_placement

DOCS = "doc_id long, text string, shard string"


def _placed(spark, texts, shards):
    rows = [(n, text, "clashing name") for n, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCS).repartition(4)
    return shard_placement.shard_equal_texts(docs, shards, keep=("doc_id", "text")).collect()


def _check_even(rows, total, shards):
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == total == len({r.doc_id for r in rows})
    assert max(sizes.values()) - min(sizes.get(n, 0) for n in range(shards)) <= 1
    assert set(sizes) <= set(range(shards))
    for shard, size in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(size))


def _cut_links(rows):
    """Texts of which a copy lies outside the shard that most copies share."""
    groups = defaultdict(Counter)
    for r in rows:
        groups[r.text or ""][r.shard] += 1
    return sum(sum(g.values()) - max(g.values()) for g in groups.values())


def test_copies_share_a_shard(spark):
    texts = [f"copied {n % 150}" for n in range(900)] + [f"single {n}" for n in range(600)]
    rows = _placed(spark, texts, 7)
    _check_even(rows, 1500, 7)
    # Random shards would part some 500 copies from their group.
    assert _cut_links(rows) <= 12


def test_a_text_of_a_third_of_all_rows_fills_few_shards(spark):
    texts = ["very common"] * 500 + [f"pair {n // 2}" for n in range(500)] + [None, "", None] + [f"single {n}" for n in range(497)]
    rows = _placed(spark, texts, 10)
    _check_even(rows, 1500, 10)
    assert len({r.shard for r in rows if r.text == "very common"}) <= 7
    pairs = _cut_links([r for r in rows if r.text != "very common"])
    assert pairs <= 25


@pytest.mark.parametrize("texts", [[], ["a"], ["a", "a", None], ["same"] * 50])
def test_small_and_uniform_tables(spark, texts):
    rows = _placed(spark, texts, 5)
    if texts:
        _check_even(rows, len(texts), 5)
    assert len(rows) == len(texts)


def test_repeated_rows_and_missing_ids_count_each(spark):
    docs = spark.createDataFrame([(1, "x", "")] * 5 + [(None, "x", ""), (None, None, "")], DOCS)
    rows = shard_placement.shard_equal_texts(docs, 2).collect()
    assert sorted(Counter(r.shard for r in rows).values()) == [3, 4]


def test_a_document_follows_the_link_that_agrees_most(spark):
    # Row 9 is linked to two teams; four rows of the larger one outvote two.
    links = [(n, 1, 5) for n in (0, 1, 2, 3, 9)] + [(n, 2, 3) for n in (5, 6, 9)]
    labels = shard_placement.propagate_labels(spark.createDataFrame(links, "row long, hub long, members long"), 100, 3)
    found = dict(labels.select("row", "shard").collect())
    assert len({found[n] for n in (0, 1, 2, 3)}) == 1
    assert labels.where(F.col("row") == 9).count() == 1
