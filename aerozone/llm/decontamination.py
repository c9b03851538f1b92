"""Test items that leaked into documents, by MinHash containment search.

A test item is short and a document may be very long, so their Jaccard similarity says
little; what counts is how much of the item the document contains. Items are parted by
size. Each keeps a sketch of its smallest shingle hashes, longer for larger sizes: so long
that a document with the required share of an item's shingles must have at least one hash
of its sketch. The shingles of all documents are looked up in the sketches, and for the
pairs found this way the exact share is counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerozone.llm.frames import stored

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8


def _words(text: Column) -> Column:
    """Hashes of the words (letters and digits, lower case) of a text."""
    return F.transform(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: F.xxhash64(word))


def _shingles(words: str) -> Column:
    """Hashes of all runs of five words, from a column of word hashes."""
    starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - (SHINGLE_WORDS - 1), F.lit(0)))
    return F.transform(starts, lambda word, i: F.xxhash64(word, *(F.get(words, i + k) for k in range(1, SHINGLE_WORDS))))


def sketch_items(items: DataFrame, min_containment: float = MIN_CONTAINMENT, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``item``, ``item_id``, ``shingles``, ``size_class`` and ``sketch`` of each distinct item.

    Items with fewer than five words have no shingles and are left out. Sizes are parted at
    powers of two; an item of n shingles may miss (1 - share) * n of them, so a sketch of one
    more than the largest item of its class may miss can't be missed whole.
    """
    # Split would leave an empty word at either end of a text that begins or ends with punctuation.
    trimmed = F.regexp_replace(text_col, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")
    worded = items.select(F.col(id_col).alias("item_id"), _words(trimmed).alias("words"))
    shingled = worded.select("item_id", F.array_distinct(_shingles("words")).alias("shingles")).where(F.size("shingles") > 0)
    size_class = F.floor(F.log2(F.size("shingles"))).cast("int")
    may_miss = F.floor(F.lit(1 - min_containment + 1e-9) * (F.pow(F.lit(2.0), F.col("size_class") + 1) - 1)).cast("int")
    return (
        shingled.withColumn("item", F.xxhash64("item_id", "shingles"))
        .dropDuplicates(["item"])
        .withColumn("size_class", size_class)
        .withColumn("sketch", F.slice(F.array_sort("shingles"), F.lit(1), may_miss + 1))
    )


def find_leaks(docs: DataFrame, items: DataFrame, min_containment: float = MIN_CONTAINMENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pairs of a document and a test item of which it holds the required share of shingles.

    Returns ``doc_id`` (named as in ``docs``), ``item_id``, ``n_shared``, ``n_item`` and
    ``containment``. Rows with the same id count as one document; rows without an id, null
    texts and texts of fewer than five words hold nothing. Repeated items are found once.
    """
    sketched = stored(sketch_items(items, min_containment), "test_items")
    sketches = stored(sketched.select("item", F.explode("sketch").alias("shingle")), "test_item_sketches")
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    words = texts.select("id", _words(F.col("text")).alias("words"))
    # Sketches hold small hashes only: most shingles of a document are above all of them.
    largest = sketches.agg(F.max("shingle")).first()[0]
    looked_up = words.select("id", F.explode(_shingles("words")).alias("shingle")).where(F.col("shingle") <= F.lit(largest).cast("long"))
    found = stored(looked_up.join(sketches, "shingle").select("id", "item").distinct(), "leak_candidates")

    # Only the documents found are read again, to count all of an item's shingles.
    again = texts.join(found.select("id").distinct(), "id", "left_semi").select("id", _words(F.col("text")).alias("words"))
    shingles = again.select("id", F.explode(F.array_distinct(_shingles("words"))).alias("shingle"))
    wanted = sketched.select("item", "item_id", F.size("shingles").alias("n_item"), F.explode("shingles").alias("shingle"))
    counted = (
        shingles.join(wanted, "shingle")
        .join(found, ["id", "item"], "left_semi")
        .groupBy("id", "item", "item_id", "n_item")
        .agg(F.count_distinct("shingle").alias("n_shared"))
        .withColumn("containment", F.col("n_shared") / F.col("n_item"))
    )
    return counted.where(F.col("containment") >= min_containment).select(F.col("id").alias(id_col), "item_id", "n_shared", "n_item", "containment")
