"""Near-duplicate documents, by BagMinHash signatures.

A document is the multiset of its runs of five words. BagMinHash makes a signature whose
parts agree with the probability of the multisets' Jaccard similarity: every shingle starts
random points in time, one process for each step of its weight (its count), and each part
of the signature keeps the earliest point that falls to it. The steps of the weight are
taken in ranges that double, so a shingle that occurs a thousand times costs ten processes,
not a thousand. Documents that agree in a band of the signature are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerozone.llm.frames import split_by_ids, stored
from aerozone.llm.text_blocks import SpanHasher, TextBlock, blocks, by_text, mix, ngrams, runs
from aerozone.operators.components import connected_components

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# With 20 bands of 4 parts, a pair at similarity 0.8 is missed once in 40,000 times.
BANDS, ROWS = 20, 4
PARTS = BANDS * ROWS
# Points are drawn until about this many have fallen to each part.
_POINTS = 8.0
_STEP = np.uint64(0x9FB21C651E98DF25)
# Large teams of texts are compared in blocks of about this many shingles a side.
_BLOCK_SHINGLES = 1_000_000

_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def _word_hashes(block: TextBlock, hasher: SpanHasher) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, their texts, and two hashes of each text's sequence of words."""
    words = runs(block, _WORD[block.data])
    hashes = hasher(block, words)
    first = np.searchsorted(words.text, np.arange(len(block.starts) + 1))
    place = (np.arange(len(hashes)) - first[words.text]).astype(np.uint64)
    keys = []
    for seed in (np.uint64(1), np.uint64(0xA0761D6478BD642F)):
        total = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(mix(hashes ^ mix((place + seed) * _STEP)), out=total[1:])
        keys.append(total[first[1:]] - total[first[:-1]])
    return hashes, words.text, np.stack(keys)


def _shingles(block: TextBlock, hasher: SpanHasher) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles with their text and count, and the texts' keys.

    A text of one to four words is a single shingle.
    """
    hashes, text, keys = _word_hashes(block, hasher)
    shingles, at = ngrams(hashes, text, SHINGLE_WORDS)
    n_words = np.bincount(text, minlength=len(block.starts))
    short = np.flatnonzero((n_words > 0) & (n_words < SHINGLE_WORDS))
    shingles = np.concatenate([shingles, mix(keys[0][short])])
    text = np.concatenate([text[at], short])
    _, first, count = np.unique(by_text(shingles, text), return_index=True, return_counts=True)
    return shingles[first], text[first], count, keys


def _minus_log(u: np.ndarray) -> np.ndarray:
    """-ln(u) by basic arithmetic only, so that all machines get the same bits."""
    fraction, exponent = np.frexp(u)
    s = (fraction - 1) / (fraction + 1)
    square = s * s
    series = 1 / 3 + square * (1 / 5 + square * (1 / 7 + square * (1 / 9 + square * (1 / 11 + square / 13))))
    return -(exponent * 0.6931471805599453 + 2 * s * (1 + square * series))


def signatures(shingles: np.ndarray, text: np.ndarray, count: np.ndarray, texts: int) -> np.ndarray:
    """The BagMinHash signature of each text: the earliest times, one row per text."""
    earliest = np.full(texts * PARTS, np.inf)
    weight = np.bincount(text, count, minlength=texts)
    horizon = np.where(weight > 0, _POINTS / np.maximum(weight, 1), 0.0)
    missing = weight > 0
    while missing.any():
        low, width = 0, 1
        while True:
            # One process for the weights from low to low + width.
            at = np.flatnonzero((count > low) & missing[text])
            if not len(at):
                break
            _draw(mix(shingles[at] + np.uint64(low * int(_STEP) % (1 << 64))), text[at], count[at], low, width, horizon, earliest)
            low, width = low + width, low + width
        missing &= np.isinf(earliest.reshape(texts, PARTS)).any(axis=1)
        horizon = horizon * 4
    return earliest.reshape(texts, PARTS)


def _draw(seed: np.ndarray, text: np.ndarray, count: np.ndarray, low: int, width: int, horizon: np.ndarray, earliest: np.ndarray) -> None:
    """Follow each process to its text's horizon and note the points that count."""
    time, state = np.zeros(len(seed)), seed
    while len(state):
        state = mix(state + _STEP)
        time = time + _minus_log(((state >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / (PARTS * width)
        on = time <= horizon[text]
        state, time, text, count = state[on], time[on], text[on], count[on]
        where = mix(state ^ _STEP)
        part = (where & np.uint64(0xFFFFFFFF)) % np.uint64(PARTS)
        step = low + ((where >> np.uint64(32)) * np.uint64(width) >> np.uint64(32)).astype(np.int64)
        counts = step < count
        np.minimum.at(earliest, text[counts] * PARTS + part[counts].astype(np.int64), time[counts])


def _bands(earliest: np.ndarray) -> np.ndarray:
    parts = earliest.view(np.uint64).reshape(len(earliest), BANDS, ROWS)
    out = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(earliest), BANDS))
    for row in range(ROWS):
        out = mix((out * _STEP) ^ parts[:, :, row])
    return out


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = SpanHasher()
    for batch in batches:
        for block in blocks(pc.utf8_lower(batch.column("text"))):
            shingles, text, count, keys = _shingles(block, hasher)
            texts = len(block.starts)
            earliest = signatures(shingles, text, count, texts)
            bands = _bands(earliest).view(np.int64)
            offsets = pa.array(np.arange(texts + 1, dtype=np.int32) * BANDS)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").slice(block.first, texts),
                    pa.array(keys[0].view(np.int64)),
                    pa.array(keys[1].view(np.int64)),
                    pa.array(np.bincount(text, count, minlength=texts).astype(np.int64)),
                    pa.ListArray.from_arrays(offsets, pa.array(bands.ravel())),
                ],
                names=["id", "key", "check", "size", "bands"],
            )


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's multiset as a set: a shingle's second occurrence is another element."""
    hasher = SpanHasher()
    for batch in batches:
        for block in blocks(pc.utf8_lower(batch.column("text"))):
            shingles, text, count, _ = _shingles(block, hasher)
            turn = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            values = mix(np.repeat(shingles, count) + turn.astype(np.uint64) * _STEP)
            owner = np.repeat(text, count)
            order = np.argsort(owner, kind="stable")
            offsets = np.searchsorted(owner[order], np.arange(len(block.starts) + 1)).astype(np.int32)
            sets = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values[order].view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("id").slice(block.first, len(sets)), sets], names=["id", "elements"])


def _teams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one team and block at a time, from batches sorted by them."""
    held, last = [], None
    for batch in batches:
        keys = np.stack([batch.column(name).to_numpy() for name in ("team", "query_block", "text_block")])
        cuts = (np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist()
        for low, high in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            if low == high:
                continue
            if held and keys[:, low].tolist() != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(low, high - low))
            last = keys[:, low].tolist()
    if held:
        yield pa.Table.from_batches(held)


def _first_links(min_similarity: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each queried text a similar enough text of each other class in the team."""
    for team in _teams(batches):
        node, root, asks = (team.column(name).to_numpy() for name in ("node", "root", "asks"))
        sets = team.column("elements").combine_chunks()
        size = pc.list_value_length(sets).to_numpy()
        values, ends = sets.flatten().to_numpy(), np.cumsum(size)
        owner = np.repeat(np.arange(len(size)), size)
        of_texts = np.flatnonzero(~asks[owner])
        of_texts = of_texts[np.argsort(values[of_texts], kind="stable")]
        held, owner = values[of_texts], owner[of_texts]
        links = []
        for query in np.flatnonzero(asks).tolist():
            wanted = np.sort(values[ends[query] - size[query] : ends[query]])
            low, high = np.searchsorted(held, wanted), np.searchsorted(held, wanted, side="right")
            n = high - low
            at = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
            shared = np.bincount(owner[at], minlength=len(size))
            near = (shared > 0) & (shared >= min_similarity * (size + size[query] - shared))
            found = np.flatnonzero(near & (root != root[query]))
            _, first = np.unique(root[found], return_index=True)
            links += [(node[query], other) for other in node[found[first]]]
        if links:
            pair = np.sort(np.array(links, np.int64), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pair[:, 0]), pa.array(pair[:, 1])], names=["a", "b"])


def _linked(queries: DataFrame, texts: DataFrame, sets: DataFrame, min_similarity: float) -> DataFrame:
    """Links ``(a, b)`` of queries to texts of their team, compared exactly; both sides are
    rows of ``team``, ``node``, ``size`` and ``root``, the class known so far.

    One link between a query and a class says all. Both sides of a large team are cut into
    blocks, and each pair of blocks is one piece of work.
    """
    count = lambda rows, name: rows.groupBy("team").agg(F.ceil(F.sum("size") / _BLOCK_SHINGLES).cast("int").alias(name))
    sized = count(queries, "query_blocks").join(count(texts, "text_blocks"), "team")
    one = lambda n: F.pmod(F.xxhash64("node"), n).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    key = ["team", "query_block", "text_block"]
    asked = queries.join(sized, "team").withColumn("query_block", one("query_blocks")).withColumn("text_block", each("text_blocks"))
    held = texts.join(sized, "team").withColumn("query_block", each("query_blocks")).withColumn("text_block", one("text_blocks"))
    both = asked.select(*key, "node", "root", F.lit(True).alias("asks")).union(held.select(*key, "node", "root", F.lit(False)))
    rows = both.join(sets.withColumnRenamed("id", "node"), "node").select(*key, "node", "root", "asks", "elements")
    dealt = rows.repartition(*key).sortWithinPartitions(*key)
    return dealt.mapInArrow(lambda batches: _first_links(min_similarity, batches), "a long, b long")


def near_duplicate_classes(docs: DataFrame, min_similarity: float = MIN_SIMILARITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` (named as in ``docs``) and ``class_id`` of every row.

    Documents belong to one class if a chain of pairs with at least the given multiset
    Jaccard similarity connects them; ``class_id`` is the smallest id of the class. Words
    are compared in lower case and without punctuation. Texts without a word (null and
    empty ones too) are copies of each other. A row without an id gets the class of the
    texts that equal its own, or null. Rows that repeat an id count as one document.

    Texts that are equal word by word are represented by one of them throughout. A band
    shared by very many texts costs a few comparisons for each of them: all are compared with
    one member, then the texts outside the band's most common class with that class, and
    last those with each other. Ids are whole numbers.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    filled = texts.withColumn("text", F.coalesce("text", F.lit("")))
    signed = stored(filled.mapInArrow(_sign, f"id {kind}, key long, check long, size long, bands array<long>"), "signatures")
    nodes = stored(signed.groupBy("key", "check").agg(F.min("id").alias("node")), "distinct_texts")

    own = signed.join(nodes, ["key", "check"]).where("id = node and size > 0")
    entries = own.select("node", "size", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    members = stored(entries.join(shared.select("bucket"), "bucket").distinct(), "shared_bands")
    wanted = stored(members.select(F.col("node").alias("id")).distinct(), "texts_to_compare")
    compared = split_by_ids(filled, wanted, "id")[0].join(wanted, "id", "left_semi")
    sets = stored(compared.mapInArrow(_elements, f"id {kind}, elements array<long>").dropDuplicates(["id"]), "shingle_sets")

    sizes = own.select("node", "size").dropDuplicates(["node"])

    def classes_by(links: DataFrame, name: str) -> DataFrame:
        found = members.select("node").distinct().join(connected_components(links), "node", "left")
        return stored(found.select("node", F.coalesce("root", "node").alias("root")), name)

    # First each text is compared with the leader of its bands: the text that shares most
    # bands with others, which is likely the origin of its group.
    crowds = members.groupBy("bucket").agg(F.count("*").alias("n"))
    known = members.join(crowds, "bucket").groupBy("node").agg(F.sum("n").alias("known"))
    leader = F.min_by(F.struct("node", "size"), F.struct(-F.col("known"), "node")).alias("leader")
    leaders = members.join(known, "node").groupBy("bucket").agg(leader).select("bucket", F.col("leader.node").alias("team"), F.col("leader.size").alias("other"))
    alike = F.least("size", "other") >= min_similarity * F.greatest("size", "other")
    met = members.join(leaders, "bucket").where(alike & (F.col("node") != F.col("team")))
    met = stored(met.select("team", "node", "size", F.col("node").alias("root"), "other").distinct(), "followers")
    centres = met.select("team", F.col("team").alias("node"), F.col("other").alias("size"), F.col("team").alias("root")).distinct()
    links = stored(_linked(met.drop("other"), centres, sets, min_similarity), "links_to_leaders")
    classes = classes_by(links, "classes_of_leaders")

    # Then the texts outside a band's most common class are held against that whole class.
    placed = members.join(classes, "node")
    split = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.mode("root", True).alias("team"))
    outside = placed.join(split.where("low < high"), "bucket").where("root <> team")
    outside = stored(outside.select("team", "node", "size", "root").distinct(), "outside_main_class")
    texts = classes.join(sizes, "node").select(F.col("root").alias("team"), "node", "size", "root")
    links = links.union(stored(_linked(outside, texts, sets, min_similarity), "links_to_classes"))
    classes = classes_by(links, "classes_of_classes")

    # What is left are pairs of texts that were both outside the same class.
    others = outside.drop("root").join(classes, "node").select("team", "node", "size", "root")
    several = others.groupBy("team").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    others = others.join(several.select("team"), "team")
    links = links.union(stored(_linked(others, others, sets, min_similarity), "links_of_others"))
    classes = classes_by(links, "classes")

    by_text_key = nodes.join(classes, "node", "left").select("key", "check", F.coalesce("root", "node").alias("class_id"))
    return signed.join(by_text_key, ["key", "check"]).select(F.col("id").alias(id_col), "class_id")


def drop_near_duplicates(docs: DataFrame, min_similarity: float = MIN_SIMILARITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the smallest id of each class only. Rows without an id stay, and of rows
    that repeat an id and a text one stays."""
    classes = near_duplicate_classes(docs, min_similarity, id_col, text_col)
    classes = stored(classes, "classes_of_documents")
    others = stored(classes.where(F.col(id_col) != F.col("class_id")).select(id_col).distinct(), "near_duplicates")
    repeated = classes.groupBy(id_col).count().where("count > 1").select(id_col)
    # Only documents that may go meet each other; all others stay where they are.
    likely, rest = split_by_ids(docs, stored(others.union(repeated), "ids_to_settle"), id_col)
    return rest.union(likely.join(others, id_col, "left_anti").select(*docs.columns).dropDuplicates([id_col, text_col]))
