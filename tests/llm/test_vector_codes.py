"""Vector codes against K-Means written out in plain Python, on vectors made up here."""

from __future__ import annotations

import math
import random

import numpy as np

from aerozone.llm import vector_codes

VECTORS = "vec_id long, embedding array<float>, x string"


def _plain(rows, parts, entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry each time."""
    whole = {i: [math.floor(np.float32(v) * 256.0) for v in vector] for i, vector in rows}
    width = len(next(iter(whole.values()))) // parts
    cut = lambda x, p: x[p * width : (p + 1) * width]
    books = [[cut(whole[i], p) for i in sorted(whole)[:entries]] for p in range(parts)]
    dist = lambda a, b: sum((s - t) ** 2 for s, t in zip(a, b, strict=True))
    nearest = lambda x, p: min(range(len(books[p])), key=lambda e: (dist(cut(x, p), books[p][e]), e))
    for _ in range(rounds):
        groups = [[[] for _ in books[p]] for p in range(parts)]
        for x in whole.values():
            for p in range(parts):
                groups[p][nearest(x, p)].append(cut(x, p))
        books = [[[sum(c) // len(g) for c in zip(*g, strict=True)] if g else old for g, old in zip(groups[p], books[p], strict=True)] for p in range(parts)]
    codes = {i: bytes(nearest(x, p) for p in range(parts)) for i, x in whole.items()}
    errors = {i: sum(dist(cut(x, p), books[p][codes[i][p]]) for p in range(parts)) for i, x in whole.items()}
    return codes, errors, books


def test_codes_equal_a_full_search(spark):
    rng = random.Random(3)
    centres = [[rng.uniform(-1, 1) for _ in range(8)] for _ in range(6)]
    rows = [(n, [c + rng.gauss(0, 0.05) for c in rng.choice(centres)]) for n in range(400)]
    rows += [(n, rows[5][1]) for n in range(400, 460)] + [(460, [0.0] * 8), (461, [-1e-9] * 8)]
    bad = [(900, None), (901, []), (902, [None] * 8), (903, [math.nan] * 8), (904, [math.inf] + [0.0] * 7), (905, [1.0] * 4)]
    table = spark.createDataFrame([(*r, "clash") for r in rows + bad], VECTORS).repartition(6)
    for rounds in (0, 2, 6):
        coded, books = vector_codes.compress_vectors(table, 4, 12, rounds)
        codes, errors, want = _plain(rows, 4, 12, rounds)
        assert books.tolist() == want
        found = coded.collect()
        assert {r.vec_id: bytes(r.code) for r in found} == codes
        assert {r.vec_id: r.error for r in found} == errors


def test_bounds_spare_most_comparisons_once_entries_settle():
    rng = np.random.default_rng(5)
    x = (rng.integers(0, 12, (3000, 1, 1)) * 500 + rng.integers(-20, 20, (3000, 2, 4))).astype(np.int64)
    books = np.stack([x[:12].transpose(1, 0, 2)])
    state = [np.zeros((3000, 2), kind) for kind in (np.int16, np.float32, np.int16)]
    compared = []
    for _ in range(4):
        compared.append(vector_codes.reassign(x, books, *state)[1])
        books = np.concatenate([books, books[-1:] + rng.integers(-2, 3, books[-1:].shape)])
    assert compared[0] == 6000
    assert compared[-1] < 3000


def test_few_repeated_and_no_vectors(spark):
    rows = [(1, [0.5] * 4, ""), (1, [0.25] * 4, ""), (1, [0.5] * 4, ""), (None, [9.0, 1e30, -1e30, 0.0], "")]
    coded, books = vector_codes.compress_vectors(spark.createDataFrame(rows, VECTORS), 2, 64)
    assert coded.count() == 4 and books.shape == (2, 1, 2)
    none, books = vector_codes.compress_vectors(spark.createDataFrame([], VECTORS), 2)
    assert none.count() == 0 and none.columns == ["vec_id", "code", "error"] and books.size == 0
