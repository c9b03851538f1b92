"""Similar cities against a full search, on made-up cities with equal and lonely ones."""

from __future__ import annotations

import numpy as np
import pytest

from aerozone.operators import similar


def _expected(keys, x, n):
    order = sorted(range(len(keys)), key=lambda i: keys[i])
    rows = set()
    for i in order:
        far = np.round(np.sqrt(((x - x[i]) ** 2).sum(axis=1)), 9)
        best = sorted((far[j], keys[j]) for j in order if j != i)[:n]
        rows |= {(*keys[i], rank, *key, d) for rank, (d, key) in enumerate(best, 1)}
    return rows


@pytest.mark.parametrize("leaf_rows,block_rows", [(1000, 4096), (20, 30)])
def test_equals_a_full_search(spark, leaf_rows, block_rows):
    rng = np.random.default_rng(2)
    x = np.concatenate([rng.normal(0, 1, (300, 3)), np.ones((90, 3)), rng.normal(4, 0.1, (60, 3)), [[40.0, -40.0, 0.0]], np.round(rng.normal(0, 1, (80, 3)))])
    keys = [("é" if i % 7 == 0 else "B", f"city {i * 37 % 1000}") for i in range(len(x))]
    df = spark.createDataFrame([(*k, *map(float, v)) for k, v in zip(keys, x, strict=True)], "country string, city string, a double, b double, c double")
    found = similar.similar_cities(df, ["a", "b", "c"], 5, leaf_rows, block_rows).collect()
    assert len(found) == 5 * len(x)
    assert {tuple(r) for r in found} == _expected(keys, x, 5)


def test_fewer_cities_than_asked_for(spark):
    schema = "country string, city string, a double"
    three = spark.createDataFrame([("X", "a", 0.0), ("X", "b", 1.0), ("Y", "a", 1.0)], schema)
    rows = {(r.country, r.city, r["rank"], r.similar_country, r.similar_city, r.distance) for r in similar.similar_cities(three, ["a"]).collect()}
    assert rows == {
        ("X", "a", 1, "X", "b", 1.0), ("X", "a", 2, "Y", "a", 1.0), ("X", "b", 1, "Y", "a", 0.0),
        ("X", "b", 2, "X", "a", 1.0), ("Y", "a", 1, "X", "b", 0.0), ("Y", "a", 2, "X", "a", 1.0),
    }
    assert similar.similar_cities(three.limit(1), ["a"]).count() == 0
    assert similar.similar_cities(three.limit(0), ["a"]).count() == 0
