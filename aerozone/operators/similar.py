"""The most similar cities of every city: an exact nearest-neighbour join.

1. A small tree of splits, made from a bounded sample, deals the cities out to leaves of
   similar cities. It only steers the work; results don't depend on it.
2. Each city finds its nearest cities within its own leaf. The last of them is an upper bound:
   no city farther away can be among the nearest.
3. Each city then visits the leaves whose box of cities lies within that bound.

Equal cities cannot be told apart by splits, so very full leaves are cut into blocks, and each
visit meets one block at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerozone.columns import KEYS
from aerozone.operators.ordinal import with_ordinal
from aerozone.session import cut_lineage

# Cities of the sample that the splits are made from, and the leaves at most.
SAMPLE_ROWS, MOST_LEAVES = 50_000, 4096
LEAF_ROWS = 1000
BLOCK_ROWS = 4096
# Asking cities in a group, about.
_ASKING_ROWS = 65_536
DECIMALS = 9
_CHUNK = 256


def _split(sample: np.ndarray, depth: int) -> list[tuple[int, float]]:
    """Axis and value of each split, as a complete binary tree in level order."""
    splits, level = [], [sample]
    for _ in range(depth):
        below = []
        for part in level:
            axis = int(np.ptp(part, axis=0).argmax()) if len(part) else 0
            value = float(np.median(part[:, axis])) if len(part) else 0.0
            splits.append((axis, value))
            high = part[:, axis] > value
            below += [part[~high], part[high]]
        level = below
    return splits


def _leaves(x: np.ndarray, splits: list[tuple[int, float]], depth: int) -> np.ndarray:
    node = np.zeros(len(x), np.int64)
    if splits:
        axis, value = np.array([a for a, _ in splits]), np.array([v for _, v in splits])
        for _ in range(depth):
            node = 2 * node + 1 + (x[np.arange(len(x)), axis[node]] > value[node])
    return node - ((1 << depth) - 1)


def _nearest(ids: np.ndarray, x: np.ndarray, other_ids: np.ndarray, y: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` nearest others of each row: ids and rounded distances, -1 where there are none."""
    found, far = np.full((len(x), n), -1, np.int64), np.full((len(x), n), np.inf)
    order = np.argsort(other_ids, kind="stable")
    other_ids, y = other_ids[order], y[order]
    for i in range(0, len(x), _CHUNK):
        part = x[i:i + _CHUNK]
        d = np.zeros((len(part), len(y)))
        for j in range(x.shape[1]):
            diff = part[:, j:j + 1] - y[None, :, j]
            d += diff * diff
        d = np.round(np.sqrt(d), DECIMALS)
        d[other_ids[None, :] == ids[i:i + _CHUNK, None]] = np.inf
        # Columns are in order of id, so a stable sort settles ties.
        if len(y) > 4 * n:
            last = np.partition(d, n - 1, axis=1)[:, n - 1:n]
            rows, cols = np.nonzero(d <= last)
            best = np.lexsort((cols, d[rows, cols], rows))
            place = np.arange(len(rows)) - np.searchsorted(rows, np.arange(len(part)))[rows]
            take = place < n
            rows, cols, place = rows[take], cols[best][take], place[take]
        else:
            cols = np.argsort(d, axis=1, kind="stable")[:, :n]
            rows, place = np.indices(cols.shape)
            rows, cols, place = rows.ravel(), cols.ravel(), place.ravel()
        real = np.isfinite(d[rows, cols])
        found[i + rows[real], place[real]] = other_ids[cols[real]]
        far[i + rows[real], place[real]] = d[rows[real], cols[real]]
    return found, far


def _arrays(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return pdf["pid"].to_numpy(np.int64), np.stack(pdf["x"].to_numpy()).astype(float)


def similar_cities(points: DataFrame, z_cols: Sequence[str], n: int = 5, leaf_rows: int = LEAF_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For every city the ``n`` others at the least distance, all others if there are fewer.

    Keys, ``rank`` from 1, ``similar_country``, ``similar_city`` and ``distance``, rounded to nine
    decimals. Ties go to the smaller key.
    """
    vector = F.array(*[F.col(c).cast("double") for c in z_cols]).alias("x")
    cities = cut_lineage(with_ordinal(points.select(*KEYS, vector), KEYS, "pid"))
    total = cities.count()
    sample = cities.select("x").orderBy(F.xxhash64("pid")).limit(SAMPLE_ROWS).collect()
    depth = 0
    while total > leaf_rows << depth and 2 << depth <= MOST_LEAVES:
        depth += 1
    splits = _split(np.array([r.x for r in sample], float).reshape(len(sample), len(z_cols)), depth)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                yield pdf.assign(leaf=_leaves(_arrays(pdf)[1], splits, depth))

    dealt = cut_lineage(cities.select("pid", "x").mapInPandas(deal, "pid long, x array<double>, leaf long"))
    corner = lambda pick: F.expr("array(" + ", ".join(f"{pick}(x[{i}])" for i in range(len(z_cols))) + ")")
    # At most MOST_LEAVES rows.
    boxes = dealt.groupBy("leaf").agg(F.count("*"), corner("min"), corner("max")).collect()
    leaf, size = (np.array([b[i] for b in boxes], np.int64) for i in (0, 1))
    low, high = (np.array([b[i] for b in boxes], float) for i in (2, 3))
    # How many blocks a full leaf is cut into.
    full = {int(a): -(-int(b) // block_rows) for a, b in zip(leaf, size, strict=True) if b > block_rows}

    def bound(pdf: pd.DataFrame) -> pd.DataFrame:
        ids, x = _arrays(pdf)
        return pdf[["pid", "x"]].assign(bound=_nearest(ids, x, ids, x, n)[1][:, n - 1])

    # Any part of a leaf gives a bound that holds.
    block = F.pmod(F.xxhash64("pid"), F.lit(1))
    for name, blocks in full.items():
        block = F.when(F.col("leaf") == name, F.pmod(F.xxhash64("pid"), blocks)).otherwise(block)
    dealt = dealt.withColumn("block", block.cast("int"))
    bounded = dealt.groupBy("leaf", "block").applyInPandas(bound, "pid long, x array<double>, bound double")

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if not len(pdf):
                continue
            x = _arrays(pdf)[1]
            for i in range(0, len(x), _CHUNK):
                part = x[i:i + _CHUNK]
                gap = np.maximum(np.maximum(low[None] - part[:, None], part[:, None] - high[None]), 0)
                # A rounded bound may be a little short.
                near = np.sqrt((gap * gap).sum(axis=2)) <= pdf["bound"].to_numpy()[i:i + _CHUNK, None] + 2 * 10.0**-DECIMALS
                rows, cols = np.nonzero(near)
                visits = [(r, int(leaf[c]), b) for r, c in zip(rows, cols, strict=True) for b in range(full.get(int(leaf[c]), 1))]
                at = [i + r for r, _, _ in visits]
                yield pdf[["pid", "x"]].iloc[at].assign(leaf=[v[1] for v in visits], block=[v[2] for v in visits])

    asking = bounded.mapInPandas(visit, "pid long, x array<double>, leaf long, block int")
    turns = max(1, -(-total // _ASKING_ROWS))
    asked = asking.select("leaf", "block", F.pmod(F.xxhash64("pid"), turns).alias("turn"), "pid", "x", F.lit(True).alias("asks"))
    held = dealt.select("leaf", "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(turns - 1).cast("long"))).alias("turn"), "pid", "x", F.lit(False))

    def meet(pdf: pd.DataFrame) -> pd.DataFrame:
        asks = pdf["asks"].to_numpy(bool)
        if not asks.any() or asks.all():
            return pd.DataFrame({"pid": [], "other": [], "distance": []})
        ids, x = _arrays(pdf)
        found, far = _nearest(ids[asks], x[asks], ids[~asks], x[~asks], n)
        out = pd.DataFrame({"pid": np.repeat(ids[asks], n), "other": found.ravel(), "distance": far.ravel()})
        return out[out["other"] >= 0]

    pairs = asked.union(held).groupBy("leaf", "block", "turn").applyInPandas(meet, "pid long, other long, distance double")
    rank = F.row_number().over(Window.partitionBy("pid").orderBy("distance", "other"))
    best = pairs.withColumn("rank", rank).where(F.col("rank") <= n)
    other = cities.select(F.col("pid").alias("other"), F.col("country").alias("similar_country"), F.col("city").alias("similar_city"))
    return best.join(cities.select("pid", *KEYS), "pid").join(other, "other").select(*KEYS, "rank", "similar_country", "similar_city", "distance")
