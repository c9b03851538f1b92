"""K-Means on the scaled city table, several models advanced in one pass.

Each Lloyd pass is one Spark job over the persisted city table. Every partition
assigns its cities for every active model with NumPy (the centres travel with the
task, as MLlib ships broadcast centres) and emits one partial row per
(model, cluster): count, feature sums, value sum and squared distances. Spark adds
the partials, so the driver receives ``sum(K)`` rows per pass whatever the number of
cities. Keeping centres out of the SQL plan matters: literal centres would make Spark
generate and compile new code on every pass.

The sweep over K = 2..10 and the ten seeded starts advance all their models
together, so the number of jobs is set by the slowest model, not by the count.
Convergence is exact: a model stops when no city changes cluster between two passes,
which makes its centres the means of its clusters. The final labelling is a plain
projection (:func:`assign`) whose distances are bit-identical to the passes'.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerozone.columns import KEYS, KMEANS_MAX_PASSES, KMEANS_SEED, KMEANS_STARTS
from aerozone.functions.features import nearest_centre, unit_hash
from aerozone.operators.ordinal import with_ordinal
from aerozone.session import default_parallelism


@dataclass
class KMeansFit:
    """A fitted model: centres in scaled space plus what ranks its clusters."""

    k: int
    centroids: np.ndarray
    sizes: np.ndarray
    value_means: np.ndarray
    inertia: float
    passes: int
    converged: bool

    def levels(self) -> list[int]:
        """Risk level of each cluster: rank of its mean value, ascending; ties by index.

        Means are compared rounded to 9 decimals so that float summation order cannot
        flip a near-tie. Empty clusters rank last.
        """
        def key(c: int):
            v = self.value_means[c]
            empty = self.sizes[c] == 0 or not math.isfinite(v)
            return (1 if empty else 0, 0.0 if empty else round(float(v), 9), c)

        order = sorted(range(self.k), key=key)
        levels = [0] * self.k
        for rank, c in enumerate(order):
            levels[c] = rank
        return levels


def _z(z_cols: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in z_cols]


def fixed_start_centroids(points: DataFrame, z_cols: Sequence[str], ks: Sequence[int],
                          value_col: str = "aqi_value", n: int | None = None) -> dict[int, np.ndarray]:
    """Deterministic starts: cities ordered by ``(value, country, city)`` are cut into K
    consecutive groups whose sizes differ by at most one (earlier groups larger); the
    group means are the starting centres. All K are served by one ranking and one
    aggregation.
    """
    if n is None:
        n = points.count()
    for k in ks:
        if k < 1 or k > n:
            raise ValueError(f"K = {k} needs between 1 and {n} cities")
    ranked = with_ordinal(points.select(value_col, *KEYS, *z_cols), [value_col, *KEYS], "_rank")
    r = F.col("_rank")
    groups = []
    for k in ks:
        q, rem = divmod(n, k)
        big = rem * (q + 1)
        g = F.when(r < big, F.floor(r / (q + 1))).otherwise(
            F.lit(rem) + F.floor((r - big) / q) if q > 0 else F.lit(rem)
        )
        groups.append(F.struct(F.lit(k).alias("k"), g.cast("int").alias("g")))
    means = (
        ranked.select(*_z(z_cols), F.inline(F.array(*groups)))
        .groupBy("k", "g")
        .agg(*[F.avg(c).alias(c) for c in z_cols])
        .collect()
    )
    starts = {k: np.zeros((k, len(z_cols))) for k in ks}
    for row in means:
        starts[row["k"]][row["g"]] = [row[c] for c in z_cols]
    return starts


def _squared_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """K x n squared distances, summed feature by feature in the same order as
    :func:`nearest_centre`, so both give bit-identical values. A row per centre keeps
    NumPy's inner loops as long as there are cities."""
    columns = np.ascontiguousarray(x.T)
    d2 = np.zeros((centres.shape[0], x.shape[0]))
    diff = np.empty(x.shape[0])
    for c, centre in enumerate(centres):
        for column, v in zip(columns, centre, strict=True):
            np.subtract(column, v, out=diff)
            np.multiply(diff, diff, out=diff)
            d2[c] += diff
    return d2


def _nearest(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of each city, the lower one on a tie, and its squared distance."""
    d2 = _squared_distances(x, centres)
    label, best = np.zeros(x.shape[0], np.int64), d2[0]
    for c in range(1, len(d2)):
        label[d2[c] < best] = c
        best = np.minimum(best, d2[c])
    return label, best


def _draw_fn(z_cols: Sequence[str], chosen: dict[int, list], seeds: Sequence[int], step: int):
    """Per partition and seed, the city with the least exponential key."""

    def fn(batches):
        best: dict[int, tuple[float, list]] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[list(z_cols)].to_numpy(dtype=float)
            for i, s in enumerate(seeds):
                u = pdf[f"_u{i}"].to_numpy(dtype=float)
                if step == 0:
                    key = u
                else:
                    d2 = _squared_distances(x, np.asarray(chosen[s], dtype=float)).min(axis=0)
                    with np.errstate(divide="ignore"):
                        key = np.where(d2 > 0, -np.log(u) / d2, np.inf)
                j = int(np.argmin(key))
                if np.isfinite(key[j]) and (s not in best or key[j] < best[s][0]):
                    best[s] = (float(key[j]), x[j].tolist())
        rows = [(s, k, v) for s, (k, v) in best.items()]
        yield pd.DataFrame(rows, columns=["seed", "key", "centre"])

    return fn


def kmeanspp_starts(points: DataFrame, z_cols: Sequence[str], k: int,
                    seeds: Sequence[int]) -> dict[int, np.ndarray]:
    """k-means++ starts for several seeds at once, one distributed draw per centre.

    The first centre is the city with the least seeded hash; each further centre is
    drawn with probability proportional to the squared distance to the nearest centre
    so far, by the exponential-key method (least ``-ln(u) / d2``), where ``u`` is a
    seeded hash of the city key. Each partition proposes its best city per seed and
    Spark keeps the least key, so only one row per seed reaches the driver.
    """
    hashed = points.select(
        *z_cols, *[unit_hash(*KEYS, salt=s).alias(f"_u{i}") for i, s in enumerate(seeds)]
    )
    chosen: dict[int, list] = {s: [] for s in seeds}
    for step in range(k):
        # The hash is re-salted per step by mixing the step into the uniform draw.
        stepped = hashed.select(
            *z_cols,
            *[
                (F.col(f"_u{i}") if step == 0 else unit_hash(F.col(f"_u{i}"), salt=step)).alias(f"_u{i}")
                for i in range(len(seeds))
            ],
        )
        proposals = stepped.mapInPandas(
            _draw_fn(z_cols, chosen, seeds, step), "seed long, key double, centre array<double>"
        )
        picked = proposals.groupBy("seed").agg(F.min_by("centre", "key").alias("centre")).collect()
        got = {r["seed"]: list(r["centre"]) for r in picked}
        for s in seeds:
            # When every city sits on a chosen centre, the first one is repeated.
            chosen[s].append(got.get(s, chosen[s][0] if chosen[s] else None))
    return {s: np.array(c, dtype=float) for s, c in chosen.items()}


def _pass_fn(z_cols: Sequence[str], models: list[tuple[int, np.ndarray, np.ndarray | None]],
             groups: list[Hashable] | None = None):
    """Per partition: for every model, cluster sizes, feature sums, value sums, squared
    distances and moved cities under the current centres. With ``groups`` a model only sees
    the cities of its group."""
    d = len(z_cols)

    def fn(batches):
        acc = {}
        for m, cur, _ in models:
            k = cur.shape[0]
            acc[m] = [np.zeros(k, np.int64), np.zeros((k, d)), np.zeros(k), np.zeros(k), np.zeros(k, np.int64)]
        for pdf in batches:
            if pdf.empty:
                continue
            every = pdf[list(z_cols)].to_numpy(dtype=float), pdf["_v"].to_numpy(dtype=float)
            for m, cur, prev in models:
                x, v = every
                if groups is not None:
                    own = (pdf["_group"] == groups[m]).to_numpy()
                    x, v = x[own], v[own]
                k = cur.shape[0]
                label, best = _nearest(x, cur)
                if prev is None:
                    moved = np.ones(len(x), dtype=np.int64)
                else:
                    moved = (_nearest(x, prev)[0] != label).astype(np.int64)
                a = acc[m]
                a[0] += np.bincount(label, minlength=k)
                for j in range(d):
                    a[1][:, j] += np.bincount(label, weights=x[:, j], minlength=k)
                a[2] += np.bincount(label, weights=v, minlength=k)
                a[3] += np.bincount(label, weights=best, minlength=k)
                a[4] += np.bincount(label, weights=moved, minlength=k).astype(np.int64)
        rows = []
        for m, cur, _ in models:
            n, sums, vs, d2s, mv = acc[m]
            for c in range(cur.shape[0]):
                if n[c]:
                    rows.append((m, c, int(n[c]), float(d2s[c]), int(mv[c]), float(vs[c]), *[float(t) for t in sums[c]]))
        cols = ["m", "c", "n", "d2", "moved", "v"] + [f"_s{j}" for j in range(d)]
        yield pd.DataFrame(rows, columns=cols)

    return fn


def lloyd(points: DataFrame, z_cols: Sequence[str], starts: dict[Hashable, np.ndarray],
          value_col: str = "aqi_value", max_passes: int = KMEANS_MAX_PASSES,
          group_col: str | None = None) -> dict[Hashable, KMeansFit]:
    """Run Lloyd's algorithm from each start until no city moves (or ``max_passes``).

    With ``group_col``, the keys of ``starts`` are its values, and each model is fitted to the
    cities of its group.

    ``points`` should be persisted by the caller; it is scanned once per pass. Each
    partition assigns its cities for every active model at once (the centres travel
    with the task) and emits one partial row per (model, cluster); Spark adds the
    partials, so the driver receives ``sum(K)`` rows per pass. Each city takes its
    nearest centre (lower index on a tie); an empty cluster keeps its centre.
    """
    d = len(z_cols)
    grouped = [] if group_col is None else [F.col(group_col).alias("_group")]
    staged = points.select(*z_cols, F.col(value_col).cast("double").alias("_v"), *grouped)
    # A pass costs each task more to start than to run, so there is one for every core.
    staged = staged.coalesce(default_parallelism(points.sparkSession))
    schema = "m int, c int, n long, d2 double, moved long, v double, " + ", ".join(f"_s{j} double" for j in range(d))
    state = {
        key: {"cur": np.asarray(c, dtype=float), "prev": None, "passes": 0} for key, c in starts.items()
    }
    fits: dict[Hashable, KMeansFit] = {}
    while len(fits) < len(state):
        active = [key for key in state if key not in fits]
        models = [(m, state[key]["cur"], state[key]["prev"]) for m, key in enumerate(active)]
        rows = (
            staged.mapInPandas(_pass_fn(z_cols, models, None if group_col is None else active), schema)
            .groupBy("m", "c")
            .agg(*[F.sum(c).alias(c) for c in ["n", "d2", "moved", "v"] + [f"_s{j}" for j in range(d)]])
            .collect()
        )
        by_model: dict[int, list] = {}
        for row in rows:
            by_model.setdefault(row["m"], []).append(row)
        for m, key in enumerate(active):
            s = state[key]
            s["passes"] += 1
            cur = s["cur"]
            k = cur.shape[0]
            sizes = np.zeros(k, dtype=np.int64)
            sums = np.zeros((k, d))
            vsum = np.zeros(k)
            inertia = 0.0
            moved = 0
            for row in by_model.get(m, []):
                c = row["c"]
                sizes[c] = row["n"]
                sums[c] = [row[f"_s{j}"] for j in range(d)]
                vsum[c] = row["v"]
                inertia += row["d2"]
                moved += row["moved"]
            with np.errstate(invalid="ignore", divide="ignore"):
                value_means = np.where(sizes > 0, vsum / np.maximum(sizes, 1), np.nan)
            settled = s["prev"] is not None and moved == 0
            if settled or s["passes"] > max_passes:
                fits[key] = KMeansFit(k, cur.copy(), sizes, value_means, float(inertia), s["passes"], settled)
                continue
            new = cur.copy()
            nonempty = sizes > 0
            new[nonempty] = sums[nonempty] / sizes[nonempty, None]
            s["prev"], s["cur"] = cur, new
    return fits


def assign(points: DataFrame, z_cols: Sequence[str], fit: KMeansFit,
           cluster_col: str = "kmeans_cluster", level_col: str | None = "risk_level",
           with_distance: bool = False) -> DataFrame:
    """Append the nearest cluster (and its risk level) under a fitted model."""
    near = nearest_centre(_z(z_cols), fit.centroids)
    out = points.withColumn("_near", near).withColumn(cluster_col, F.col("_near.idx"))
    if level_col:
        levels = F.array(*[F.lit(v) for v in fit.levels()])
        out = out.withColumn(level_col, F.element_at(levels, F.col(cluster_col) + 1))
    if with_distance:
        out = out.withColumn("distance", F.sqrt(F.col("_near.d2")))
    return out.drop("_near")


def fit_fixed(points: DataFrame, z_cols: Sequence[str], ks: Sequence[int],
              value_col: str = "aqi_value", n: int | None = None,
              max_passes: int = KMEANS_MAX_PASSES) -> dict[int, KMeansFit]:
    """Deterministic K-Means for each K: sorted-group start, Lloyd to a fixed point."""
    starts = fixed_start_centroids(points, z_cols, ks, value_col, n)
    return lloyd(points, z_cols, starts, value_col, max_passes)


def fit_groups(points: DataFrame, z_cols: Sequence[str], k: int, group_col: str, sizes: dict[int, int],
               value_col: str = "aqi_value", max_passes: int = KMEANS_MAX_PASSES) -> dict[int, KMeansFit]:
    """:func:`fit_fixed` for each group of cities by itself, all groups in the same passes.

    ``sizes`` has the number of cities of every group, at least ``k`` each; a whole number
    names a group.
    """
    order = [group_col, value_col, *KEYS]
    ranked = with_ordinal(points.select(*order, *z_cols), order, "_rank")
    names = sorted(sizes)
    firsts = [sum(sizes[g] for g in names[:i]) for i in range(len(names))]
    rows = [(g, first, sizes[g] // k, sizes[g] % k) for g, first in zip(names, firsts, strict=True)]
    # One row per group of cities.
    facts = points.sparkSession.createDataFrame(rows, f"{group_col} int, _first long, _q long, _rem long")
    placed = ranked.join(F.broadcast(facts), group_col).withColumn("_r", F.col("_rank") - F.col("_first"))
    part = F.expr("cast(if(_r < _rem * (_q + 1), _r div (_q + 1), _rem + (_r - _rem * (_q + 1)) div _q) as int)")
    means = placed.groupBy(group_col, part.alias("_part")).agg(*[F.avg(c).alias(c) for c in z_cols]).collect()
    starts = {g: np.zeros((k, len(z_cols))) for g in names}
    for row in means:
        starts[row[group_col]][row["_part"]] = [row[c] for c in z_cols]
    return lloyd(points, z_cols, starts, value_col, max_passes, group_col)


def fit_best_of_starts(points: DataFrame, z_cols: Sequence[str], k: int,
                       seed: int = KMEANS_SEED, starts: int = KMEANS_STARTS,
                       value_col: str = "aqi_value", n: int | None = None,
                       max_passes: int = KMEANS_MAX_PASSES) -> KMeansFit:
    """Ten seeded k-means++ starts run together; the lowest inertia wins."""
    if n is None:
        n = points.count()
    if k < 1 or k > n:
        raise ValueError(f"K = {k} needs between 1 and {n} cities")
    seeds = [seed + i for i in range(starts)]
    inits = kmeanspp_starts(points, z_cols, k, seeds)
    fits = lloyd(points, z_cols, inits, value_col, max_passes)
    best = min(seeds, key=lambda s: (fits[s].inertia, s))
    return fits[best]
