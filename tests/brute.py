"""Brute-force single-machine versions of the city pipeline, used as test oracles.

They follow the definitions directly with pandas and NumPy on small inputs: every
distance is computed, every pass is explicit.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

MEASURES = ["aqi_value", "co_aqi_value", "ozone_aqi_value", "no2_aqi_value", "pm25_aqi_value"]
POLLUTANTS = MEASURES[1:]
FEATURES = MEASURES + ["pollution_spread", "pm25_dominance"]


def city_features(readings: pd.DataFrame) -> pd.DataFrame:
    df = readings.dropna(subset=["country", "city"])[["country", "city", *MEASURES]].copy()
    for m in MEASURES:
        df[m] = df[m].astype(float)
    means = df.groupby(["country", "city"], as_index=False, sort=True)[MEASURES].mean()
    means = means.dropna(subset=MEASURES).reset_index(drop=True)
    means["pollution_spread"] = means[POLLUTANTS].std(axis=1, ddof=1)
    total = means[POLLUTANTS].sum(axis=1) + 1e-6
    means["pm25_dominance"] = means["pm25_aqi_value"] / total
    return means


def standardize(x: np.ndarray) -> np.ndarray:
    mu = x.mean(axis=0)
    sd = x.std(axis=0)
    out = np.zeros_like(x)
    ok = sd > 0
    out[:, ok] = (x[:, ok] - mu[ok]) / sd[ok]
    return out


def fixed_start(values: np.ndarray, keys: list[tuple], x: np.ndarray, k: int) -> np.ndarray:
    order = sorted(range(len(values)), key=lambda i: (values[i], keys[i][0].encode(), keys[i][1].encode()))
    n = len(order)
    q, rem = divmod(n, k)
    sizes = [q + 1 if g < rem else q for g in range(k)]
    centres, pos = [], 0
    for s in sizes:
        centres.append(x[order[pos:pos + s]].mean(axis=0))
        pos += s
    return np.array(centres)


def lloyd(x: np.ndarray, centres: np.ndarray, max_passes: int = 300):
    labels = None
    for _ in range(max_passes + 1):
        d2 = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
        new = d2.argmin(axis=1)
        if labels is not None and (new == labels).all():
            break
        labels = new
        for c in range(len(centres)):
            if (labels == c).any():
                centres[c] = x[labels == c].mean(axis=0)
    d2 = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
    return labels, centres, float(d2.min(axis=1).sum())


def levels_for(labels: np.ndarray, values: np.ndarray, k: int) -> np.ndarray:
    means = [values[labels == c].mean() if (labels == c).any() else np.inf for c in range(k)]
    order = sorted(range(k), key=lambda c: (round(means[c], 9), c))
    level = np.empty(k, dtype=int)
    for r, c in enumerate(order):
        level[c] = r
    return level[labels]


def silhouette(x: np.ndarray, labels: np.ndarray, squared: bool = False) -> np.ndarray:
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    if squared:
        d = d ** 2
    ks = np.unique(labels)
    s = np.zeros(len(x))
    for i in range(len(x)):
        own = labels == labels[i]
        n_own = own.sum()
        if n_own == 1:
            continue
        a = d[i, own].sum() / (n_own - 1)
        b = min(d[i, labels == c].mean() for c in ks if c != labels[i])
        s[i] = (b - a) / max(a, b) if max(a, b) > 0 else 0.0
    return s


def dbscan(x: np.ndarray, eps: float, min_samples: int) -> tuple[np.ndarray, np.ndarray]:
    """Labels in key order (rows must already be sorted by key) and core flags."""
    d2 = ((x[:, None, :] - x[None, :, :]) ** 2).sum(-1)
    adj = d2 <= eps * eps
    core = adj.sum(axis=1) >= min_samples
    comp = -np.ones(len(x), dtype=int)
    next_id = 0
    for i in range(len(x)):
        if not core[i] or comp[i] >= 0:
            continue
        stack = [i]
        comp[i] = next_id
        while stack:
            j = stack.pop()
            for t in np.nonzero(adj[j] & core)[0]:
                if comp[t] < 0:
                    comp[t] = next_id
                    stack.append(t)
        next_id += 1
    labels = comp.copy()
    for i in range(len(x)):
        if not core[i]:
            near = [comp[t] for t in np.nonzero(adj[i] & core)[0]]
            labels[i] = min(near) if near else -1
    return labels, core
