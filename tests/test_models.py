"""Silhouette, DBSCAN and PCA against brute-force versions and small exact cases."""

from __future__ import annotations

import math
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from aerozone.columns import KEYS, Z_FEATURES
from aerozone.operators import kmeans, zones
from aerozone.operators.components import connected_components
from aerozone.plans import jobs, models
from tests import brute


def _points(spark, values, labels=None):
    rows = []
    for i, v in enumerate(values):
        vec = v if isinstance(v, (list, tuple)) else [v]
        rows.append(("C", f"p{i:03d}", *[float(x) for x in vec], int(labels[i]) if labels is not None else 0))
    dims = len(rows[0]) - 3
    cols = ", ".join(f"x{j} double" for j in range(dims))
    return spark.createDataFrame(rows, f"country string, city string, {cols}, label int"), [f"x{j}" for j in range(dims)]


def test_dbscan_on_cities_matches_bruteforce(spark, sf001):
    table = zones.prepare_cities(jobs.read_readings(spark, sf001))
    labels = models.dbscan_labels(table).toPandas()
    sc = table.scaled.select(*KEYS, *Z_FEATURES).toPandas()
    sc = sc.sort_values(KEYS, key=lambda s: s.map(lambda v: v.encode())).reset_index(drop=True)
    want, core = brute.dbscan(sc[Z_FEATURES].to_numpy(), 1.2, 5)
    merged = sc[KEYS].assign(w=want, c=core).merge(labels, on=KEYS)
    assert len(merged) == len(sc)
    assert (merged.w == merged.dbscan_cluster).all() and (merged.c == merged.is_core).all()


def test_connected_components_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(0, 40)] + [(100, 101), (101, 102)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(edges).collect()}
    assert all(roots[i] == 0 for i in range(41))
    assert roots[102] == 100


def test_sweep_and_best_k(spark, sf0001):
    table = zones.prepare_cities(jobs.read_readings(spark, sf0001))
    sw = models.sweep(table, [2, 3, 4])
    rows = {r.k: r for r in models.sweep_table(sw).collect()}
    assert rows[2].inertia > rows[3].inertia > rows[4].inertia
    best = models.best_k(sw).first()
    assert best.silhouette == max(r.silhouette for r in rows.values())
    with pytest.raises(ValueError):
        models.sweep(table, [table.n + 1])
    long = models.zones_long(sw)
    assert long.groupBy("k").count().count() == 3
    summaries = models.dashboard_zone_summaries(long).toPandas()
    assert np.allclose(summaries.groupby("k").pct_of_cities.sum(), 100.0)
    for _, grp in summaries.groupby("k"):
        assert list(grp.sort_values("risk_level").mean_aqi) == sorted(grp.mean_aqi)


def test_kmeans_passes_start_one_task_per_core(spark):
    points = spark.range(0, 4000, 1, 40).selectExpr("cast(id % 100 as double) as z", "cast(id as double) as aqi_value")
    sc = spark.sparkContext
    sc.setJobGroup("kmeans-passes", "passes")
    try:
        fit = kmeans.lloyd(points, ["z"], {2: np.array([[0.0], [99.0]])})[2]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = [sc.statusTracker().getJobInfo(j) for j in sc.statusTracker().getJobIdsForGroup("kmeans-passes")]
    tasks = [sc.statusTracker().getStageInfo(s).numTasks for job in jobs for s in job.stageIds if sc.statusTracker().getStageInfo(s)]
    assert fit.converged and sorted(fit.sizes) == [2000, 2000]
    assert tasks and max(tasks) <= sc.defaultParallelism
