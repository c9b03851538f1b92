"""The two end-to-end jobs: their reports and CSV agree with the jobs they are built on."""

from __future__ import annotations

import csv
import glob
import os

import pytest

from aerozone.plans import jobs

BATCH_REPORTS = [
    "profile_raw", "profile_clean", "k_sweep", "best_k", "zone_sizes", "kmeans_silhouette", "top_cities_per_zone",
    "dbscan_summary", "dbscan_silhouette", "pca_variance", "pca_projection", "map_markers", "geocode_coverage",
    "zone_summary", "top_countries_per_zone",
]
DASHBOARD_REPORTS = [
    "overview", "zone_summary", "top_cities_per_zone", "map_markers", "zone_profile_normalized", "zone_pollutant_means",
]


def _csv_rows(folder):
    (part,) = glob.glob(os.path.join(folder, "air_quality_clustered.csv", "part-*.csv"))
    with open(part, encoding="utf-8", newline="") as f:
        return list(csv.DictReader(f))


def _check_csv(folder, cities):
    rows = _csv_rows(folder)
    keys = [(r["country"], r["city"]) for r in rows]
    assert keys == sorted((r.country, r.city) for r in cities)
    table = {(r.country, r.city): r.asDict() for r in cities}
    for row in rows:
        expected = table[row["country"], row["city"]]
        assert list(row) == list(expected)
        for name, value in expected.items():
            assert (float(row[name]) if isinstance(value, (int, float)) else row[name]) == value


def _reports(spark, folder, names):
    return {n: spark.read.parquet(os.path.join(folder, "reports", n)).collect() for n in names}


def test_batch_job(spark, sf0001, scratch_dir):
    cities = jobs.batch_risk_zones(spark, sf0001, scratch_dir).collect()
    _check_csv(scratch_dir, cities)
    levels = {(r.country, r.city): (r.kmeans_cluster, r.risk_level) for r in jobs.kmeans_zones(spark, sf0001).collect()}
    assert {(r.country, r.city): (r.kmeans_cluster, r.risk_level) for r in cities} == levels
    reports = _reports(spark, scratch_dir, BATCH_REPORTS)
    assert all(reports.values())
    labels = [r.dbscan_cluster for r in cities]
    (summary,) = reports["dbscan_summary"]
    assert summary.noise == labels.count(-1)
    assert summary.clusters == len(set(labels) - {-1})
    sizes = {r.risk_level: r.cities for r in reports["zone_sizes"]}
    assert sizes == {level: sum(r.risk_level == level for r in cities) for level in sizes}
    assert sum(sizes.values()) == len(cities)
    (best,) = reports["best_k"]
    assert best.silhouette == max(r.silhouette for r in reports["k_sweep"])
    placed = jobs.assign_zones_from_model(spark, sf0001, os.path.join(scratch_dir, "model")).collect()
    assert {(r.country, r.city): r.risk_level for r in placed} == {c: level for c, (_, level) in levels.items()}


def test_dashboard_job(spark, sf0001, scratch_dir):
    cities = jobs.dashboard_zones_for_k(spark, sf0001, 3, scratch_dir).collect()
    _check_csv(scratch_dir, cities)
    reports = _reports(spark, scratch_dir, DASHBOARD_REPORTS)
    assert all(reports.values())
    (overview,) = reports["overview"]
    assert overview.cities == len(cities)
    assert overview.countries == len({r.country for r in cities})
    assert overview.mean_aqi == pytest.approx(sum(r.aqi_value for r in cities) / len(cities))
    assert sum(r.cities for r in reports["zone_summary"]) == len(cities)
