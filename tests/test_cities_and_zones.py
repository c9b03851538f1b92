"""City table, scaling and K = 4 zones against brute-force pandas/NumPy versions."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from aerozone.columns import FEATURES, KEYS, MEASURES, Z_FEATURES
from aerozone.operators import cities, kmeans, zones
from aerozone.operators.scaling import fit_scaler, scaler_stats
from aerozone.plans import jobs
from tests import brute


@pytest.fixture(scope="module")
def readings_pd(sf001):
    return pd.read_parquet(os.path.join(sf001, "air_readings.parquet"))


@pytest.fixture(scope="module")
def expected_features(readings_pd):
    return brute.city_features(readings_pd)


def _sorted(pdf: pd.DataFrame, keys=KEYS) -> pd.DataFrame:
    return pdf.sort_values(keys, key=lambda s: s.map(lambda v: v.encode() if isinstance(v, str) else v)).reset_index(drop=True)


def test_city_features_match_pandas(spark, sf001, expected_features):
    got = _sorted(jobs.city_features(spark, sf001).toPandas())
    exp = _sorted(expected_features)
    assert len(got) == len(exp)
    assert list(got[KEYS].itertuples(index=False)) == list(exp[KEYS].itertuples(index=False))
    np.testing.assert_allclose(got[FEATURES].to_numpy(), exp[FEATURES].to_numpy(), rtol=1e-9, atol=1e-9)


def test_city_means_keep_incomplete_and_drop_null_keys(spark, sf001, readings_pd):
    got = jobs.city_means(spark, sf001).toPandas()
    keyed = readings_pd.dropna(subset=["country", "city"])
    assert len(got) == len(keyed.groupby(["country", "city"]))
    inc = jobs.incomplete_cities(spark, sf001).toPandas()
    nulls = got[got[MEASURES].isna().any(axis=1)]
    assert len(inc) == len(nulls)
    for row in inc.itertuples(index=False):
        assert list(row.missing_measures) == [m for m in MEASURES if m in row.missing_measures]
        assert row.readings >= 1


def test_small_cases(spark):
    # Made-up readings: a city with NO2 4, null and 8; one never reporting NO2; null keys;
    # one name in two countries; NaN treated as missing.
    rows = [
        ("A", "x", 10.0, 2.0, 20.0, 4.0, 60.0),
        ("A", "x", 10.0, 2.0, 20.0, None, 60.0),
        ("A", "x", 10.0, 2.0, 20.0, 8.0, 60.0),
        ("A", "never", 10.0, 2.0, 20.0, None, 60.0),
        (None, "x", 10.0, 2.0, 20.0, 4.0, 60.0),
        ("A", None, 10.0, 2.0, 20.0, 4.0, 60.0),
        ("B", "x", 0.0, 0.0, 0.0, float("nan"), 0.0),
        ("B", "x", 0.0, 0.0, 0.0, 0.0, 0.0),
    ]
    df = spark.createDataFrame(rows, "country string, city string, aqi_value double, co_aqi_value double, "
                                     "ozone_aqi_value double, no2_aqi_value double, pm25_aqi_value double")
    feats = {(r.country, r.city): r for r in cities.city_features(df).collect()}
    assert set(feats) == {("A", "x"), ("B", "x")}
    assert feats[("A", "x")].no2_aqi_value == 6.0
    assert math.isclose(feats[("B", "x")].pollution_spread, 0.0)
    assert feats[("B", "x")].pm25_dominance == 0.0
    one = spark.createDataFrame([("C", "y", 70.0, 2.0, 20.0, 4.0, 60.0)], df.schema)
    r = cities.city_features(one).collect()[0]
    assert math.isclose(r.pollution_spread, 26.901053, abs_tol=1e-6)
    assert math.isclose(r.pm25_dominance, 0.697674, abs_tol=1e-6)


def test_scaler_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    model = fit_scaler(df, ["a", "b"])
    got = [r for r in model.transform(df).select("z_a", "z_b").orderBy("z_a").collect()]
    assert [round(r.z_a, 6) for r in got] == [-1.224745, 0.0, 1.224745]
    assert all(r.z_b == 0.0 for r in got)
    stats = {r.feature: r for r in scaler_stats(df, ["a", "b"]).collect()}
    assert stats["a"].position == 1 and math.isclose(stats["a"].stddev, math.sqrt(2 / 3))


def test_kmeans_zones_match_bruteforce(spark, sf001, expected_features):
    exp = _sorted(expected_features)
    x = brute.standardize(exp[FEATURES].to_numpy())
    keys = list(exp[KEYS].itertuples(index=False, name=None))
    start = brute.fixed_start(exp["aqi_value"].to_numpy(), keys, x, 4)
    labels, _, inertia = brute.lloyd(x, start)
    exp_levels = brute.levels_for(labels, exp["aqi_value"].to_numpy(), 4)

    table = zones.prepare_cities(jobs.read_readings(spark, sf001))
    fit = zones.fit_zones(table, 4)
    assert fit.converged
    assert math.isclose(fit.inertia, inertia, rel_tol=1e-9)
    got = _sorted(zones.zoned_cities(table, fit).select(*KEYS, "risk_level", "risk_label").toPandas())
    assert list(got["risk_level"]) == list(exp_levels)
    assert set(got["risk_label"]) <= {"Low Risk", "Moderate Risk", "High Risk", "Severe Risk"}


def test_zone_reports_are_consistent(spark, sf001):
    table = zones.prepare_cities(jobs.read_readings(spark, sf001))
    fit = zones.fit_zones(table, 4)
    zoned = zones.zoned_cities(table, fit)
    summary = zones.zone_summary(zoned).orderBy("risk_level").collect()
    assert math.isclose(sum(r.pct_of_cities for r in summary), 100.0)
    means = [r.mean_aqi for r in summary]
    assert means == sorted(means) and len(set(means)) == len(means)
    assert sum(r.cities for r in summary) == table.n
    sizes = {r.risk_level: r.cities for r in zones.zone_sizes(zoned).collect()}
    assert sizes == {r.risk_level: r.cities for r in summary}

    top = zones.top_cities_per_zone(zoned, 5).toPandas()
    pdf = zoned.select(*KEYS, "risk_level", "aqi_value").toPandas()
    for level, grp in pdf.groupby("risk_level"):
        want = sorted(grp.itertuples(index=False), key=lambda r: (-r.aqi_value, r.country.encode(), r.city.encode()))[:5]
        got = top[top.risk_level == level].sort_values("rank")
        assert list(got.city) == [w.city for w in want]
        assert list(got["rank"]) == list(range(1, len(want) + 1))

    norm = zones.zone_profile_normalized(zones.zone_profile(zoned)).toPandas()
    assert len(norm) == 4 * len(FEATURES)
    assert norm.normalized.between(0, 1).all()

    centres = zones.kmeans_centroids(zoned).toPandas()
    for row in centres.itertuples(index=False):
        c = fit.centroids[list(fit.levels()).index(row.risk_level), FEATURES.index(row.feature)]
        assert math.isclose(row.scaled_centroid, c, rel_tol=1e-9, abs_tol=1e-9)

    mix = zones.country_zone_mix(zoned).toPandas()
    assert np.allclose(mix.groupby("country").share.sum(), 1.0)

    q = zones.zone_aqi_quantiles(zoned).collect()
    for r in q:
        assert r.min_aqi <= r.p25 <= r.p50 <= r.p75 <= r.max_aqi


def test_explorer_and_filter(spark, sf001):
    top = jobs.city_explorer(spark, sf001, "High Risk", "pm25_aqi_value").collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    assert len(top) == 20 and all(r.zone == "Moderate" for r in top)
    assert [r.pm25 for r in top] == sorted([r.pm25 for r in top], reverse=True)
    with pytest.raises(ValueError):
        jobs.city_explorer(spark, sf001, "Nowhere")
    some = jobs.filter_zone(spark, sf001, "Severe Risk")
    assert some.select(F.countDistinct("risk_level")).first()[0] == 1
    assert jobs.filter_zone(spark, sf001, 3).count() == some.count()


def test_best_of_starts_is_a_valid_clustering(spark, sf001):
    table = zones.prepare_cities(jobs.read_readings(spark, sf001))
    fixed = zones.fit_zones(table, 4)
    best = kmeans.fit_best_of_starts(table.scaled, Z_FEATURES, 4, n=table.n)
    assert best.inertia <= 1.001 * fixed.inertia
    assert (best.sizes > 0).all()
    pdf = kmeans.assign(table.scaled, Z_FEATURES, best).select(*Z_FEATURES, "kmeans_cluster").toPandas()
    x = pdf[Z_FEATURES].to_numpy()
    for c in range(4):
        np.testing.assert_allclose(x[pdf.kmeans_cluster == c].mean(axis=0), best.centroids[c], atol=1e-9)


def test_apply_zone_model_reproduces_levels(spark, sf001):
    got = jobs.assign_zones_from_model(spark, sf001).toPandas()
    want = jobs.kmeans_zones(spark, sf001).toPandas()
    merged = got.merge(want, on=KEYS)
    assert len(merged) == len(want)
    assert (merged.risk_level_x == merged.risk_level_y).all()
    assert (merged.distance >= 0).all()
