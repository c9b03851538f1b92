"""Saved zone models, and the readings scored with them."""

from __future__ import annotations

import os

import pytest

from aerozone.columns import KEYS, MEASURES
from aerozone.plans import jobs
from aerozone.streaming.sources import parquet_stream


@pytest.fixture(scope="module")
def model_dir(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("model") / "zones")
    jobs.save_zone_model(spark, sf0001, folder)
    return folder


def test_saved_model_assigns_other_cities_without_refitting(spark, sf0001, model_dir, scratch_dir):
    zones = {(r.country, r.city): r.risk_level for r in jobs.kmeans_zones(spark, sf0001).collect()}
    readings = spark.read.parquet(os.path.join(sf0001, "air_readings.parquet"))
    # Three cities are too few to fit four zones, so only the saved model can place them.
    few = spark.createDataFrame(sorted(zones)[:3], "country string, city string")
    readings.join(few, KEYS).write.parquet(os.path.join(scratch_dir, "air_readings.parquet"))
    placed = jobs.assign_zones_from_model(spark, scratch_dir, model_dir).collect()
    assert {(r.country, r.city): r.risk_level for r in placed} == {c: zones[c] for c in sorted(zones)[:3]}
