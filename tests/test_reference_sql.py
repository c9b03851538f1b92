"""Jobs whose result plain SQL can state are compared with that SQL run by DuckDB.

The SQL files live beside the code that computes each result. Both engines read the
same Parquet tables; rows are matched by key, text exactly and doubles to 1e-9.
The ``odd`` tables carry null keys, NaN measures, repeated rows and repeated keys.
"""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest

import aerozone
from aerozone.plans import jobs

PACKAGE = Path(aerozone.__file__).parent
TABLES = ["air_readings", "reading_lines", "country_centroids", "country_names"]

# Zone reports: each SQL file is a final SELECT over the K = 4 zones of risk_zones.sql.
ZONES_SQL = "operators/risk_zones.sql"
ZONE_CASES = [
    (jobs.kmeans_zones, "operators/kmeans_zones.sql", ["country", "city"]),
    (jobs.kmeans_centroids, "operators/kmeans_centroids.sql", ["risk_level", "feature"]),
    (jobs.assign_zones_from_model, "operators/assign_zones_from_model.sql", ["country", "city"]),
    (jobs.zone_incomplete_cities, "operators/zone_incomplete_cities.sql", ["country", "city"]),
    (jobs.zone_profile_normalized, "operators/zone_profile_normalized.sql", ["risk_level", "feature"]),
    (jobs.zone_pollutant_means, "operators/zone_pollutant_means.sql", ["risk_level", "pollutant"]),
    (jobs.city_explorer, "operators/city_explorer.sql", ["rank"]),
    (jobs.filter_zone, "operators/filter_zone.sql", ["country", "city"]),
    (jobs.country_zone_mix, "operators/country_zone_mix.sql", ["country", "risk_level"]),
    (jobs.country_summary, "operators/country_summary.sql", ["country"]),
    (jobs.region_zone_summary, "operators/region_zone_summary.sql", ["region"]),
    (jobs.geocode_countries, "operators/geocode_countries.sql", ["country"]),
]

STREAM_CASES = [
    (jobs.stream_clean_readings, "streaming/distinct_readings.sql", ["reading_id"]),
    (jobs.stream_daily_city_aqi, "streaming/daily_city_aqi.sql", ["country", "city", "day"]),
    (jobs.upsert_city_features, "operators/city_features.sql", ["country", "city"]),
]


def run_sql(data_dir: str, sql_file: str, prefix: str | None = None) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    text = (PACKAGE / sql_file).read_text()
    if prefix:
        text = (PACKAGE / prefix).read_text() + "\n" + text
    table = con.sql(text).fetch_arrow_table()
    return table.to_pandas(date_as_object=True)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").value if v.tzinfo else v.tz_localize("UTC").value
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if v is pd.NaT:
        return None
    return v


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, keys: list[str]) -> None:
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    rows_got = [tuple(_norm(v) for v in r) for r in got.itertuples(index=False)]
    rows_want = [tuple(_norm(v) for v in r) for r in want.itertuples(index=False)]
    idx = [list(got.columns).index(k) for k in keys]

    def sort_key(r):
        return tuple((r[i] is None, r[i] if r[i] is not None else "") for i in idx)

    rows_got.sort(key=sort_key)
    rows_want.sort(key=sort_key)
    for a, b in zip(rows_got, rows_want):
        for col, x, y in zip(got.columns, a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (col, a, b)
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9), (col, a, b)
            else:
                assert x == y, (col, a, b)


def _data_dirs(data_root: str) -> list[str]:
    dirs = [os.path.join(data_root, "sf0.01"), os.path.join(data_root, "odd")]
    return [d for d in dirs if os.path.isdir(d)]


@pytest.mark.parametrize("job,sql_file,keys", ZONE_CASES, ids=[c[0].__name__ for c in ZONE_CASES])
def test_zone_report_matches_sql(spark, data_root, job, sql_file, keys):
    for data_dir in _data_dirs(data_root):
        got = job(spark, data_dir).toPandas()
        want = run_sql(data_dir, sql_file, prefix=ZONES_SQL)
        assert_same_rows(got, want, keys)


@pytest.mark.parametrize("job,sql_file,keys", STREAM_CASES, ids=[c[0].__name__ for c in STREAM_CASES])
def test_stream_result_matches_sql(spark, data_root, scratch_dir, job, sql_file, keys):
    data_dir = os.path.join(data_root, "odd")
    if not os.path.isdir(data_dir):
        data_dir = os.path.join(data_root, "sf0.01")
    got = job(spark, data_dir, output_dir=os.path.join(scratch_dir, "out")).toPandas()
    want = run_sql(data_dir, sql_file)
    assert_same_rows(got, want, keys)
