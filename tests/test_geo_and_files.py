"""Geography joins and the uploaded-file parser."""

from __future__ import annotations

import csv
import io
import math
import os

import pandas as pd
from aerozone.plans import jobs
from aerozone.sources import reading_files


def test_geocode_coverage_adds_up(spark, sf001):
    cov = jobs.geocode_coverage(spark, sf001).first()
    countries = jobs.city_features(spark, sf001).select("country").distinct().count()
    assert cov.matched + cov.skipped == countries
    misses = jobs.geocode_misses(spark, sf001).toPandas()
    assert len(misses) == cov.skipped
    assert set(misses.reason) <= {"no_name", "no_centroid"}


def _python_parse(lines: pd.DataFrame) -> tuple[dict, dict]:
    """Reference parse of each file with Python's csv module."""
    tokens = set(reading_files.MISSING_TOKENS)
    wanted = {"country", "city", "aqi_value", "aqi_category", "co_aqi_value", "co_aqi_category",
              "ozone_aqi_value", "ozone_aqi_category", "no2_aqi_value", "no2_aqi_category",
              "pm25_aqi_value", "pm25_aqi_category"}
    measures = ["aqi_value", "co_aqi_value", "ozone_aqi_value", "no2_aqi_value", "pm25_aqi_value"]
    accepted, status = {}, {}
    for name, grp in lines.groupby("file_name"):
        grp = grp.sort_values("line_no")
        head = next(csv.reader([grp.line.iloc[0].rstrip("\r").lstrip("﻿")]))
        names = ["_".join(h.strip().lower().split()).replace("pm2.5", "pm25") for h in head]
        ok = len(names) == 12 and set(names) == wanted
        for row in grp.iloc[1:].itertuples():
            text = row.line[:-1] if row.line.endswith("\r") else row.line
            if not ok:
                status[(name, row.line_no)] = "bad_header"
                continue
            if text == "":
                status[(name, row.line_no)] = "blank"
                continue
            fields = next(csv.reader(io.StringIO(text)))
            if len(fields) != len(names):
                status[(name, row.line_no)] = "field_count"
                continue
            rec = dict(zip(names, fields))
            bad = False
            for m in measures:
                v = rec[m].strip()
                if v in tokens:
                    rec[m] = None
                    continue
                try:
                    float(v)
                    bad = bad or not all(ch.isdigit() or ch in "+-." for ch in v) or "e" in v.lower()
                    rec[m] = float(v)
                except ValueError:
                    bad = True
            status[(name, row.line_no)] = "bad_number" if bad else "accepted"
            if not bad:
                accepted[(name, row.line_no)] = rec
    return accepted, status


def test_parser_matches_python_csv(spark, sf001):
    lines = pd.read_parquet(os.path.join(sf001, "reading_lines.parquet"))
    accepted, status = _python_parse(lines)
    got = {(r.file_name, r.line_no): r for r in jobs.read_reading_files(spark, sf001).collect()}
    assert set(got) == set(accepted)
    for key, rec in list(accepted.items())[:500]:
        row = got[key]
        for m in ("aqi_value", "no2_aqi_value", "pm25_aqi_value"):
            assert (row[m] is None and rec[m] is None) or math.isclose(row[m], rec[m])
        want_city = None if rec["city"].strip() in reading_files.MISSING_TOKENS else rec["city"]
        assert row.city == want_city
    rejects = {(r.file_name, r.line_no): r.reason for r in jobs.reading_line_rejects(spark, sf001).collect()}
    want = {k: v for k, v in status.items() if v in ("field_count", "bad_number")}
    assert rejects == want
    stats = jobs.reading_file_stats(spark, sf001).collect()
    for s in stats:
        assert s.accepted + s.blank + s.rejected == s.lines - 1


def test_bad_header_and_quotes(spark):
    # Made-up uploads: one file with a wrong header, one with quoted fields and CR endings.
    rows = [
        ("bad.csv", 1, 1, "Country,City,Colour"),
        ("bad.csv", 2, 2, "A,B,red"),
        ("ok.csv", 3, 1, "﻿ Country ,City,AQI  Value,AQI Category,CO AQI Value,CO AQI Category,Ozone AQI Value,"
                        "Ozone AQI Category,NO2 AQI Value,NO2 AQI Category,PM2.5 AQI Value,PM2.5 AQI Category\r"),
        ("ok.csv", 4, 2, 'NA,"Spring, ""Old"" Town",57,Moderate,1,Good,20,Good,N/A,,57.0,Moderate\r'),
        ("ok.csv", 5, 3, ""),
        ("ok.csv", 6, 4, "X,Y,12a,Moderate,1,Good,20,Good,3,Good,57,Moderate"),
        ("ok.csv", 7, 5, "X,Y,1"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_id long, line_no int, line string")
    acc = reading_files.accepted_readings(lines).collect()
    assert len(acc) == 1
    assert acc[0].city == 'Spring, "Old" Town' and acc[0].country is None
    assert acc[0].no2_aqi_value is None and acc[0].pm25_aqi_value == 57.0 and acc[0].no2_aqi_category is None
    rej = {(r.file_name, r.line_no): r.reason for r in reading_files.rejected_lines(lines).collect()}
    assert rej == {("bad.csv", 1): "bad_header", ("ok.csv", 4): "bad_number", ("ok.csv", 5): "field_count"}
    stats = {r.file_name: r for r in reading_files.file_stats(lines).collect()}
    assert (stats["ok.csv"].accepted, stats["ok.csv"].blank, stats["ok.csv"].rejected) == (1, 1, 2)
    assert not stats["bad.csv"].header_ok and stats["bad.csv"].rejected == 1
    mapping = {(r.file_name, r.position): r for r in reading_files.header_mapping(lines).collect()}
    assert mapping[("ok.csv", 1)].raw_name == " Country " and mapping[("ok.csv", 1)].name == "country"
    assert mapping[("ok.csv", 11)].name == "pm25_aqi_value" and mapping[("bad.csv", 3)].known is False


def test_city_counts(spark, sf0001):
    readings = spark.read.parquet(os.path.join(sf0001, "air_readings.parquet"))
    keyed = readings.select("country", "city").toPandas().dropna()
    got = {r.country: (r.approx_cities, r.readings) for r in jobs.approx_city_counts(spark, sf0001).collect()}
    assert got == {c: (g.city.nunique(), len(g)) for c, g in keyed.groupby("country")}


def test_files_risk_zones_runs(spark, sf0001):
    out = jobs.files_risk_zones(spark, sf0001)
    assert out.count() > 0
    assert set(r.risk_level for r in out.select("risk_level").distinct().collect()) == {0, 1, 2, 3}
