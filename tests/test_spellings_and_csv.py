"""Canonical city spellings, and readings loaded from a folder of CSV files."""

from __future__ import annotations

import os

import pytest

from aerozone.columns import READING_FILE_COLUMNS
from aerozone.operators.spellings import city_spelling_map, fold_name
from aerozone.sources.csv_folder import read_csv_folder


def test_folded_names():
    assert fold_name("  Sao  Paulo ") == "sao paulo"
    assert fold_name("STRASSE") == fold_name("straße")
    assert fold_name("Zu\u0308rich") == fold_name("Z\u00dcRICH") != fold_name("Zurich")


def test_city_spelling_map(spark):
    names = [
        ("India", "Delhi"), ("India", "Delhi"), ("INDIA", "delhi "), ("India", "DELHI"), ("INDIA", "Pune"),
        ("INDIA", "pune"), (None, "Delhi"), ("India", None), ("Peru", "Delhi "),
    ]
    out = city_spelling_map(spark.createDataFrame(names, "country string, city string")).collect()
    assert sorted(tuple(r) for r in out) == [
        # Both countries' spellings have three rows, and the smaller string wins the tie.
        ("INDIA", "Pune", "INDIA", "Pune", 1),
        ("INDIA", "delhi ", "INDIA", "Delhi", 1),
        ("INDIA", "pune", "INDIA", "Pune", 1),
        ("India", "DELHI", "INDIA", "Delhi", 1),
        ("India", "Delhi", "INDIA", "Delhi", 2),
        ("Peru", "Delhi ", "Peru", "Delhi ", 1),
    ]


# Made-up uploads with the headers in two orders.
_HEAD = ["Country", "City", "AQI Value", "AQI Category", "CO AQI Value", "CO AQI Category", "Ozone AQI Value",
         "Ozone AQI Category", "NO2 AQI Value", "NO2 AQI Category", "PM2.5 AQI Value", "PM2.5 AQI Category"]


def test_csv_folder_matches_columns_by_header(spark, scratch_dir):
    first = ['"Korea, South"', '" A ""b""\r\nc\nd "', "57", "Good", "1.5", "", "NaN", '"NA"', "", " NA ", "-3", "é"]
    second = ["Peru", "Lima", *first[2:]]
    with open(os.path.join(scratch_dir, "a.csv"), "w", encoding="utf-8", newline="") as f:
        f.write("\ufeff" + ",".join(_HEAD) + "\n" + ",".join(first) + "\n")
    with open(os.path.join(scratch_dir, "b.csv"), "w", encoding="utf-8", newline="") as f:
        f.write(",".join(_HEAD[::-1]) + "\r\n" + ",".join(second[::-1]) + "\r\n")
    out = read_csv_folder(spark, scratch_dir)
    assert out.columns == READING_FILE_COLUMNS
    rest = (57.0, "Good", 1.5, None, None, None, None, " NA ", -3.0, "é")
    assert sorted(tuple(r) for r in out.collect()) == [
        ("Korea, South", ' A "b"\r\nc\nd ', *rest),
        ("Peru", "Lima", *rest),
    ]


def test_csv_folder_sends_no_record_to_its_header(spark, scratch_dir):
    """Headers are few, so records meet them where they are read, however large the files."""
    record = ["Peru", "Lima", "57", "Good", "1.5", "Good", "2", "Good", "3", "Good", "4", "Good"]
    for name, order in (("a.csv", 1), ("b.csv", -1)):
        # A made-up title line comes before the header, which is repeated at the end.
        lines = [["Deliveries"], _HEAD[::order], *[record[::order]] * 4000, _HEAD[::order]]
        with open(os.path.join(scratch_dir, name), "w", encoding="utf-8") as f:
            f.writelines(",".join(line) + "\n" for line in lines)
    setting = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(setting, "16k")
    try:
        out = read_csv_folder(spark, scratch_dir)
        plan = out._jdf.queryExecution().executedPlan().toString()
        found = {tuple(r)[:3]: r["count"] for r in out.groupBy("country", "city", "pm25_aqi_category").count().collect()}
    finally:
        spark.conf.unset(setting)
    assert found == {("Peru", "Lima", "Good"): 8000, ("Deliveries", None, None): 1, (None, None, "Deliveries"): 1}
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_csv_folder_without_files_or_headers(spark, scratch_dir):
    with pytest.raises(FileNotFoundError, match="no readings file"):
        read_csv_folder(spark, scratch_dir)
    with open(os.path.join(scratch_dir, "a.csv"), "w", encoding="utf-8") as f:
        f.write("Country,City\nPeru,Lima\n")
    with pytest.raises(Exception, match="no header with the readings columns"):
        read_csv_folder(spark, scratch_dir).collect()
