"""Spells of consecutive days on which a city's air stayed bad."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerozone.columns import KEYS
from aerozone.functions.features import nan_to_null, utc_day

EPISODE_AQI = 150.0


def daily_city_aqi(readings: DataFrame) -> DataFrame:
    """Mean AQI of every city and UTC day that has a value, each reading counted once.

    Readings are told apart by their id first, which spreads evenly; means are then combined
    before the second shuffle, so a city with many readings sends one row per day and task.
    """
    valued = readings.where("country is not null and city is not null and observed_at is not null").select(
        "reading_id", *KEYS, utc_day("observed_at").alias("day"), nan_to_null("aqi_value").alias("aqi_value")
    )
    once = valued.where("aqi_value is not null").dropDuplicates(["reading_id"])
    return once.groupBy(*KEYS, "day").agg(F.round(F.avg("aqi_value"), 9).alias("aqi"))


def pollution_episodes(readings: DataFrame, threshold: float = EPISODE_AQI) -> DataFrame:
    """One row per longest run of consecutive days whose mean AQI is above ``threshold``.

    A day at or below it, or without a value, ends the run. ``mean_aqi`` weights the days of
    the run equally; ``peak_day`` is the first day with the highest mean. Readings without a
    country or a city are left out; no readings give no rows.
    """
    by_day = Window.partitionBy(*KEYS).orderBy("day")
    # Days that follow each other keep the same distance to their number among the bad days.
    run = F.date_sub("day", F.row_number().over(by_day))
    bad = daily_city_aqi(readings).where(F.col("aqi") > threshold).withColumn("_run", run)
    peak = F.min(F.struct((-F.col("aqi")).alias("below"), F.col("day"))).alias("_peak")
    spells = bad.groupBy(*KEYS, "_run").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count("*").cast("int").alias("days"),
        F.avg("aqi").alias("mean_aqi"),
        F.max("aqi").alias("peak_aqi"),
        peak,
    )
    return spells.select(*KEYS, "first_day", "last_day", "days", "mean_aqi", "peak_aqi", F.col("_peak.day").alias("peak_day"))
