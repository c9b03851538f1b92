"""The raw reading feed: one row per delivered measurement of one city."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerozone.columns import KEYS, MEASURES
from aerozone.functions.features import nan_to_null

READINGS_TABLE = "air_readings"
READING_LINES_TABLE = "reading_lines"
CENTROIDS_TABLE = "country_centroids"
NAMES_TABLE = "country_names"


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reading feed as delivered, re-sent copies included."""
    return read_table(spark, data_dir, READINGS_TABLE)


def keyed_measures(readings: DataFrame, *more: Column) -> DataFrame:
    """Keys, the five measures and any ``more`` columns of rows with both keys, NaN turned into NULL.

    Only these seven columns are projected, so the parquet scan reads nothing else, and
    the null-key test is pushed into the scan as ``IsNotNull`` filters.
    """
    return readings.where(F.col("country").isNotNull() & F.col("city").isNotNull()).select(
        *KEYS, *[nan_to_null(m).alias(m) for m in MEASURES], *more
    )
