"""From raw readings to one row per city.

A city is an exact ``(country, city)`` pair: case, white space and Unicode form are
not folded. Every statistic after this step weights cities equally, however many
readings each one delivered.

All aggregations here are algebraic (sum, count, min, max, HLL), so Spark combines
them map-side before the shuffle; a city holding a large share of the rows costs one
partial row per task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from aerozone.columns import FEATURES, KEYS, MEASURES
from aerozone.functions.features import nan_to_null, pm25_dominance, pollution_spread
from aerozone.sources.readings import keyed_measures


def city_means(readings: DataFrame) -> DataFrame:
    """Mean of each measure per city over all its rows, NULL when no row has a value."""
    return keyed_measures(readings).groupBy(*KEYS).agg(*[F.avg(m).alias(m) for m in MEASURES])


def incomplete_cities(readings: DataFrame) -> DataFrame:
    """Cities with at least one measure that no row ever reported.

    ``missing_measures`` names those measures in measure order; ``readings`` counts the
    city's rows, re-sent copies included.
    """
    per_city = keyed_measures(readings).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("readings"),
        *[F.count(m).alias(f"_n_{m}") for m in MEASURES],
    )
    missing = F.filter(
        F.array(*[F.when(F.col(f"_n_{m}") == 0, F.lit(m)) for m in MEASURES]),
        lambda x: x.isNotNull(),
    )
    return (
        per_city.withColumn("missing_measures", missing)
        .where(F.size("missing_measures") > 0)
        .select(*KEYS, "missing_measures", "readings")
    )


def add_features(means: DataFrame, *more: str) -> DataFrame:
    """Drop incomplete cities and append pollution spread and PM2.5 dominance; columns named
    in ``more`` stay in front."""
    return (
        means.dropna(subset=MEASURES)
        .withColumn("pollution_spread", pollution_spread())
        .withColumn("pm25_dominance", pm25_dominance())
        .select(*more, *KEYS, *FEATURES)
    )


def city_features(readings: DataFrame) -> DataFrame:
    """The seven-feature city table: five mean measures, spread and dominance."""
    return add_features(city_means(readings))


def readings_profile(readings: DataFrame) -> DataFrame:
    """Rows, columns and missing values per column of the raw table, in one scan.

    A double column counts NaN as missing too. The result has one row per column.
    """
    fields = readings.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        miss = c.isNull()
        if isinstance(f.dataType, (DoubleType, FloatType)):
            miss = miss | F.isnan(c)
        aggs.append(F.count_if(miss).alias(f"_m{i}"))
    one = readings.agg(*aggs)
    stacked = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.lit(i + 1).alias("position"),
                    F.col(f"_m{i}").alias("missing_count"),
                )
                for i, f in enumerate(fields)
            ]
        )
    )
    return one.select(F.col("_rows").alias("row_count"), stacked).select(
        "column_name",
        "position",
        "row_count",
        F.lit(len(fields)).alias("column_count"),
        "missing_count",
    )


def resent_readings(readings: DataFrame) -> DataFrame:
    """Reading ids delivered more than once, with their keys and number of copies."""
    return (
        readings.groupBy("reading_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.first("country", ignorenulls=True).alias("country"),
            F.first("city", ignorenulls=True).alias("city"),
        )
        .where(F.col("copies") > 1)
        .select("reading_id", "country", "city", "copies")
    )


def city_counts(readings: DataFrame) -> DataFrame:
    """Distinct cities (``approx_cities``, in fact exact) and readings per country.

    Readings are counted per city first, before the shuffle, so a second sum over cities
    gives both numbers from one scan.
    """
    keyed = readings.where(F.col("country").isNotNull() & F.col("city").isNotNull())
    cities = keyed.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("readings"))
    return cities.groupBy("country").agg(
        F.count(F.lit(1)).cast("double").alias("approx_cities"), F.sum("readings").alias("readings")
    )
