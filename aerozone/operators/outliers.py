"""Readings far from what their city normally reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerozone.columns import KEYS, MEASURES
from aerozone.functions.features import nan_to_null
from aerozone.session import cut_lineage

OUTLIER_SCORE = 3.5
# The median distance from the median is this share of a normal distribution's deviation.
_NORMAL_SHARE = 0.6745
# Cities whose values hardly vary are judged as if they varied by one index point.
_LEAST_SPREAD = 1.0


def _values(readings: DataFrame, *keep: str) -> DataFrame:
    """One row per reading and measure that has a value."""
    entries = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES])
    return readings.select(*keep, *KEYS, F.inline(entries)).where("value is not null")


def _city_norms(once: DataFrame) -> DataFrame:
    """One row per city: ``<measure>_median`` and ``<measure>_mad``, the median distance from it.

    AQI values are whole numbers of a short scale, so the readings are first counted by value,
    before the shuffle. Both medians come from these counts, in one pass over each city.
    """
    counts = _values(once).groupBy(*KEYS, "value").agg(*[F.count_if(F.col("measure") == m).alias(m) for m in MEASURES])
    city = Window.partitionBy(*KEYS)
    medians = {f"{m}_median": F.expr(f"percentile(value, 0.5D, {m})").over(city) for m in MEASURES}
    mads = {f"{m}_mad": F.expr(f"percentile(abs(value - {m}_median), 0.5D, {m})").over(city) for m in MEASURES}
    return counts.withColumns(medians).withColumns(mads).select(*KEYS, *medians, *mads).dropDuplicates(KEYS)


def reading_outliers(readings: DataFrame, threshold: float = OUTLIER_SCORE) -> DataFrame:
    """One row per reading and measure whose score is above ``threshold``.

    The score is the distance from the city's median of that measure, in units of the median
    such distance (at least 1), scaled so that it compares with standard deviations. Spikes
    do not move medians, so they cannot hide themselves. Re-sent copies count once; missing
    values and readings without a country or a city are left out.

    Each reading meets its city's medians as one row, and only the measures found to be far
    out become rows of their own.
    """
    keyed = readings.where("country is not null and city is not null").select(
        "reading_id", *KEYS, "observed_at", *[nan_to_null(m).alias(m) for m in MEASURES]
    )
    # Copies share their city; with it among the keys they are found by hashing, without a sort.
    once = keyed.drop("observed_at").dropDuplicates(["reading_id", *KEYS])
    norms = cut_lineage(_city_norms(once))
    scores = {
        m: F.lit(_NORMAL_SHARE) * F.abs(F.col(m) - F.col(f"{m}_median")) / F.greatest(f"{m}_mad", F.lit(_LEAST_SPREAD))
        for m in MEASURES
    }
    found = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("value"), F.col(f"{m}_median").alias("median"), score.alias("score"))
        for m, score in scores.items()
    ])
    far = (
        keyed.join(norms, KEYS)
        .where(F.round(F.greatest(*scores.values()), 9) > threshold)
        .select("reading_id", *KEYS, "observed_at", F.inline(found))
        .where(F.round("score", 9) > threshold)
    )
    return far.dropDuplicates(["reading_id", "measure"]).select(
        "reading_id", "measure", *KEYS, "observed_at", "value", "median", "score"
    )
