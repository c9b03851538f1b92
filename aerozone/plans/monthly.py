"""Risk zones fitted anew for every calendar month, and the moves between them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerozone.columns import BATCH_LABELS, DEFAULT_K, FEATURES, KEYS, MEASURES, Z_FEATURES, Z_PREFIX
from aerozone.functions.features import utc_day
from aerozone.operators import kmeans
from aerozone.operators.cities import add_features
from aerozone.operators.zones import zone_label
from aerozone.session import cut_lineage
from aerozone.sources.readings import keyed_measures

_ZONES = "month date, country string, city string, aqi_value double, risk_level int, risk_label string"


def _scaled_by_month(readings: DataFrame, k: int) -> tuple[DataFrame, dict[int, int]]:
    """Cities of every month with at least ``k`` of them, scaled by the month's own mean and
    deviation, and how many each month has. Months are counted from the year 0."""
    day = utc_day("observed_at")
    rows = keyed_measures(readings, (F.year(day) * 12 + F.month(day) - 1).alias("month")).where("month is not null")
    cities = cut_lineage(add_features(rows.groupBy("month", *KEYS).agg(*[F.avg(m).alias(m) for m in MEASURES]), "month"))
    facts = [F.struct(F.avg(f).alias("mean"), F.stddev_pop(f).alias("deviation")).alias(f"_{f}") for f in FEATURES]
    months = cut_lineage(cities.groupBy("month").agg(F.count("*").alias("_n"), *facts).where(F.col("_n") >= k))
    scaled = [F.expr(f"if(_{f}.deviation = 0, 0D, ({f} - _{f}.mean) / _{f}.deviation) as {Z_PREFIX}{f}") for f in FEATURES]
    sizes = {r["month"]: r["_n"] for r in months.select("month", "_n").collect()}
    return cut_lineage(cities.join(months, "month").select("month", *KEYS, "aqi_value", *scaled)), sizes


def monthly_city_zones(readings: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """One row per month of observation and complete city, with the zone it has that month.

    Means, scaling, clusters and ranks come from the month's own readings. The readings are
    scanned once, and all months are fitted in the same passes. A month with fewer than ``k``
    complete cities has no rows. ``previous_level`` is the city's level in the month directly
    before, or null.
    """
    scaled, sizes = _scaled_by_month(readings, k)
    fits = kmeans.fit_groups(scaled, Z_FEATURES, k, "month", sizes) if sizes else {}
    zoned = [readings.sparkSession.createDataFrame([], _ZONES)]
    for month in sorted(fits):
        own = kmeans.assign(scaled.where(F.col("month") == month), Z_FEATURES, fits[month])
        first_day = F.make_date(F.lit(month // 12), F.lit(month % 12 + 1), F.lit(1)).alias("month")
        zoned.append(own.select(first_day, *KEYS, "aqi_value", "risk_level", zone_label("risk_level", BATCH_LABELS).alias("risk_label")))
    city = Window.partitionBy(*KEYS).orderBy("month")
    follows = F.lag("month").over(city) == F.add_months("month", -1)
    return reduce(DataFrame.union, zoned).withColumn("previous_level", F.when(follows, F.lag("risk_level").over(city)))


def zone_transitions(monthly: DataFrame) -> DataFrame:
    """How many cities moved from one level to another since the month before, and their
    share of all cities that were at the first level and have a level in both months."""
    moves = monthly.where("previous_level is not null").groupBy("month", F.col("previous_level").alias("from_level"), F.col("risk_level").alias("to_level"))
    level = Window.partitionBy("month", "from_level")
    counted = moves.agg(F.count("*").alias("cities")).withColumn("share", F.col("cities") / F.sum("cities").over(level))
    return counted.where("from_level <> to_level")
