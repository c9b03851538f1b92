"""Keeping a stored city feature table current as batches of readings arrive.

The store keeps, per batch and city, the sum and non-null count of each measure and the
number of readings; means are sums over batches. A batch only ever writes its own
partition. Replaying one, after a crash half-way or by mistake, replaces what it wrote
before, and batches may arrive in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerozone.columns import KEYS, MEASURES
from aerozone.operators.cities import add_features
from aerozone.sources.readings import keyed_measures
from aerozone.streaming.sources import overwrite_partitions, read_stored

_SUMS = [f"sum_{m}" for m in MEASURES] + [f"n_{m}" for m in MEASURES] + ["readings"]
_STORE_SCHEMA = ", ".join(
    [f"{k} string" for k in KEYS]
    + ["readings long"]
    + [f"sum_{m} double, n_{m} long" for m in MEASURES]
    + ["batch long"]
)


def _batch_sums(readings: DataFrame, batch: Column) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("readings")]
    for m in MEASURES:
        aggs += [F.sum(m).alias(f"sum_{m}"), F.count(m).alias(f"n_{m}")]
    keyed = keyed_measures(readings, batch.cast("long").alias("batch"))
    return keyed.groupBy(*KEYS, "batch").agg(*aggs)


def apply_batch(spark: SparkSession, store: str, batch_id: int, readings: DataFrame) -> None:
    """Store one batch of readings, in place of what the same batch stored before."""
    overwrite_partitions(_batch_sums(readings, F.lit(batch_id)), f"{store}/cities", ["batch"])


def _arrival_month() -> Column:
    """UTC month of arrival as a number such as 202601; 0 for readings without a time."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ingested_at") / F.lit(86400)).cast("int"))
    return F.coalesce(F.year(day) * 100 + F.month(day), F.lit(0))


def apply_new_arrivals(spark: SparkSession, store: str, readings: DataFrame) -> None:
    """Bring the store up to date with a feed that has grown at its end.

    A batch is a month of arrivals. The last month stored may have been incomplete, so it is
    read again with all later ones; earlier months are skipped in the scan.
    """
    last = read_stored(spark, f"{store}/cities", _STORE_SCHEMA).agg(F.max("batch")).first()[0]
    if last:
        start = F.lit(f"{last // 100:04d}-{last % 100:02d}-01T00:00:00Z").cast("timestamp")
        readings = readings.where((F.col("ingested_at") >= start) | F.col("ingested_at").isNull())
    overwrite_partitions(_batch_sums(readings, _arrival_month()), f"{store}/cities", ["batch"])


def stored_city_means(spark: SparkSession, store: str) -> DataFrame:
    """Mean of each measure per city (NULL where no reading had a value) and readings."""
    stored = read_stored(spark, f"{store}/cities", _STORE_SCHEMA)
    totals = stored.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in _SUMS])
    return totals.select(
        *KEYS,
        *[(F.col(f"sum_{m}") / F.when(F.col(f"n_{m}") > 0, F.col(f"n_{m}"))).alias(m) for m in MEASURES],
        "readings",
    )


def stored_city_features(spark: SparkSession, store: str) -> DataFrame:
    """The city feature table over all batches stored so far."""
    return add_features(stored_city_means(spark, store).drop("readings"))
