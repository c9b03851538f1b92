"""Alerts for readings that fall in a worse risk zone than their city's own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerozone.columns import KEYS, MEASURES
from aerozone.functions.features import pm25_dominance, pollution_spread
from aerozone.operators.zones import apply_zone_model
from aerozone.plans.zone_model import ZoneModel
from aerozone.sources.readings import keyed_measures
from aerozone.streaming.readings import fresh_readings
from aerozone.streaming.sources import overwrite_partitions, read_stored

_READING = ["reading_id", "observed_at", "ingested_at"]
_ALERTS = "reading_id long, country string, city string, observed_at timestamp, reading_level int, city_level int"
_COLUMNS = ["reading_id", *KEYS, "observed_at", "reading_level", "city_level"]


def alerts(readings: DataFrame, model: ZoneModel) -> DataFrame:
    """Readings whose own measures lie nearest to the centre of a worse zone than their
    city's. Readings without a key or a measure, or of a city without a zone, raise none."""
    feats = (
        keyed_measures(readings, *[F.col(c) for c in _READING])
        .dropna(subset=MEASURES)
        .withColumn("pollution_spread", pollution_spread())
        .withColumn("pm25_dominance", pm25_dominance())
    )
    scored = apply_zone_model(feats, model.scaler, model.centres, keep=[*KEYS, *_READING])
    own = model.city_zones.select(*KEYS, F.col("risk_level").alias("city_level"))
    return (
        scored.withColumnRenamed("risk_level", "reading_level")
        .join(own, KEYS)
        .where(F.col("reading_level") > F.col("city_level"))
        .select(*_READING, *KEYS, "reading_level", "city_level")
    )


def start_zone_alerts(stream: DataFrame, model: ZoneModel, sink: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Append the alerts of each batch to a Parquet table at ``sink``, one per reading id.

    Only alerts are compared with those of earlier batches, not all readings. A replayed
    batch overwrites its own partitions.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        fresh = fresh_readings(alerts(batch, model), batch_id, sink)
        overwrite_partitions(fresh.withColumn("batch", F.lit(batch_id).cast("long")), sink, ["ingest_day", "batch"])

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(land)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def stored_alerts(spark: SparkSession, sink: str) -> DataFrame:
    return read_stored(spark, sink, _ALERTS).select(*_COLUMNS)
