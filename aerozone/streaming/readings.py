"""Streaming jobs over the reading feed.

The feed is read as a file stream. Each micro-batch is handled in ``foreachBatch``
without streaming state, so no reading is ever dropped for arriving late:

* De-duplication: re-sent copies are whole-row copies and share ``ingested_at``, so a
  copy lands on the same arrival day as its original. A batch removes its own repeats,
  then anti-joins the ids already landed on the arrival days it touches (partition
  pruning keeps this to a few days, however long the feed has run).
* Exactly-once: everything a batch writes goes into partitions keyed by its batch id
  and is overwritten when the batch is replayed after a failure; the ids of a replayed
  batch are not compared with its own earlier attempt. Restarting from the checkpoint
  therefore loses nothing and counts nothing twice.

Jobs: clean readings (the de-duplicated feed itself), city means (merged into the
incremental city store) and daily city AQI (per-day increments, days closed by
arrival time).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from aerozone.columns import KEYS, MEASURES
from aerozone.functions.features import nan_to_null
from aerozone.plans import incremental
from aerozone.session import default_parallelism
from aerozone.streaming.sources import overwrite_partitions, read_stored, table_exists


# Stands for the arrival day of rows without one, before every real day.
_NO_DAY = -1_000_000_000


def _day_of(col: str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / F.lit(86400)).cast("int"))


def fresh_readings(batch: DataFrame, batch_id: int, seen: str) -> DataFrame:
    """Readings of ``batch`` not landed by an earlier batch, once each, NaN as NULL,
    with their ``ingest_day``.

    Each arrival day lies in as few tasks as its size allows, so that writing the days makes
    few files. The rows are shuffled once, unless an id came on several days.
    """
    spark = batch.sparkSession
    rows = batch.select(
        *[nan_to_null(c).alias(c) if c in MEASURES else F.col(c) for c in batch.columns],
        _day_of("ingested_at").alias("ingest_day"),
    )
    # One pass over ids and days finds the arrival days, a handful of values, with their numbers
    # of rows, and whether any id came on several.
    day = F.coalesce(F.unix_date("ingest_day"), F.lit(_NO_DAY))
    spans = rows.groupBy("reading_id").agg(F.min(day).alias("first"), F.max(day).alias("last"), F.count("*").alias("n"))
    first_day = F.when(F.col("first") != _NO_DAY, F.date_from_unix_date("first"))
    days = spans.groupBy(first_day).agg(F.sum("n"), F.bool_or(F.col("first") < F.col("last"))).collect()
    sizes = {r[0]: r[1] for r in days}
    if any(r[2] for r in days):
        # Ids were counted on their first day only.
        sizes = {r[0]: r[1] for r in rows.groupBy("ingest_day").count().collect()}
        rows = rows.dropDuplicates(["reading_id"])
    share = max(1, sum(sizes.values()) // (4 * default_parallelism(spark)))
    parts = F.lit(1)
    large = {day: math.ceil(n / share) for day, n in sizes.items() if day is not None and n > share}
    if large:
        parts = F.coalesce(F.create_map(*[F.lit(v) for item in large.items() for v in item])[F.col("ingest_day")], parts)
    place = ["ingest_day", "_part"]
    rows = rows.withColumn("_part", F.pmod(F.xxhash64("reading_id"), parts).cast("int"))
    # Keeping the first copy needs no merging of the other columns, which dropDuplicates does.
    copies = Window.partitionBy(*place, "reading_id").orderBy("reading_id")
    rows = rows.repartition(*place).withColumn("_copy", F.row_number().over(copies)).where("_copy = 1")
    rows = rows.drop("_part", "_copy")
    if not table_exists(spark, seen):
        return rows
    earlier = (
        read_stored(spark, seen, "reading_id long, ingest_day date, batch long")
        .where(F.col("ingest_day").isin(list(sizes)) & (F.col("batch") != batch_id))
        .select("ingest_day", "reading_id")
    )
    return rows.join(earlier, ["ingest_day", "reading_id"], "left_anti")


def record_seen(fresh: DataFrame, batch_id: int, seen: str) -> None:
    ids = fresh.select("reading_id", "ingest_day", F.lit(batch_id).cast("long").alias("batch"))
    overwrite_partitions(ids, seen, ["ingest_day", "batch"])


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handler)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ---------------------------------------------------------------- clean readings


def start_clean_readings(stream: DataFrame, sink: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Append each distinct reading once to a Parquet table at ``sink``."""

    def land(batch: DataFrame, batch_id: int) -> None:
        fresh = fresh_readings(batch, batch_id, sink)
        tagged = fresh.withColumn("batch", F.lit(batch_id).cast("long"))
        overwrite_partitions(tagged, sink, ["ingest_day", "batch"])

    return _start(stream, land, checkpoint, available_now)


def clean_readings_view(spark: SparkSession, sink: str, schema: StructType) -> DataFrame:
    """The readings landed so far, in the columns of the feed (``schema``)."""
    return read_stored(spark, sink, schema).select(*schema.names)


# ---------------------------------------------------------------- city means


def start_city_means(stream: DataFrame, folder: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Merge each batch's new readings into the incremental city store at ``folder``."""
    seen = f"{folder}/seen"
    store = f"{folder}/store"

    def merge(batch: DataFrame, batch_id: int) -> None:
        fresh = fresh_readings(batch, batch_id, seen).persist()
        incremental.apply_batch(batch.sparkSession, store, batch_id, fresh)
        record_seen(fresh, batch_id, seen)
        fresh.unpersist()

    return _start(stream.select("reading_id", *KEYS, *MEASURES, "ingested_at"), merge, checkpoint, available_now)


def city_means_view(spark: SparkSession, folder: str) -> DataFrame:
    """Current means per city (NULL where no reading had a value) and distinct readings."""
    return incremental.stored_city_means(spark, f"{folder}/store")


# ---------------------------------------------------------------- daily city AQI


_INCREMENTS = (
    "country string, city string, sum_aqi double, n_aqi long, readings long, late_readings long, day date, batch long"
)


def _daily_increments(fresh: DataFrame, batch_id: int, close_after_hours: int) -> DataFrame:
    keyed = fresh.where(F.col("country").isNotNull() & F.col("city").isNotNull())
    day_number = F.floor(F.unix_seconds("observed_at") / F.lit(86400))
    closes_at = (day_number + 1) * F.lit(86400) + F.lit(close_after_hours * 3600)
    on_time = F.unix_micros("ingested_at") < closes_at * F.lit(1_000_000)
    staged = keyed.select(
        *KEYS,
        F.date_from_unix_date(day_number.cast("int")).alias("day"),
        on_time.alias("_on_time"),
        "aqi_value",
    )
    return staged.groupBy(*KEYS, "day").agg(
        F.sum(F.when(F.col("_on_time"), F.col("aqi_value"))).alias("sum_aqi"),
        F.count(F.when(F.col("_on_time"), F.col("aqi_value"))).alias("n_aqi"),
        F.count_if(F.col("_on_time")).alias("readings"),
        F.count_if(~F.col("_on_time")).alias("late_readings"),
    ).withColumn("batch", F.lit(batch_id).cast("long"))


def _daily_totals(increments: DataFrame) -> DataFrame:
    return increments.groupBy(*KEYS, "day").agg(
        (F.sum("sum_aqi") / F.when(F.sum("n_aqi") > 0, F.sum("n_aqi"))).alias("mean_aqi"),
        F.sum("readings").alias("readings"),
        F.sum("late_readings").alias("late_readings"),
    )


def start_daily_city_aqi(stream: DataFrame, folder: str, checkpoint: str, close_after_hours: int = 48,
                         available_now: bool = True) -> StreamingQuery:
    """Daily mean AQI per city by observation day. A reading counts for its day if it
    arrives before the day's end plus ``close_after_hours``; later ones are counted as
    late. A day is emitted to ``closed_days`` once, in the batch whose arrivals pass its
    closing time."""
    seen = f"{folder}/seen"
    increments = f"{folder}/increments"
    progress = f"{folder}/progress"
    closed = f"{folder}/closed_days"
    close_us = (24 + close_after_hours) * 3600 * 1_000_000

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = fresh_readings(batch, batch_id, seen).persist()
        # Days are brought together before they are written, large ones in several parts.
        days = _daily_increments(fresh, batch_id, close_after_hours).hint("rebalance", "day")
        overwrite_partitions(days, increments, ["day", "batch"])
        latest = fresh.agg(F.max(F.unix_micros("ingested_at"))).first()[0]
        earlier = read_stored(spark, progress, "latest_us long, batch long").where(F.col("batch") < batch_id)
        before = earlier.agg(F.max("latest_us")).first()[0]
        high = max([t for t in (latest, before) if t is not None], default=None)
        overwrite_partitions(
            spark.createDataFrame([(batch_id, high)], "batch long, latest_us long"), progress, ["batch"]
        )
        if high is not None:
            closes = F.unix_date("day").cast("long") * F.lit(86_400_000_000) + F.lit(close_us)
            due = closes <= F.lit(high)
            if before is not None:
                due = due & (closes > F.lit(before))
            emitted = _daily_totals(read_stored(spark, increments, _INCREMENTS).where(due))
            overwrite_partitions(emitted.withColumn("batch", F.lit(batch_id).cast("long")), closed, ["batch"])
        record_seen(fresh, batch_id, seen)
        fresh.unpersist()

    needed = stream.select("reading_id", *KEYS, "aqi_value", "observed_at", "ingested_at")
    return _start(needed, write, checkpoint, available_now)


def daily_city_aqi_view(spark: SparkSession, folder: str) -> DataFrame:
    """Every (country, city, day) seen so far, closed or not, from the stored increments."""
    return _daily_totals(read_stored(spark, f"{folder}/increments", _INCREMENTS))
