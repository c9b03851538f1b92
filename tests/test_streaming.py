"""Streaming jobs and the incremental store: restarts and replays count every reading once."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest
from pyspark.sql import functions as F

from aerozone.columns import KEYS, MEASURES
from aerozone.operators.cities import city_features, city_means
from aerozone.plans import incremental
from aerozone.sources import reading_files
from aerozone.streaming import reading_files as stream_files
from aerozone.streaming import readings as stream_readings
from aerozone.streaming.sources import parquet_stream


@pytest.fixture()
def landing(spark, sf0001, scratch_dir):
    """The feed in arrival order, split at its median arrival time into two deliveries.

    Returns the readings, the landing folder and a function that delivers part 0 or 1
    as new files in that folder.
    """
    readings = spark.read.parquet(os.path.join(sf0001, "air_readings.parquet"))
    day = F.date_format(F.col("ingested_at"), "yyyyMMdd")
    cut = readings.select(F.percentile_approx(F.unix_seconds("ingested_at"), 0.5)).first()[0]
    parts = [
        readings.where(F.unix_seconds("ingested_at") <= cut),
        readings.where(F.unix_seconds("ingested_at") > cut),
    ]
    folder = os.path.join(scratch_dir, "landing")

    def deliver(i: int) -> None:
        parts[i].repartition(4, day).write.mode("append").parquet(folder)

    return readings, folder, deliver


def _stream(spark, folder, schema):
    return parquet_stream(spark, folder, schema, max_files_per_trigger=1)


def test_clean_readings_restart(spark, landing, scratch_dir):
    readings, folder, deliver = landing
    sink, ckpt = os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "ckpt")
    # First run sees the first delivery, the restart picks up the second.
    deliver(0)
    stream_readings.start_clean_readings(_stream(spark, folder, readings.schema), sink, ckpt).awaitTermination()
    deliver(1)
    stream_readings.start_clean_readings(_stream(spark, folder, readings.schema), sink, ckpt).awaitTermination()
    out = stream_readings.clean_readings_view(spark, sink, readings.schema)
    assert out.count() == readings.select("reading_id").distinct().count()
    assert out.select("reading_id").distinct().count() == out.count()
    assert out.where(F.isnan("aqi_value")).count() == 0


def test_fresh_readings_of_a_day_lie_together(spark, scratch_dir):
    # 40 arrival days of 50 readings, each sent twice, and one id that came on two days.
    rows = spark.range(4000).select(
        F.expr("id % 2000").alias("reading_id"),
        F.expr("timestamp_seconds(1767225600 + 86400 * (id % 40))").alias("ingested_at"),
        *[F.lit(1.0).alias(c) for c in MEASURES],
    )
    late = rows.where("reading_id = 7").withColumn("ingested_at", F.expr("ingested_at + interval 1 day"))
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        for batch in (rows, rows.union(late)):
            fresh = stream_readings.fresh_readings(batch, 0, os.path.join(scratch_dir, "nothing"))
            got = fresh.select("reading_id", "ingest_day", F.spark_partition_id().alias("task")).toPandas()
            assert sorted(got["reading_id"]) == list(range(2000))
            assert len(got[["ingest_day", "task"]].drop_duplicates()) == 40
    finally:
        spark.conf.unset(setting)


def test_fresh_readings_go_through_a_batch_twice(spark, scratch_dir):
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    noon = datetime(2026, 6, 1, 12, tzinfo=timezone.utc)
    nan, days = float("nan"), [noon, noon + timedelta(days=1), None]
    rows = [(n, None if n % 5 else "Lima", nan if n % 2 else 7.0, days[n % 3]) for n in range(30)]
    schema = "reading_id long, city string, aqi_value double, ingested_at timestamp"
    sent = rows + rows[:10]
    batch = spark.createDataFrame(spark.sparkContext.parallelize(sent, 3).map(counted), schema)
    fresh = stream_readings.fresh_readings(batch, 0, os.path.join(scratch_dir, "nothing")).collect()
    assert read.value == 2 * len(sent)
    day = lambda time: time and time.date()
    want = [(n, city, None if n % 2 else 7.0, day(time)) for n, city, _, time in rows]
    assert sorted((r.reading_id, r.city, r.aqi_value, r.ingest_day) for r in fresh) == want
    # An id that came with and without an arrival time is still one reading.
    again = spark.createDataFrame([*rows, (*rows[0][:3], None)], schema)
    fresh = stream_readings.fresh_readings(again, 0, os.path.join(scratch_dir, "nothing"))
    assert sorted(r.reading_id for r in fresh.collect()) == list(range(30))


def test_city_means_restart(spark, landing, scratch_dir):
    readings, folder, deliver = landing
    table, ckpt = os.path.join(scratch_dir, "means"), os.path.join(scratch_dir, "ckpt")
    deliver(0)
    stream_readings.start_city_means(_stream(spark, folder, readings.schema), table, ckpt).awaitTermination()
    deliver(1)
    stream_readings.start_city_means(_stream(spark, folder, readings.schema), table, ckpt).awaitTermination()
    got = stream_readings.city_means_view(spark, table).toPandas().set_index(KEYS).sort_index()
    want = city_means(readings.dropDuplicates(["reading_id"])).toPandas().set_index(KEYS).sort_index()
    assert len(got) == len(want)
    pd.testing.assert_frame_equal(got[MEASURES], want[MEASURES], check_exact=False, rtol=1e-12)
    counts = readings.where(F.col("country").isNotNull() & F.col("city").isNotNull()).groupBy(*KEYS).agg(
        F.countDistinct("reading_id").alias("n")).toPandas().set_index(KEYS).sort_index()
    assert (got["readings"] == counts["n"]).all()


def test_daily_city_aqi(spark, landing, scratch_dir):
    readings, folder, deliver = landing
    out, ckpt = os.path.join(scratch_dir, "daily"), os.path.join(scratch_dir, "ckpt")
    deliver(0)
    stream_readings.start_daily_city_aqi(_stream(spark, folder, readings.schema), out, ckpt).awaitTermination()
    deliver(1)
    stream_readings.start_daily_city_aqi(_stream(spark, folder, readings.schema), out, ckpt).awaitTermination()
    got = stream_readings.daily_city_aqi_view(spark, out).toPandas().set_index(KEYS + ["day"]).sort_index()
    pdf = readings.toPandas().drop_duplicates("reading_id").dropna(subset=KEYS)
    obs = pd.to_datetime(pdf.observed_at, utc=True)
    ing = pd.to_datetime(pdf.ingested_at, utc=True)
    pdf["day"] = obs.dt.floor("D").dt.date
    pdf["on_time"] = ing < obs.dt.floor("D") + pd.Timedelta(hours=72)
    pdf["aqi"] = pdf.aqi_value.where(pdf.on_time)
    want = pdf.groupby(KEYS + ["day"]).agg(mean_aqi=("aqi", "mean"), readings=("on_time", "sum"),
                                           late=("on_time", lambda s: (~s).sum()))
    assert len(got) == len(want)
    assert (got.readings.values == want.readings.values).all()
    assert (got.late_readings.values == want.late.values).all()
    closed = spark.read.parquet(out + "/closed_days")
    assert closed.count() > 0
    assert closed.groupBy(*KEYS, "day").count().where("count > 1").count() == 0


def test_reading_files_once(spark, sf0001, scratch_dir):
    lines = spark.read.parquet(os.path.join(sf0001, "reading_lines.parquet"))
    src = os.path.join(scratch_dir, "lines")
    lines.repartition("file_name").write.parquet(src)
    out, ckpt = os.path.join(scratch_dir, "files"), os.path.join(scratch_dir, "ckpt")
    stream_files.start_reading_files(parquet_stream(spark, src, lines.schema, 1), out, ckpt).awaitTermination()
    # The same files delivered again in a new landing file are not loaded twice.
    lines.coalesce(1).write.mode("append").parquet(src)
    stream_files.start_reading_files(parquet_stream(spark, src, lines.schema, 1), out, ckpt).awaitTermination()
    got = stream_files.loaded_readings(spark, out)
    want = reading_files.accepted_readings(lines)
    assert got.count() == want.count()
    assert got.select("file_name", "line_no").distinct().count() == got.count()
    assert stream_files.quarantined_lines(spark, out).count() == reading_files.rejected_lines(lines).count()


def _same_features(spark, store, readings):
    got = incremental.stored_city_features(spark, store).toPandas().set_index(KEYS).sort_index()
    want = city_features(readings).toPandas().set_index(KEYS).sort_index()
    pd.testing.assert_frame_equal(got, want, check_exact=False, rtol=1e-12)


def test_city_store_follows_a_feed_that_grows_within_a_month(spark, sf0001, scratch_dir):
    readings = spark.read.parquet(os.path.join(sf0001, "air_readings.parquet"))
    store = os.path.join(scratch_dir, "store")
    for day in (12, 20, 31):
        # The feed as it was on that day of March, then whole, then unchanged.
        seen = readings.where(F.col("ingested_at") < F.lit(f"2026-03-{day}").cast("timestamp"))
        incremental.apply_new_arrivals(spark, store, seen)
        _same_features(spark, store, seen)
    for _ in range(2):
        incremental.apply_new_arrivals(spark, store, readings)
        _same_features(spark, store, readings)


def test_city_store_takes_late_and_repeated_batches(spark, sf0001, scratch_dir):
    readings = spark.read.parquet(os.path.join(sf0001, "air_readings.parquet"))
    store = os.path.join(scratch_dir, "store")
    # The first batch has null keys only, so it stores nothing.
    incremental.apply_batch(spark, store, 0, readings.withColumn("city", F.lit(None).cast("string")))
    for batch in (5, 4, 5, 3, 4):
        incremental.apply_batch(spark, store, batch, readings.where(F.col("reading_id") % 3 == batch - 3))
    _same_features(spark, store, readings)


def test_files_load_once_and_bad_first_deliveries_do_no_harm(spark, scratch_dir):
    # Made-up uploads: the first has a header that isn't one.
    names = "Country,City,AQI Value,AQI Category,CO AQI Value,CO AQI Category,Ozone AQI Value,Ozone AQI Category"
    names += ",NO2 AQI Value,NO2 AQI Category,PM2.5 AQI Value,PM2.5 AQI Category"
    row = ' NA ,ab"c,d",57,Good, 1 ,Good,2.5,Good,NA,,3,"NA"'
    rows = [("bad.csv", 1, "x,y"), ("bad.csv", 2, "1,2"), ("a.csv", 1, names), ("a.csv", 2, row), ("a.csv", 3, "short,line")]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    folder = os.path.join(scratch_dir, "files")
    stream_files.load_new_files(lines.where("file_name = 'bad.csv'"), folder)
    assert stream_files.loaded_readings(spark, folder).count() == 0
    for _ in range(2):
        stream_files.load_new_files(lines, folder)
        loaded = stream_files.loaded_readings(spark, folder).collect()
        assert len(loaded) == 1 and stream_files.quarantined_lines(spark, folder).count() == 2
    assert (loaded[0].country, loaded[0].city, loaded[0].co_aqi_value) == (" NA ", 'ab"c,d"', 1.0)
    assert loaded[0].no2_aqi_value is None and loaded[0].pm25_aqi_category is None
    # Every line can be looked at whole, short ones too.
    assert len(reading_files.classified(lines).collect()) == 3
