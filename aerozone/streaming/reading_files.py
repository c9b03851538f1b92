"""Streaming ingestion of uploaded readings CSV files, each file exactly once.

The lines table is read as a file stream; a file's lines arrive together. Every
micro-batch parses its files with the batch parser, skips files an earlier batch
already loaded, and writes accepted rows, quarantined lines and the names of the
loaded files into partitions keyed by the batch id. A replayed batch overwrites its
own partitions, and the loaded-files log stops a file from loading twice across
restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerozone.columns import MEASURES, READING_FILE_COLUMNS
from aerozone.sources import reading_files
from aerozone.streaming.sources import overwrite_partitions, read_stored


_READINGS = "file_name string, line_no int, " + ", ".join(
    f"{c} {'double' if c in MEASURES else 'string'}" for c in READING_FILE_COLUMNS
)
_QUARANTINE = "file_name string, line_no int, reason string, line string"
_LOADED = "file_name string, batch long"


def _load_batch(folder: str):
    readings = f"{folder}/readings"
    quarantine = f"{folder}/quarantine"
    loaded = f"{folder}/loaded_files"

    def load(lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        earlier = read_stored(spark, loaded, _LOADED).where(F.col("batch") != batch_id).select("file_name")
        lines = lines.join(earlier, "file_name", "left_anti")
        lines = lines.persist()
        tag = F.lit(batch_id).cast("long").alias("batch")
        overwrite_partitions(reading_files.accepted_readings(lines).select("*", tag), readings, ["batch"])
        overwrite_partitions(reading_files.rejected_lines(lines).select("*", tag), quarantine, ["batch"])
        files = lines.select("file_name").distinct().select("file_name", tag)
        overwrite_partitions(files, loaded, ["batch"])
        lines.unpersist()

    return load


def load_new_files(lines: DataFrame, folder: str) -> None:
    """Load the files of ``lines`` that ``folder`` doesn't hold yet, as one batch."""
    loaded = read_stored(lines.sparkSession, f"{folder}/loaded_files", _LOADED)
    last = loaded.agg(F.max("batch")).first()[0]
    _load_batch(folder)(lines, 0 if last is None else last + 1)


def start_reading_files(stream: DataFrame, folder: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Parse every newly arrived file into ``folder``/readings and ``folder``/quarantine."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_load_batch(folder))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def loaded_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_stored(spark, f"{folder}/readings", _READINGS)


def quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_stored(spark, f"{folder}/quarantine", _QUARANTINE)
