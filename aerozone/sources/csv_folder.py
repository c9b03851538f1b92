"""Readings from the CSV files of a folder, each with its own header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerozone.columns import MEASURES, READING_FILE_COLUMNS
from aerozone.session import cut_lineage
from aerozone.sources.reading_files import MISSING_TOKENS, normalize_name


def read_csv_folder(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of every CSV file at ``path``, in the twelve standard columns.

    Columns are matched by their normalised header names, file by file, in any order. Text
    is kept exactly, line breaks inside quotes included; a field that is exactly a missing
    token is null, and so is a measure that is no number. A path without files is an
    error, and so is a file without the twelve headers. As quoted fields may hold line
    breaks, a file is read by one task: spread large deliveries over many files. The headers
    are looked up at once, anywhere in the files; the records are read with the result.
    """
    places = [f"_c{i}" for i in range(len(READING_FILE_COLUMNS))]
    raw = (
        spark.read.schema(", ".join(f"{c} string" for c in places))
        .option("header", False)
        .option("multiLine", True)
        .option("escape", '"')
        .csv(path)
    )
    if not raw.inputFiles():
        raise FileNotFoundError(f"no readings file in {path}")
    name = lambda c: normalize_name(F.replace(c, F.lit("\ufeff"), F.lit("")))
    names = F.transform(F.array(*places), name)
    expected = F.array(*[F.lit(c) for c in sorted(READING_FILE_COLUMNS)])
    # Most records are no header by their first field, which saves looking at the others.
    is_header = F.when(name(F.col(places[0])).isin(READING_FILE_COLUMNS), F.array_sort(names) == expected)
    records = raw.select(
        F.col("_metadata.file_path").alias("file"),
        F.array(*places).alias("fields"),
        F.coalesce(is_header, F.lit(False)).alias("is_header"),
        names.alias("names"),
    )
    # Where each column is in a file's records is found once per file, not for every record. The
    # table is stored, so that the planner knows its size and need not shuffle the records to join it.
    headers = records.where("is_header").groupBy("file").agg(F.first("names").alias("names"))
    places_of = F.array(*[F.array_position("names", F.lit(c)).cast("int") - 1 for c in READING_FILE_COLUMNS])
    headers = cut_lineage(headers.select("file", places_of.alias("places")))
    data = records.where(~F.col("is_header")).select("file", "fields").join(headers, "file", "left")
    known = F.when(F.col("places").isNotNull(), F.col("places")).otherwise(
        F.raise_error(F.concat(F.lit("no header with the readings columns in "), F.col("file")))
    )
    data = data.select("fields", known.alias("places"))
    columns = []
    for i, c in enumerate(READING_FILE_COLUMNS):
        text = F.get("fields", F.get("places", F.lit(i)))
        value = F.when(~text.isin(MISSING_TOKENS), text)
        columns.append((F.trim(value).try_cast("double") if c in MEASURES else value).alias(c))
    return data.select(*columns)
