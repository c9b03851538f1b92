"""Small helpers for DataFrames."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerozone.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and return what was written.

    A result that several later steps read is computed once and outlives the executors
    that made it. Spark then knows its size in bytes, so it can choose by itself whether
    a join broadcasts it.
    """
    path = f"{run_folder(df.sparkSession, name)}/{name}.parquet"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# An id filter has some 16 bits for each id, but at most this many, which are 16 MB.
_BITS_PER_ID, _MOST_FILTER_BITS = 16, 1 << 27


def split_by_ids(rows: DataFrame, ids: DataFrame, id_col: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose id may be in ``ids`` (one column), and those whose id is surely not.

    A join on ids would shuffle every row with its text. Here each id sets one bit in a filter
    of bounded size, which is small enough for every task, so that only the first part needs an
    exact join afterwards. A null id counts as an id. ``ids`` is read twice.
    """
    size = min(_MOST_FILTER_BITS, 1 << (ids.count() * _BITS_PER_ID).bit_length())
    place = lambda column: F.pmod(F.xxhash64(column), F.lit(size)) + 1
    (name,) = ids.columns
    marked = ids.select(place(F.col(name)).alias("at")).groupBy(F.bitmap_bucket_number("at").alias("_bucket"))
    bits = stored(marked.agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("_bits")), "id_filter")
    at = place(F.col(id_col))
    told = rows.select(F.struct("*").alias("_row"), F.bitmap_bucket_number(at).alias("_bucket"), F.bitmap_bit_position(at).cast("int").alias("_bit"))
    byte = F.expr("cast(conv(hex(substring(_bits, _bit div 8 + 1, 1)), 16, 10) as bigint)")
    likely = F.coalesce(F.getbit(byte, F.col("_bit") % 8) == 1, F.lit(False))
    told = told.join(F.broadcast(bits), "_bucket", "left")
    return told.where(likely).select("_row.*"), told.where(~likely).select("_row.*")


def without_ids(rows: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """The rows whose id is not in ``ids`` (one column); rows without an id stay."""
    (name,) = ids.columns
    likely, rest = split_by_ids(rows, ids, id_col)
    return rest.unionByName(likely.join(ids.select(F.col(name).alias(id_col)), id_col, "left_anti").select(*rows.columns))


def schema_of(fields: Iterable[T.StructField], more: str) -> T.StructType:
    """The given fields followed by those of a DDL string."""
    return T.StructType([*fields, *T.StructType.fromDDL(more).fields])
