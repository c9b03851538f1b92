"""Exact global ranks without funnelling a table through one task.

A global ``row_number()`` over an unpartitioned window moves every row into one
partition. Instead the table is range-partitioned on the ordering, numbered within
each partition, and shifted by the row counts of the partitions before it (a table of
one row per partition). The numbered table is checkpointed before it is read twice,
because the in-partition numbering is only stable for one materialisation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerozone.session import cut_lineage, default_parallelism


def with_ordinal(df: DataFrame, order: Sequence[Column | str], name: str = "ordinal",
                 partitions: int | None = None) -> DataFrame:
    """``df`` plus a 0-based ``name`` column giving each row's rank under ``order``.

    ``order`` must be a total order (unique keys), so ranks are deterministic.
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = default_parallelism(spark)
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    numbered = (
        df.repartitionByRange(partitions, *order)
        .sortWithinPartitions(*order)
        .withColumn("_rowid", F.monotonically_increasing_id())
    )
    numbered = cut_lineage(numbered)
    part = F.shiftright(F.col("_rowid"), 33)
    sizes = numbered.groupBy(part.alias("_part")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_rowid").alias("_first")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    # One row per partition: the number of partitions bounds this side.
    return (
        numbered.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(name, F.col("_offset") + F.col("_rowid") - F.col("_first"))
        .drop("_rowid", "_part", "_first", "_offset")
    )
