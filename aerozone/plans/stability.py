"""Whether the same cities stay together when zones are fitted on other readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerozone.columns import KEYS, MEASURES, SWEEP_KS
from aerozone.functions.features import utc_day
from aerozone.operators.cities import add_features
from aerozone.operators.zones import prepare_from_features
from aerozone.plans import models
from aerozone.session import cut_lineage
from aerozone.sources.readings import keyed_measures


def grouping_agreement(pairs: DataFrame, ks: Sequence[int]) -> DataFrame:
    """Adjusted Rand index of two labellings of the same cities, for every K.

    ``pairs`` has one row per K and city, with its labels ``a`` and ``b``. 1 means equal
    groupings, 0 what chance would give. Fewer than two cities have no index.
    """
    cells = pairs.groupBy("k", "a", "b").agg(F.count("*").cast("double").alias("n"))
    side = lambda label: F.sum("n").over(Window.partitionBy("k", label))
    sized = cells.select("k", "n", side("a").alias("in_a"), side("b").alias("in_b"))
    # Pairs of cities that share a group in both labellings, in one, and in the other.
    together = lambda size: F.sum(F.col("n") * (F.col(size) - 1) / 2)
    sums = sized.groupBy("k").agg(F.sum("n").alias("n"), together("n").alias("both"), together("in_a").alias("first"), together("in_b").alias("second"))
    by_chance = F.col("first") * F.col("second") / (F.col("n") * (F.col("n") - 1) / 2)
    # Both labellings have a single group, or only groups of one.
    trivial = (F.col("first") == F.col("second")) & F.col("first").isin(0, F.col("n") * (F.col("n") - 1) / 2)
    index = F.when(trivial, 1.0).otherwise((F.col("both") - by_chance) / ((F.col("first") + F.col("second")) / 2 - by_chance))
    every = pairs.sparkSession.createDataFrame([(k,) for k in ks], "k int")
    cities = F.coalesce(F.col("n").cast("long"), F.lit(0)).alias("cities")
    return every.join(sums, "k", "left").select("k", cities, F.when(F.col("n") >= 2, index).alias("stability"))


def k_stability(readings: DataFrame, ks: Sequence[int] = SWEEP_KS) -> DataFrame:
    """For each K, how well the groups of cities agree between readings of odd and even days.

    Cities, scaling and clusters come from each half of the readings alone, in one scan of
    them. ``cities`` counts those that are complete in both halves. A half with fewer cities
    than the largest K is an error.
    """
    odd = (F.dayofmonth(utc_day("observed_at")) % 2 == 1).alias("odd")
    means = keyed_measures(readings, odd).groupBy("odd", *KEYS).agg(*[F.avg(m).alias(m) for m in MEASURES])
    cities = cut_lineage(add_features(means, "odd"))

    def labelled(half: F.Column, name: str) -> DataFrame:
        table = prepare_from_features(cities.where(half).drop("odd"))
        fitted = models.sweep(table, ks, with_silhouette=False).labelled
        labels = cut_lineage(fitted.select(*KEYS, F.array(*[F.col(f"_c{k}") for k in ks]).alias(name)))
        table.release()
        return labels

    shared = labelled(F.col("odd"), "a").join(labelled(~F.col("odd"), "b"), KEYS)
    rows = F.arrays_zip(F.array(*map(F.lit, ks)).alias("k"), "a", "b")
    return grouping_agreement(shared.select(F.inline(rows).alias("k", "a", "b")), ks)
