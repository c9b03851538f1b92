"""Z-scoring of city features with the population standard deviation.

Fitting is one aggregation whose 2 x D result is the model; applying it is a plain
projection with the model's numbers as literals, so scaled tables stay inside
whole-stage codegen and need no join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerozone.columns import FEATURES, Z_PREFIX


@dataclass(frozen=True)
class ScalerModel:
    """Per-feature mean and population deviation, in feature order."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    stddevs: tuple[float, ...]
    count: int

    def z_columns(self) -> list[str]:
        return [Z_PREFIX + f for f in self.features]

    def scaled(self, df: DataFrame) -> list:
        """Scaled feature expressions; a feature with deviation 0 scales to 0."""
        out = []
        for f, m, s in zip(self.features, self.means, self.stddevs):
            if s == 0.0 or s != s:
                expr = F.lit(0.0)
            else:
                expr = (F.col(f) - F.lit(m)) / F.lit(s)
            out.append(expr.alias(Z_PREFIX + f))
        return out

    def transform(self, df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
        """``keep`` columns (default: all of ``df``) followed by the scaled features."""
        keep = list(df.columns) if keep is None else list(keep)
        return df.select(*[F.col(c) for c in keep], *self.scaled(df))

    def as_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (f, i + 1, m, s) for i, (f, m, s) in enumerate(zip(self.features, self.means, self.stddevs))
        ]
        return spark.createDataFrame(rows, "feature string, position int, mean double, stddev double")

    @staticmethod
    def from_table(stats: DataFrame) -> "ScalerModel":
        """Rebuild a model from rows shaped like :func:`scaler_stats` output."""
        rows = sorted(stats.select("feature", "position", "mean", "stddev").collect(), key=lambda r: r[1])
        return ScalerModel(
            tuple(r[0] for r in rows),
            tuple(float(r[2]) for r in rows),
            tuple(float(r[3]) for r in rows),
            0,
        )


def fit_scaler(cities: DataFrame, features: Sequence[str] = FEATURES) -> ScalerModel:
    """One pass over the cities: mean and population deviation of every feature."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, f in enumerate(features):
        aggs += [F.avg(f).alias(f"_m{i}"), F.stddev_pop(f).alias(f"_s{i}")]
    row = cities.agg(*aggs).collect()[0]
    n = int(row["_n"])
    if n == 0:
        raise ValueError("cannot fit a scaler on an empty city table")
    return ScalerModel(
        tuple(features),
        tuple(float(row[f"_m{i}"]) for i in range(len(features))),
        tuple(float(row[f"_s{i}"]) for i in range(len(features))),
        n,
    )


def scaler_stats(cities: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Seven rows ``(feature, position, mean, stddev)`` computed in one aggregation."""
    aggs = []
    for i, f in enumerate(features):
        aggs += [F.avg(f).alias(f"_m{i}"), F.stddev_pop(f).alias(f"_s{i}")]
    one = cities.agg(*aggs)
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(f).alias("feature"),
                    F.lit(i + 1).alias("position"),
                    F.col(f"_m{i}").alias("mean"),
                    F.col(f"_s{i}").alias("stddev"),
                )
                for i, f in enumerate(features)
            ]
        )
    )
    return one.select(rows)
