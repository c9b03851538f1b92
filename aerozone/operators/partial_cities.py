"""Risk zones for cities that lack a measure, judged by the measures they do have."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerozone.columns import BATCH_LABELS, KEYS, MEASURES, Z_PREFIX
from aerozone.functions.features import pm25_dominance, pollution_spread
from aerozone.operators.kmeans import KMeansFit
from aerozone.operators.scaling import ScalerModel
from aerozone.operators.zones import zone_label


def zone_incomplete_cities(means: DataFrame, scaler: ScalerModel, fit: KMeansFit, labels: dict[int, str] = BATCH_LABELS) -> DataFrame:
    """Every city of ``means`` that lacks a measure, with the zone whose centre is nearest.

    Scaler and centres come from the complete cities and stay as they are. ``distance`` is
    Euclidean over the known features alone: the measures with a mean, and spread and PM2.5
    share where all four pollutants have one. The lower level wins a tie. A city without any
    known feature has an empty list and no zone.
    """
    partial = means.where(F.greatest(*[F.col(m).isNull() for m in MEASURES]))
    featured = partial.withColumn("pollution_spread", pollution_spread()).withColumn("pm25_dominance", pm25_dominance())
    names = F.array(*[F.when(F.col(f).isNotNull(), F.lit(f)) for f in scaler.features])
    scaled = scaler.transform(featured).withColumn("known_features", F.array_compact(names))

    def distance(centre) -> F.Column:
        squares = [
            F.when(F.col(f).isNull(), 0.0).otherwise(F.pow(F.col(Z_PREFIX + f) - F.lit(float(c)), F.lit(2.0)))
            for f, c in zip(scaler.features, centre, strict=True)
        ]
        return F.sqrt(sum(squares[1:], squares[0]))

    # An empty cluster has no cities to compare with.
    zones = [(level, centre) for level, centre, size in zip(fit.levels(), fit.centroids, fit.sizes, strict=True) if size]
    options = [F.struct(distance(centre).alias("distance"), F.lit(level).alias("risk_level")) for level, centre in zones]
    nearest = F.array_min(F.array(*options))
    zoned = scaled.withColumn("_zone", F.when(F.size("known_features") > 0, nearest)).select(*KEYS, "_zone.*", "known_features")
    label = F.when(F.col("risk_level").isNotNull(), zone_label("risk_level", labels))
    return zoned.select(*KEYS, "risk_level", label.alias("risk_label"), "distance", "known_features")
