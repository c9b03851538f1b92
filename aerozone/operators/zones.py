"""Risk zones: clusters ranked by mean AQI, and the reports built on them.

Every report here groups a city table by a handful of zones, so the shuffles carry
at most (tasks x zones) partial rows. Rankings inside a zone use windows that Spark
turns into a map-side group limit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerozone.columns import (
    BATCH_LABELS,
    DASHBOARD_SHORT_LABELS,
    FEATURES,
    KEYS,
    POLLUTANT_GUIDELINE,
    POLLUTANT_NAMES,
    POLLUTANTS,
    Z_FEATURES,
)
from aerozone.functions.features import level_lookup
from aerozone.operators import kmeans
from aerozone.operators.cities import city_features
from aerozone.operators.scaling import ScalerModel, fit_scaler


@dataclass
class CityTable:
    """The persisted city feature table, its scaler and the scaled table."""

    features: DataFrame
    scaled: DataFrame
    scaler: ScalerModel
    n: int

    def release(self) -> None:
        self.scaled.unpersist()
        self.features.unpersist()


def prepare_cities(readings: DataFrame) -> CityTable:
    """City features, persisted, and one scaled table carrying keys, raw and z features."""
    feats = city_features(readings).persist(StorageLevel.MEMORY_AND_DISK)
    scaler = fit_scaler(feats)
    scaled = scaler.transform(feats).persist(StorageLevel.MEMORY_AND_DISK)
    return CityTable(feats, scaled, scaler, scaler.count)


def prepare_from_features(feats: DataFrame) -> CityTable:
    feats = feats.persist(StorageLevel.MEMORY_AND_DISK)
    scaler = fit_scaler(feats)
    scaled = scaler.transform(feats).persist(StorageLevel.MEMORY_AND_DISK)
    return CityTable(feats, scaled, scaler, scaler.count)


def zone_label(level_col: str, labels: dict[int, str]) -> F.Column:
    """Label of a level, or ``Zone n`` for a level the vocabulary does not name."""
    fallback = F.concat(F.lit("Zone "), F.col(level_col).cast("string"))
    return level_lookup(labels, level_col, fallback)


def zoned_cities(table: CityTable, fit: kmeans.KMeansFit, labels: dict[int, str] = BATCH_LABELS,
                 cluster_col: str = "kmeans_cluster") -> DataFrame:
    """Keys, raw and scaled features, cluster, risk level and label of every city."""
    out = kmeans.assign(table.scaled, Z_FEATURES, fit, cluster_col=cluster_col)
    return out.withColumn("risk_label", zone_label("risk_level", labels))


def fit_zones(table: CityTable, k: int = 4) -> kmeans.KMeansFit:
    if table.n < k:
        raise ValueError(f"{table.n} cities are fewer than K = {k}")
    return kmeans.fit_fixed(table.scaled, Z_FEATURES, [k], n=table.n)[k]


def zone_sizes(zoned: DataFrame) -> DataFrame:
    return zoned.groupBy("risk_level", "risk_label").agg(F.count(F.lit(1)).alias("cities"))


def zone_summary(zoned: DataFrame) -> DataFrame:
    """City count, mean AQI, mean PM2.5 and share of all cities per non-empty zone."""
    per_zone = zoned.groupBy("risk_level", "risk_label").agg(
        F.count(F.lit(1)).alias("cities"),
        F.avg("aqi_value").alias("mean_aqi"),
        F.avg("pm25_aqi_value").alias("mean_pm25"),
    )
    # The window runs over one row per zone.
    everything = Window.partitionBy()
    return per_zone.withColumn(
        "pct_of_cities", F.lit(100.0) * F.col("cities") / F.sum("cities").over(everything)
    )


def _unpivot(df: DataFrame, ids: Sequence[str], columns: Sequence[str], names: Sequence[str],
             name_col: str, value_col: str) -> DataFrame:
    pairs = F.array(
        *[F.struct(F.lit(n).alias(name_col), F.col(c).alias(value_col)) for c, n in zip(columns, names)]
    )
    return df.select(*ids, F.inline(pairs))


def zone_profile(zoned: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Mean of each unscaled feature per zone, one row per (zone, feature)."""
    means = zoned.groupBy("risk_level", "risk_label").agg(*[F.avg(f).alias(f) for f in features])
    return _unpivot(means, ["risk_level", "risk_label"], features, features, "feature", "mean_value")


def zone_profile_normalized(profile: DataFrame, max_levels: int | None = None,
                            epsilon: float = 1e-6) -> DataFrame:
    """Min-max scale each feature's zone means across the kept zones."""
    if max_levels is not None:
        profile = profile.where(F.col("risk_level") < max_levels)
    per_feature = Window.partitionBy("feature")
    lo = F.min("mean_value").over(per_feature)
    hi = F.max("mean_value").over(per_feature)
    return profile.withColumn("normalized", (F.col("mean_value") - lo) / (hi - lo + F.lit(epsilon)))


def zone_pollutant_means(zoned: DataFrame) -> DataFrame:
    means = zoned.groupBy("risk_level", "risk_label").agg(*[F.avg(p).alias(p) for p in POLLUTANTS])
    names = [POLLUTANT_NAMES[p] for p in POLLUTANTS]
    return _unpivot(means, ["risk_level", "risk_label"], POLLUTANTS, names, "pollutant", "mean_aqi").withColumn(
        "guideline", F.lit(POLLUTANT_GUIDELINE)
    )


def top_cities_per_zone(zoned: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` highest-AQI cities of each zone; ties go to the smaller key."""
    w = Window.partitionBy("risk_level").orderBy(F.desc("aqi_value"), *KEYS)
    return (
        zoned.select("risk_level", "risk_label", "city", "country", "aqi_value")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("risk_level", "risk_label", "rank", "city", "country", "aqi_value")
    )


def top_countries_per_zone(zoned: DataFrame, n: int = 3) -> DataFrame:
    """Per zone, the ``n`` countries whose cities in that zone have the highest mean AQI."""
    per_country = zoned.groupBy("risk_level", "risk_label", "country").agg(
        F.avg("aqi_value").alias("mean_aqi")
    )
    w = Window.partitionBy("risk_level").orderBy(F.desc(F.round("mean_aqi", 9)), "country")
    top = per_country.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n)
    return top.groupBy("risk_level", "risk_label").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("_r", "country"))), lambda s: s["country"]),
            ", ",
        ).alias("top_countries")
    )


def resolve_zone(zone, labels: dict[int, str], levels: int) -> int | None:
    """Level for a zone given as a level, a label or ``All`` (None); unknown is an error."""
    if isinstance(zone, str) and zone == "All":
        return None
    if isinstance(zone, int) or (isinstance(zone, str) and zone.isdigit()):
        level = int(zone)
        if 0 <= level < levels:
            return level
        raise ValueError(f"zone level {zone} is not between 0 and {levels - 1}")
    for level, label in labels.items():
        if label == zone and level < levels:
            return level
    raise ValueError(f"unknown zone {zone!r}")


def filter_zone(zoned: DataFrame, zone="All", labels: dict[int, str] = BATCH_LABELS, levels: int = 4) -> DataFrame:
    level = resolve_zone(zone, labels, levels)
    kept = zoned if level is None else zoned.where(F.col("risk_level") == level)
    return kept.select(*KEYS, "risk_level", *FEATURES)


EXPLORER_SORTS = ("aqi_value", "pm25_aqi_value", "no2_aqi_value")


def city_explorer(zoned: DataFrame, zone="All", sort_by: str = "aqi_value", top: int = 20,
                  labels: dict[int, str] = BATCH_LABELS, short_labels: dict[int, str] = DASHBOARD_SHORT_LABELS,
                  levels: int = 4) -> DataFrame:
    """The ``top`` cities of a zone (or all) by AQI, PM2.5 or NO2, ranked from 1."""
    if sort_by not in EXPLORER_SORTS:
        raise ValueError(f"sort_by must be one of {EXPLORER_SORTS}")
    if zone != "All" and zone not in [labels[i] for i in range(levels) if i in labels]:
        raise ValueError(f"unknown zone {zone!r}")
    level = resolve_zone(zone, labels, levels)
    kept = zoned if level is None else zoned.where(F.col("risk_level") == level)
    order = [F.desc(sort_by), *[F.col(k) for k in KEYS]]
    best = kept.orderBy(*order).limit(top)
    # The window ranks at most ``top`` rows.
    return best.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "city",
        "country",
        F.col("aqi_value").alias("aqi"),
        F.col("pm25_aqi_value").alias("pm25"),
        F.col("no2_aqi_value").alias("no2"),
        zone_label("risk_level", short_labels).alias("zone"),
    )


def zone_aqi_quantiles(zoned: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles (rank error at most 1/accuracy of the zone) and exact extremes."""
    q = F.percentile_approx("aqi_value", [0.25, 0.5, 0.75], accuracy)
    return zoned.groupBy("risk_level").agg(
        q.alias("_q"), F.min("aqi_value").alias("min_aqi"), F.max("aqi_value").alias("max_aqi")
    ).select(
        "risk_level",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
        "min_aqi",
        "max_aqi",
    )


def kmeans_centroids(zoned: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Each zone's centre in scaled and unscaled space, one row per (zone, feature)."""
    aggs = [F.count(F.lit(1)).alias("cities")]
    for i, f in enumerate(features):
        aggs += [F.avg("z_" + f).alias(f"_z{i}"), F.avg(f).alias(f"_r{i}")]
    per_zone = zoned.groupBy("risk_level", "risk_label").agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f).alias("feature"),
                F.col(f"_z{i}").alias("scaled_centroid"),
                F.col(f"_r{i}").alias("raw_mean"),
            )
            for i, f in enumerate(features)
        ]
    )
    return per_zone.select("risk_level", "risk_label", F.inline(rows), "cities")


def country_zone_mix(zoned: DataFrame) -> DataFrame:
    """Cities per (country, zone) and their share of the country's cities."""
    per_pair = zoned.groupBy("country", "risk_level").agg(F.count(F.lit(1)).alias("cities"))
    per_country = Window.partitionBy("country")
    return per_pair.withColumn("share", F.col("cities") / F.sum("cities").over(per_country))


def apply_zone_model(feats: DataFrame, stats: DataFrame, centres: DataFrame,
                     labels: dict[int, str] = BATCH_LABELS, keep: Sequence[str] = KEYS) -> DataFrame:
    """Zones from a stored model: scale with its statistics, take the nearest centre.

    ``stats`` has rows shaped like the scaler statistics table and ``centres`` one row
    per (risk_level, feature) with ``scaled_centroid``; both are model-sized. Each city
    gets the level of its nearest centre (lower level on a tie) and that distance, beside
    its ``keep`` columns.
    """
    scaler = ScalerModel.from_table(stats)
    rows = centres.select("risk_level", "feature", "scaled_centroid").collect()
    levels = sorted({r["risk_level"] for r in rows})
    position = {f: i for i, f in enumerate(scaler.features)}
    grid = np.zeros((len(levels), len(scaler.features)))
    for r in rows:
        grid[levels.index(r["risk_level"]), position[r["feature"]]] = r["scaled_centroid"]
    fit = kmeans.KMeansFit(len(levels), grid, np.ones(len(levels)), np.array(levels, float), 0.0, 0, True)
    scaled = scaler.transform(feats, keep=keep)
    out = kmeans.assign(scaled, scaler.z_columns(), fit, cluster_col="_c", level_col=None, with_distance=True)
    level_of = F.element_at(F.array(*[F.lit(v) for v in levels]), F.col("_c") + 1)
    return (
        out.withColumn("risk_level", level_of)
        .withColumn("risk_label", zone_label("risk_level", labels))
        .select(*keep, "risk_level", "risk_label", "distance")
    )
