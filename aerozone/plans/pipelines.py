"""The two end-to-end jobs: the batch zoning run and the dashboard build for one K.

Both read the readings once, persist the city table, fit every model once and write
each report as a Parquet table under one output folder, plus the enriched city table
as a headed CSV. The returned tables are read back from what was written.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerozone.columns import (
    BATCH_LABELS,
    DASHBOARD_COLOURS,
    DASHBOARD_KS,
    DASHBOARD_LABELS,
    DEFAULT_K,
    FEATURES,
    KEYS,
    SWEEP_KS,
    Z_FEATURES,
)
from aerozone.operators import cities as city_ops
from aerozone.operators import geo, silhouette
from aerozone.operators import zones as zone_ops
from aerozone.plans import models, zone_model
from aerozone.sources.export import export_csv, write_report


@dataclass
class RunOutput:
    cities: DataFrame
    folder: str
    reports: list[str] = field(default_factory=list)


def _write_all(reports: dict[str, DataFrame], folder: str) -> list[str]:
    for name, df in reports.items():
        write_report(df, f"{folder}/reports/{name}")
    return list(reports)


def run_batch(spark: SparkSession, readings: DataFrame, names: DataFrame, centroids: DataFrame,
              folder: str, k: int = DEFAULT_K) -> RunOutput:
    """Readings in; enriched city table (K-Means zones and DBSCAN labels) and reports out.

    The sweep over K = 2..10 is reported with its best K, but zoning uses ``k``; the
    sweep's model for ``k`` is reused rather than fitted again, and saved under ``model``.
    """
    profile_raw = city_ops.readings_profile(readings)
    table = zone_ops.prepare_cities(readings)
    if table.n < k:
        raise ValueError(f"{table.n} cities are fewer than K = {k}")
    profile_clean = city_ops.readings_profile(table.features)
    ks = sorted(set(SWEEP_KS) | {k})
    sweep = models.sweep(table, ks)
    zoned = zone_ops.zoned_cities(table, sweep.fits[k], BATCH_LABELS)
    labels = models.dbscan_labels(table)
    kept = table.scaled.join(labels.where(F.col("dbscan_cluster") >= 0).select(*KEYS, "dbscan_cluster"), KEYS)
    db_score, db_scored = silhouette.mean_silhouettes(kept, Z_FEATURES, ["dbscan_cluster"])[0]
    pca = models.pca_model(table)
    lookup = geo.coords_lookup(names, centroids)
    summary = geo.country_summary(zoned)
    c = F.col("dbscan_cluster")
    reports = {
        "profile_raw": profile_raw,
        "profile_clean": profile_clean,
        "k_sweep": models.sweep_table(sweep),
        "best_k": models.best_k(sweep),
        "zone_sizes": zone_ops.zone_sizes(zoned),
        "kmeans_silhouette": spark.createDataFrame([(sweep.silhouettes[k], table.n)], "silhouette double, cities long"),
        "top_cities_per_zone": zone_ops.top_cities_per_zone(zoned, 5),
        "dbscan_summary": labels.agg(
            F.count_distinct(F.when(c >= 0, c)).alias("clusters"),
            F.count_if(c == -1).alias("noise"),
            F.count_if((c >= 0) & ~F.col("is_core")).alias("border"),
            F.count(F.lit(1)).alias("cities"),
        ),
        "dbscan_silhouette": spark.createDataFrame([(db_score, db_scored)], "silhouette double, scored long"),
        "pca_variance": pca.variance(spark, 2),
        "pca_projection": models.with_pcs(zoned, pca)
        .join(labels.select(*KEYS, "dbscan_cluster"), KEYS)
        .select(*KEYS, "pc1", "pc2", "risk_level", "risk_label", "dbscan_cluster"),
        "map_markers": geo.map_markers(geo.geocode_countries(summary, lookup)),
        "geocode_coverage": geo.geocode_coverage(table.features, lookup),
        "zone_summary": zone_ops.zone_summary(zoned),
        "top_countries_per_zone": zone_ops.top_countries_per_zone(zoned, 3),
        "zone_profile": zone_ops.zone_profile(zoned),
    }
    enriched = zoned.join(labels.select(*KEYS, "dbscan_cluster"), KEYS).select(
        *KEYS, *FEATURES, "kmeans_cluster", "risk_level", "risk_label", "dbscan_cluster"
    )
    write_report(enriched, f"{folder}/cities")
    written = _write_all(reports, folder)
    zone_model.save(table, zoned, f"{folder}/model")
    export_csv(spark.read.parquet(f"{folder}/cities"), f"{folder}/air_quality_clustered.csv")
    table.release()
    return RunOutput(spark.read.parquet(f"{folder}/cities"), folder, written)


def run_dashboard(spark: SparkSession, readings: DataFrame, names: DataFrame, centroids: DataFrame,
                  folder: str, k: int = DEFAULT_K) -> RunOutput:
    """City zones for one dashboard K with long labels and PCA coordinates, plus the
    dashboard's report tables."""
    if k not in DASHBOARD_KS:
        raise ValueError(f"k must be between {DASHBOARD_KS[0]} and {DASHBOARD_KS[-1]}")
    table = zone_ops.prepare_cities(readings)
    if table.n < k:
        raise ValueError(f"{table.n} cities are fewer than K = {k}")
    sweep = models.sweep(table, [k])
    zoned = zone_ops.zoned_cities(table, sweep.fits[k], DASHBOARD_LABELS, cluster_col="cluster")
    pca = models.pca_model(table)
    cities = models.with_pcs(zoned, pca).select(
        *KEYS, *FEATURES, "cluster", "risk_level", "risk_label", "pc1", "pc2"
    )
    lookup = geo.coords_lookup(names, centroids)
    placed = geo.geocode_countries(geo.country_summary(zoned), lookup)
    overview = table.features.agg(
        F.count(F.lit(1)).alias("cities"),
        F.countDistinct("country").alias("countries"),
        F.max("aqi_value").alias("max_aqi"),
        F.avg("aqi_value").alias("mean_aqi"),
    ).withColumn("silhouette", F.lit(sweep.silhouettes[k]).cast("double"))
    reports = {
        "overview": overview,
        "zone_summary": zone_ops.zone_summary(zoned),
        "top_cities_per_zone": zone_ops.top_cities_per_zone(zoned, 2),
        "map_markers": geo.map_markers(placed, 10.0, 5.0, 28.0, DASHBOARD_COLOURS, DASHBOARD_LABELS),
        "zone_profile_normalized": zone_ops.zone_profile_normalized(zone_ops.zone_profile(zoned), max_levels=4),
        "zone_pollutant_means": zone_ops.zone_pollutant_means(zoned),
    }
    write_report(cities, f"{folder}/cities")
    written = _write_all(reports, folder)
    export_csv(spark.read.parquet(f"{folder}/cities"), f"{folder}/air_quality_clustered.csv")
    table.release()
    return RunOutput(spark.read.parquet(f"{folder}/cities"), folder, written)
