"""Ready-to-run jobs: each takes a session and the folder holding the tables.

These are the entry points a scheduler calls. Each one reads the tables it needs from
``data_dir`` (``<table>.parquet``), builds the plan with the operators of this package
and returns a DataFrame; nothing is collected except model-sized values such as
centres, scaler statistics and eigenvectors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerozone.columns import (
    BATCH_LABELS,
    DASHBOARD_COLOURS,
    DASHBOARD_KS,
    DASHBOARD_LABELS,
    DBSCAN_EPS,
    DEFAULT_K,
    FEATURES,
    KEYS,
    SWEEP_KS,
    Z_FEATURES,
)
from aerozone.operators import cities as city_ops
from aerozone.operators import dbscan as dbscan_ops
from aerozone.operators import episodes, geo, kmeans, outliers, partial_cities, silhouette, similar, spellings
from aerozone.operators import zones as zone_ops
from aerozone.plans import incremental, models, monthly, pipelines, stability, zone_model
from aerozone.session import run_folder
from aerozone.operators.scaling import scaler_stats
from aerozone.sources import dimensions, reading_files
from aerozone.sources.readings import (
    READING_LINES_TABLE,
    READINGS_TABLE,
    read_readings,
    read_table,
    table_path,
)
from aerozone.streaming import reading_files as stream_files
from aerozone.streaming import readings as stream_readings
from aerozone.streaming import sources as stream_sources
from aerozone.streaming import zone_alerts


# ---------------------------------------------------------------- city tables


def city_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each measure per exact (country, city)."""
    return city_ops.city_means(read_readings(spark, data_dir))


def incomplete_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities left out of clustering because a measure never has a value."""
    return city_ops.incomplete_cities(read_readings(spark, data_dir))


def city_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven clustering features of every complete city."""
    return city_ops.city_features(read_readings(spark, data_dir))


def feature_scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of each feature over all cities."""
    return scaler_stats(city_ops.city_features(read_readings(spark, data_dir)))


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scored features of every city."""
    table = zone_ops.prepare_cities(read_readings(spark, data_dir))
    return table.scaled.select(*KEYS, *Z_FEATURES)


def readings_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and missing values per column of the raw feed."""
    return city_ops.readings_profile(read_readings(spark, data_dir))


def resent_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings delivered more than once."""
    return city_ops.resent_readings(read_readings(spark, data_dir))


def city_spelling_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The canonical spelling of every spelling of a city."""
    return spellings.city_spelling_map(read_readings(spark, data_dir))


def approx_city_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cities and readings per country."""
    return city_ops.city_counts(read_readings(spark, data_dir))


# ---------------------------------------------------------------- K = 4 zones


def _zoned(spark: SparkSession, data_dir: str, k: int = DEFAULT_K):
    table = zone_ops.prepare_cities(read_readings(spark, data_dir))
    fit = zone_ops.fit_zones(table, k)
    return table, fit, zone_ops.zoned_cities(table, fit, BATCH_LABELS)


def kmeans_zones(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Deterministic K-Means zones of every city."""
    _, _, zoned = _zoned(spark, data_dir, k)
    return zoned.select(*KEYS, "kmeans_cluster", "risk_level", "risk_label")


def monthly_city_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone of every city in every month, fitted on that month's readings alone."""
    return monthly.monthly_city_zones(read_readings(spark, data_dir))


def zone_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities that changed their zone from one month to the next."""
    return monthly.zone_transitions(monthly_city_zones(spark, data_dir))


def kmeans_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone's centre, scaled and unscaled."""
    _, _, zoned = _zoned(spark, data_dir)
    return zone_ops.kmeans_centroids(zoned)


def kmeans_best_of_starts(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """K-Means from ten seeded k-means++ starts, keeping the lowest inertia."""
    table = zone_ops.prepare_cities(read_readings(spark, data_dir))
    fit = kmeans.fit_best_of_starts(table.scaled, Z_FEATURES, k, n=table.n)
    out = kmeans.assign(table.scaled, Z_FEATURES, fit)
    return out.select(*KEYS, "kmeans_cluster", "risk_level", F.lit(fit.inertia).alias("inertia"))


def save_zone_model(spark: SparkSession, data_dir: str, model_dir: str) -> None:
    """Fit the K = 4 zones on the readings and save scaler, centres and city zones."""
    table, _, zoned = _zoned(spark, data_dir)
    zone_model.save(table, zoned, model_dir)
    table.release()


def assign_zones_from_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Zones from a saved scaler and centres, without refitting on these cities.

    ``model_dir`` holds a model saved by ``save_zone_model`` or ``batch_risk_zones``. Without
    it, a model is first fitted on the same readings and saved in a new folder.
    """
    if model_dir is None:
        model_dir = run_folder(spark, "zone-model")
        save_zone_model(spark, data_dir, model_dir)
    model = zone_model.load(spark, model_dir)
    return zone_ops.apply_zone_model(city_ops.city_features(read_readings(spark, data_dir)), model.scaler, model.centres)


def zone_incomplete_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones of the cities that clustering leaves out, by the measures they do have."""
    readings = read_readings(spark, data_dir)
    table = zone_ops.prepare_cities(readings)
    fit = kmeans.fit_fixed(table.scaled, Z_FEATURES, [DEFAULT_K], n=table.n)[DEFAULT_K]
    table.release()
    return partial_cities.zone_incomplete_cities(city_ops.city_means(readings), table.scaler, fit)


# ---------------------------------------------------------------- zone reports


def zone_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, zoned = _zoned(spark, data_dir)
    return zone_ops.zone_sizes(zoned)


def zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many cities each risk zone holds and how polluted it is."""
    _, _, zoned = _zoned(spark, data_dir)
    return zone_ops.zone_summary(zoned)


def zone_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, zoned = _zoned(spark, data_dir)
    return zone_ops.zone_profile(zoned)


def zone_profile_normalized(spark: SparkSession, data_dir: str, max_levels: int | None = None) -> DataFrame:
    _, _, zoned = _zoned(spark, data_dir)
    return zone_ops.zone_profile_normalized(zone_ops.zone_profile(zoned), max_levels)


def zone_pollutant_means(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, zoned = _zoned(spark, data_dir)
    return zone_ops.zone_pollutant_means(zoned)


def top_cities_per_zone(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    _, _, zoned = _zoned(spark, data_dir)
    return zone_ops.top_cities_per_zone(zoned, n)


def top_countries_per_zone(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    _, _, zoned = _zoned(spark, data_dir)
    return zone_ops.top_countries_per_zone(zoned, n)


def city_explorer(spark: SparkSession, data_dir: str, zone: str = "All", sort_by: str = "aqi_value") -> DataFrame:
    _, _, zoned = _zoned(spark, data_dir)
    return zone_ops.city_explorer(zoned, zone, sort_by)


def filter_zone(spark: SparkSession, data_dir: str, zone="All") -> DataFrame:
    _, _, zoned = _zoned(spark, data_dir)
    return zone_ops.filter_zone(zoned, zone)


def zone_aqi_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, zoned = _zoned(spark, data_dir)
    return zone_ops.zone_aqi_quantiles(zoned)


def country_zone_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, zoned = _zoned(spark, data_dir)
    return zone_ops.country_zone_mix(zoned)


# ---------------------------------------------------------------- reading reviews


def pollution_episodes(spark: SparkSession, data_dir: str, threshold: float = episodes.EPISODE_AQI) -> DataFrame:
    """Spells of consecutive days on which a city's mean AQI stayed above a threshold."""
    return episodes.pollution_episodes(read_readings(spark, data_dir), threshold)


def reading_outliers(spark: SparkSession, data_dir: str, threshold: float = outliers.OUTLIER_SCORE) -> DataFrame:
    """Readings far from their city's median, to be checked for sensor faults."""
    return outliers.reading_outliers(read_readings(spark, data_dir), threshold)


# ---------------------------------------------------------------- model quality


def k_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the groups of each K hold when they are fitted on other readings."""
    return stability.k_stability(read_readings(spark, data_dir), SWEEP_KS)



def _table(spark: SparkSession, data_dir: str) -> zone_ops.CityTable:
    return zone_ops.prepare_cities(read_readings(spark, data_dir))


def kmeans_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean silhouette (plain Euclidean) of the K = 4 zoning over all cities."""
    table, _, zoned = _zoned(spark, data_dir)
    score, _ = silhouette.mean_silhouettes(zoned, Z_FEATURES, ["kmeans_cluster"])[0]
    return spark.createDataFrame([(score, table.n)], "silhouette double, cities long")


def city_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's own silhouette under the K = 4 zoning and its nearest other zone."""
    _, _, zoned = _zoned(spark, data_dir)
    per = silhouette.point_silhouettes(zoned, Z_FEATURES, ["risk_level"])
    return per.select(*KEYS, F.col("cluster").alias("risk_level"), "silhouette",
                      F.col("nearest").alias("nearest_level"))


def silhouette_squared_euclidean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The squared-distance silhouette variant of the K = 4 zoning (a different metric)."""
    _, _, zoned = _zoned(spark, data_dir)
    score = silhouette.squared_silhouette(zoned, Z_FEATURES, "kmeans_cluster")
    return spark.createDataFrame([(score,)], "silhouette double")


def silhouette_sampled(spark: SparkSession, data_dir: str, fraction: float = 0.05) -> DataFrame:
    """K = 4 silhouette over a hash sample of cities, each measured against all cities."""
    _, _, zoned = _zoned(spark, data_dir)
    scored = silhouette.sample_filter(fraction)
    score, n = silhouette.mean_silhouettes(zoned, Z_FEATURES, ["kmeans_cluster"], scored)[0]
    return spark.createDataFrame([(score, n)], "silhouette double, scored long")


def k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inertia and exact silhouette for K = 2 to 10."""
    return models.sweep_table(models.sweep(_table(spark, data_dir), SWEEP_KS))


def best_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The K of the sweep with the highest silhouette."""
    return models.best_k(models.sweep(_table(spark, data_dir), SWEEP_KS))


def zones_for_all_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones of every city for each dashboard K (2 to 8), with each K's silhouette."""
    long = models.zones_long(models.sweep(_table(spark, data_dir), DASHBOARD_KS))
    return long.select("k", *KEYS, "risk_level", "risk_label", "silhouette")


def dashboard_zone_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone summaries for every dashboard K at once."""
    long = models.zones_long(models.sweep(_table(spark, data_dir), DASHBOARD_KS, with_silhouette=False))
    return models.dashboard_zone_summaries(long)


def overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities, countries, worst and mean AQI, and the K = 4 silhouette."""
    table, _, zoned = _zoned(spark, data_dir)
    score, _ = silhouette.mean_silhouettes(zoned, Z_FEATURES, ["kmeans_cluster"])[0]
    return table.features.agg(
        F.count(F.lit(1)).alias("cities"),
        F.countDistinct("country").alias("countries"),
        F.max("aqi_value").alias("max_aqi"),
        F.avg("aqi_value").alias("mean_aqi"),
    ).withColumn("silhouette", F.lit(score).cast("double"))


# ---------------------------------------------------------------- DBSCAN


def dbscan_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """DBSCAN (eps 1.2, min_samples 5) labels and core flags of every city."""
    labels = models.dbscan_labels(_table(spark, data_dir))
    return labels.select(*KEYS, "dbscan_cluster", "is_core")


def dbscan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of DBSCAN clusters, noise cities, border cities and all cities."""
    labels = models.dbscan_labels(_table(spark, data_dir))
    c = F.col("dbscan_cluster")
    return labels.agg(
        F.count_distinct(F.when(c >= 0, c)).alias("clusters"),
        F.count_if(c == -1).alias("noise"),
        F.count_if((c >= 0) & ~F.col("is_core")).alias("border"),
        F.count(F.lit(1)).alias("cities"),
    )


def dbscan_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact silhouette of the DBSCAN labels over non-noise cities."""
    table = _table(spark, data_dir)
    labels = models.dbscan_labels(table)
    kept = table.scaled.join(labels.where(F.col("dbscan_cluster") >= 0).select(*KEYS, "dbscan_cluster"), KEYS)
    score, n = silhouette.mean_silhouettes(kept, Z_FEATURES, ["dbscan_cluster"])[0]
    scored = kept.count() if n == 0 else n
    return spark.createDataFrame([(score, scored)], "silhouette double, scored long")


def dbscan_noise_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities DBSCAN leaves as noise, with unscaled features and neighbour counts."""
    table = _table(spark, data_dir)
    labels = models.dbscan_labels(table)
    noise = labels.where(F.col("dbscan_cluster") == -1).select(*KEYS, "neighbours")
    return table.features.join(noise, KEYS).select(*KEYS, *FEATURES, "neighbours")


def eps_neighbor_counts(spark: SparkSession, data_dir: str, eps: float = DBSCAN_EPS) -> DataFrame:
    """Cities within ``eps`` of each city in scaled space, itself included."""
    table = _table(spark, data_dir)
    return dbscan_ops.neighbour_counts(table.scaled, Z_FEATURES, eps)


def dbscan_vs_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulation of K = 4 risk zones against DBSCAN clusters."""
    table, _, zoned = _zoned(spark, data_dir)
    labels = models.dbscan_labels(table)
    pairs = zoned.join(labels, KEYS).groupBy("risk_level", "risk_label", "dbscan_cluster").agg(
        F.count(F.lit(1)).alias("cities")
    )
    per_zone = Window.partitionBy("risk_level")
    return pairs.withColumn("share", F.col("cities") / F.sum("cities").over(per_zone))


def similar_cities(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The five cities with the most similar pollution pattern for every city."""
    return similar.similar_cities(_table(spark, data_dir).scaled, Z_FEATURES, n)


# ---------------------------------------------------------------- PCA


def pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of total variance explained by the first two principal components."""
    return models.pca_model(_table(spark, data_dir)).variance(spark, 2)


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loadings of the first two principal components on the seven features."""
    return models.pca_model(_table(spark, data_dir)).loadings(spark, 2)


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities on the first two components, with zone and DBSCAN label."""
    table, _, zoned = _zoned(spark, data_dir)
    model = models.pca_model(table)
    labels = models.dbscan_labels(table)
    projected = models.with_pcs(zoned, model)
    return projected.join(labels.select(*KEYS, "dbscan_cluster"), KEYS).select(
        *KEYS, "pc1", "pc2", "risk_level", "risk_label", "dbscan_cluster"
    )


# ---------------------------------------------------------------- geography


def country_centroid_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country centroids keyed by code."""
    return dimensions.load_centroids(spark, data_dir)


def country_name_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country names with their codes."""
    return dimensions.load_names(spark, data_dir)


def coords_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country name to coordinates."""
    return geo.coords_lookup(dimensions.load_names(spark, data_dir), dimensions.load_centroids(spark, data_dir))


def country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: mean city AQI, modal K = 4 risk level and number of cities."""
    _, _, zoned = _zoned(spark, data_dir)
    return geo.country_summary(zoned)


def region_zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region of the country names table: countries, cities, mean city AQI and the
    modal K = 4 risk level, for reporting above country level."""
    _, fit, zoned = _zoned(spark, data_dir)
    return geo.region_summary(zoned, dimensions.load_regions(spark, data_dir), fit.k)


def geocode_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country summaries with centroid coordinates, for countries that have them."""
    _, _, zoned = _zoned(spark, data_dir)
    return geo.geocode_countries(geo.country_summary(zoned), coords_lookup(spark, data_dir))


def geocode_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many countries of the clustered cities can and cannot be placed on the map."""
    feats = city_ops.city_features(read_readings(spark, data_dir))
    return geo.geocode_coverage(feats, coords_lookup(spark, data_dir))


def geocode_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries of the clustered cities without coordinates, and why."""
    feats = city_ops.city_features(read_readings(spark, data_dir))
    names = dimensions.load_names(spark, data_dir)
    return geo.geocode_misses(feats, names, coords_lookup(spark, data_dir))


def map_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-style map markers of the K = 4 zoning."""
    return geo.map_markers(geocode_countries(spark, data_dir))


def map_markers_dashboard(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Dashboard-style map markers for the zoning at ``k`` (2 to 8)."""
    if k not in DASHBOARD_KS:
        raise ValueError(f"k must be between {DASHBOARD_KS[0]} and {DASHBOARD_KS[-1]}")
    table = _table(spark, data_dir)
    fit = zone_ops.fit_zones(table, k)
    zoned = zone_ops.zoned_cities(table, fit, DASHBOARD_LABELS)
    placed = geo.geocode_countries(geo.country_summary(zoned), coords_lookup(spark, data_dir))
    return geo.map_markers(placed, 10.0, 5.0, 28.0, DASHBOARD_COLOURS, DASHBOARD_LABELS)


# ---------------------------------------------------------------- uploaded files


def read_reading_files(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load uploaded CSV files that ``output_dir`` doesn't hold yet, accepted lines into its
    readings table and bad ones into its quarantine; returns all readings loaded so far."""
    folder = output_dir or run_folder(spark, "loaded-files")
    stream_files.load_new_files(read_table(spark, data_dir, READING_LINES_TABLE), folder)
    return stream_files.loaded_readings(spark, folder)


def reading_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded lines that cannot be read as readings, with the reason."""
    return reading_files.rejected_lines(read_table(spark, data_dir, READING_LINES_TABLE))


def reading_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploaded file: lines read, skipped and rejected."""
    return reading_files.file_stats(read_table(spark, data_dir, READING_LINES_TABLE))


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each uploaded file's header names map to the standard column names."""
    return reading_files.header_mapping(read_table(spark, data_dir, READING_LINES_TABLE))


def files_risk_zones(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """K = 4 risk zones of the cities found in the uploaded files."""
    parsed = reading_files.accepted_readings(read_table(spark, data_dir, READING_LINES_TABLE))
    table = zone_ops.prepare_from_features(city_ops.city_features(parsed))
    fit = zone_ops.fit_zones(table, k)
    zoned = zone_ops.zoned_cities(table, fit, BATCH_LABELS)
    return zoned.select(*KEYS, *FEATURES, "risk_level", "risk_label")


# ---------------------------------------------------------------- end-to-end jobs


def batch_risk_zones(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The batch job: enriched city table with K = 4 zones and DBSCAN labels; its
    reports and CSV export are written under ``output_dir`` (default: a new folder in
    the checkpoint root)."""
    folder = output_dir or run_folder(spark, "batch")
    out = pipelines.run_batch(
        spark,
        read_readings(spark, data_dir),
        dimensions.load_names(spark, data_dir),
        dimensions.load_centroids(spark, data_dir),
        folder,
    )
    return out.cities


def dashboard_zones_for_k(spark: SparkSession, data_dir: str, k: int = DEFAULT_K,
                          output_dir: str | None = None) -> DataFrame:
    """The dashboard build for one K: zones, long labels, PCA coordinates and reports."""
    folder = output_dir or run_folder(spark, "dashboard")
    out = pipelines.run_dashboard(
        spark,
        read_readings(spark, data_dir),
        dimensions.load_names(spark, data_dir),
        dimensions.load_centroids(spark, data_dir),
        folder,
        k,
    )
    return out.cities


# ---------------------------------------------------------------- streams and increments


def _stream_run(spark: SparkSession, name: str, output_dir: str | None) -> tuple[str, str]:
    folder = output_dir or run_folder(spark, name)
    return folder, f"{folder}/_checkpoint"


def _readings_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    path = table_path(data_dir, READINGS_TABLE)
    return stream_sources.parquet_stream(spark, path, spark.read.parquet(path).schema, max_files)


def stream_clean_readings(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Land the reading feed as a clean table, each reading once, NaN as NULL."""
    folder, ckpt = _stream_run(spark, "clean-readings", output_dir)
    feed = _readings_stream(spark, data_dir)
    stream_readings.start_clean_readings(feed, f"{folder}/readings", ckpt).awaitTermination()
    return stream_readings.clean_readings_view(spark, f"{folder}/readings", feed.schema)


def stream_city_means(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per-city mean measures kept current while readings stream in."""
    folder, ckpt = _stream_run(spark, "city-means", output_dir)
    stream_readings.start_city_means(_readings_stream(spark, data_dir), folder, ckpt).awaitTermination()
    return stream_readings.city_means_view(spark, folder)


def stream_daily_city_aqi(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Daily mean AQI per city by observation day, late arrivals counted apart."""
    folder, ckpt = _stream_run(spark, "daily-aqi", output_dir)
    stream_readings.start_daily_city_aqi(_readings_stream(spark, data_dir), folder, ckpt).awaitTermination()
    return stream_readings.daily_city_aqi_view(spark, folder)


def stream_reading_files(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Ingest uploaded CSV files as they arrive, each file once."""
    folder, ckpt = _stream_run(spark, "reading-files", output_dir)
    path = table_path(data_dir, READING_LINES_TABLE)
    lines = stream_sources.parquet_stream(spark, path, spark.read.parquet(path).schema)
    stream_files.start_reading_files(lines, folder, ckpt).awaitTermination()
    return stream_files.loaded_readings(spark, folder)


def stream_zone_alerts(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                       model_dir: str | None = None) -> DataFrame:
    """Readings that fall in a worse zone than their city's own, by the model saved in
    ``model_dir`` (default: one fitted on the readings so far, saved on the first run)."""
    folder, ckpt = _stream_run(spark, "zone-alerts", output_dir)
    if model_dir is None:
        model_dir = f"{folder}/model"
        if not zone_model.exists(spark, model_dir):
            save_zone_model(spark, data_dir, model_dir)
    model = zone_model.load(spark, model_dir)
    alerts = f"{folder}/alerts"
    zone_alerts.start_zone_alerts(_readings_stream(spark, data_dir), model, alerts, ckpt).awaitTermination()
    return zone_alerts.stored_alerts(spark, alerts)


def upsert_city_features(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Bring a stored city feature table up to date with the feed; return its final state."""
    store = output_dir or run_folder(spark, "city-store")
    incremental.apply_new_arrivals(spark, store, read_readings(spark, data_dir))
    return incremental.stored_city_features(spark, store)
