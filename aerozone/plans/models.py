"""Model fitting shared by several jobs: the K sweep, zones for many K, DBSCAN, PCA.

Every function here takes a persisted :class:`CityTable` and returns DataFrames whose
plans project the persisted table with literal model values.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerozone.columns import (
    DASHBOARD_LABELS,
    DBSCAN_EPS,
    DBSCAN_MIN_SAMPLES,
    FEATURES,
    KEYS,
    Z_FEATURES,
)
from aerozone.operators import dbscan as dbscan_ops
from aerozone.operators import kmeans, silhouette
from aerozone.operators.pca import PCAModel, fit_pca
from aerozone.operators.zones import CityTable, zone_label
from aerozone.session import cut_lineage


@dataclass
class Sweep:
    """Deterministic fits for several K, their labelled cities and exact silhouettes."""

    ks: list[int]
    fits: dict[int, kmeans.KMeansFit]
    silhouettes: dict[int, float | None]
    labelled: DataFrame  # keys, features, z features, _c{k} and _lvl{k} per K


def sweep(table: CityTable, ks: Sequence[int], with_silhouette: bool = True) -> Sweep:
    """Fit every K from the fixed start in shared passes, then score all K in one
    blocked distance pass."""
    ks = list(ks)
    too_big = [k for k in ks if k > table.n]
    if too_big:
        raise ValueError(f"K = {too_big[0]} is larger than the {table.n} cities")
    fits = kmeans.fit_fixed(table.scaled, Z_FEATURES, ks, n=table.n)
    labelled = table.scaled
    for k in ks:
        labelled = kmeans.assign(labelled, Z_FEATURES, fits[k], cluster_col=f"_c{k}", level_col=f"_lvl{k}")
    sil: dict[int, float | None] = {k: None for k in ks}
    if with_silhouette:
        scores = silhouette.mean_silhouettes(labelled, Z_FEATURES, [f"_c{k}" for k in ks])
        sil = {k: scores[i][0] for i, k in enumerate(ks)}
    return Sweep(ks, fits, sil, labelled)


def sweep_table(s: Sweep) -> DataFrame:
    spark = s.labelled.sparkSession
    rows = [(k, float(s.fits[k].inertia), s.silhouettes[k]) for k in s.ks]
    return spark.createDataFrame(rows, "k int, inertia double, silhouette double")


def best_k(s: Sweep) -> DataFrame:
    """The K with the highest silhouette, the smallest K on a tie."""
    scored = [k for k in s.ks if s.silhouettes[k] is not None]
    spark = s.labelled.sparkSession
    if not scored:
        return spark.createDataFrame([], "k int, silhouette double, inertia double")
    k = max(scored, key=lambda k: (s.silhouettes[k], -k))
    return spark.createDataFrame([(k, s.silhouettes[k], float(s.fits[k].inertia))],
                                 "k int, silhouette double, inertia double")


def zones_long(s: Sweep, labels: dict[int, str] = DASHBOARD_LABELS) -> DataFrame:
    """One row per (k, city): ``k``, keys, features, ``cluster``, ``risk_level``,
    ``risk_label`` and the exact silhouette of that k."""
    entries = F.array(
        *[
            F.struct(
                F.lit(k).alias("k"),
                F.col(f"_c{k}").alias("cluster"),
                F.col(f"_lvl{k}").alias("risk_level"),
                F.lit(s.silhouettes[k]).cast("double").alias("silhouette"),
            )
            for k in s.ks
        ]
    )
    out = s.labelled.select(*KEYS, *FEATURES, *Z_FEATURES, F.inline(entries))
    return out.withColumn("risk_label", zone_label("risk_level", labels))


def dashboard_zone_summaries(long: DataFrame) -> DataFrame:
    per = long.groupBy("k", "risk_level", "risk_label").agg(
        F.count(F.lit(1)).alias("cities"),
        F.avg("aqi_value").alias("mean_aqi"),
        F.avg("pm25_aqi_value").alias("mean_pm25"),
    )
    per_k = Window.partitionBy("k")
    return per.withColumn("pct_of_cities", F.lit(100.0) * F.col("cities") / F.sum("cities").over(per_k))


def dbscan_labels(table: CityTable, eps: float = DBSCAN_EPS, min_samples: int = DBSCAN_MIN_SAMPLES) -> DataFrame:
    """Keys, ``dbscan_cluster``, ``is_core`` and ``neighbours``, checkpointed for reuse."""
    return cut_lineage(dbscan_ops.dbscan(table.scaled, Z_FEATURES, eps, min_samples))


def pca_model(table: CityTable) -> PCAModel:
    return fit_pca(table.scaled, Z_FEATURES, FEATURES)


def with_pcs(df: DataFrame, model: PCAModel) -> DataFrame:
    return model.project(df, Z_FEATURES, 2)
