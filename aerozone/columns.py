"""Column names and display vocabularies shared by every job.

The readings carry five measures: the overall AQI plus four pollutant sub-indices.
Two features are derived per city, giving the seven clustering features in a fixed order.
"""

from __future__ import annotations

KEYS = ["country", "city"]

# The five measures averaged per city, in output order.
MEASURES = [
    "aqi_value",
    "co_aqi_value",
    "ozone_aqi_value",
    "no2_aqi_value",
    "pm25_aqi_value",
]

# The four pollutant sub-indices (the overall AQI is not one of them).
POLLUTANTS = ["co_aqi_value", "ozone_aqi_value", "no2_aqi_value", "pm25_aqi_value"]

# Short pollutant names used in the per-zone pollutant report.
POLLUTANT_NAMES = {
    "co_aqi_value": "co",
    "ozone_aqi_value": "ozone",
    "no2_aqi_value": "no2",
    "pm25_aqi_value": "pm25",
}

# The seven clustering features, in the order every feature table uses.
FEATURES = MEASURES + ["pollution_spread", "pm25_dominance"]

# Scaled feature columns carry this prefix.
Z_PREFIX = "z_"
Z_FEATURES = [Z_PREFIX + f for f in FEATURES]

# Category columns of the readings feed and of uploaded files.
CATEGORIES = [
    "aqi_category",
    "co_aqi_category",
    "ozone_aqi_category",
    "no2_aqi_category",
    "pm25_aqi_category",
]

# The twelve columns of an uploaded readings file, in the standard order.
READING_FILE_COLUMNS = [
    "country",
    "city",
    "aqi_value",
    "aqi_category",
    "co_aqi_value",
    "co_aqi_category",
    "ozone_aqi_value",
    "ozone_aqi_category",
    "no2_aqi_value",
    "no2_aqi_category",
    "pm25_aqi_value",
    "pm25_aqi_category",
]

# Risk-zone labels of the batch job, by risk level (0 is cleanest).
BATCH_LABELS = {0: "Low Risk", 1: "Moderate Risk", 2: "High Risk", 3: "Severe Risk"}

# Risk-zone marker colours of the batch job, by risk level.
BATCH_COLOURS = {0: "#2ecc71", 1: "#f39c12", 2: "#e67e22", 3: "#e74c3c"}

# Dashboard long labels, by risk level.
DASHBOARD_LABELS = {
    0: "Low Risk",
    1: "Low-Moderate",
    2: "Moderate Risk",
    3: "Mod-High Risk",
    4: "High Risk",
    5: "Severe Risk",
    6: "Critical Risk",
    7: "Extreme Risk",
}

# Dashboard short labels, by risk level.
DASHBOARD_SHORT_LABELS = {
    0: "Low",
    1: "Low-Mod",
    2: "Moderate",
    3: "Mod-High",
    4: "High",
    5: "Severe",
    6: "Critical",
    7: "Extreme",
}

# Dashboard marker colours, by risk level.
DASHBOARD_COLOURS = {
    0: "#22C55E",
    1: "#84CC16",
    2: "#F59E0B",
    3: "#F97316",
    4: "#EF4444",
    5: "#DC2626",
    6: "#9333EA",
    7: "#6B21A8",
}

# Colour for a level without an entry in a palette.
UNKNOWN_COLOUR = "#888"

# Constant guideline drawn beside the per-zone pollutant means.
POLLUTANT_GUIDELINE = 15.0

# Small constant keeping the PM2.5 share and min-max scaling finite.
EPSILON = 1e-6

# DBSCAN defaults: neighbourhood radius in scaled space and core threshold.
DBSCAN_EPS = 1.2
DBSCAN_MIN_SAMPLES = 5

# K-Means defaults.
DEFAULT_K = 4
KMEANS_SEED = 42
KMEANS_STARTS = 10
KMEANS_MAX_PASSES = 300
SWEEP_KS = list(range(2, 11))
DASHBOARD_KS = list(range(2, 9))
