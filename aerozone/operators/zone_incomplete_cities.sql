-- Zones of the cities that lack a measure: the nearest centre over the features they have,
-- scaled as the complete cities are (compose after risk_zones.sql).
, partial AS (
    SELECT *, (co_aqi_value + ozone_aqi_value + no2_aqi_value + pm25_aqi_value) / 4.0 AS m
    FROM means
    WHERE aqi_value IS NULL OR co_aqi_value IS NULL OR ozone_aqi_value IS NULL
       OR no2_aqi_value IS NULL OR pm25_aqi_value IS NULL
), known AS (
    SELECT country, city, aqi_value, co_aqi_value, ozone_aqi_value, no2_aqi_value, pm25_aqi_value,
           sqrt(((co_aqi_value - m) ** 2 + (ozone_aqi_value - m) ** 2 + (no2_aqi_value - m) ** 2
                 + (pm25_aqi_value - m) ** 2) / 3.0) AS pollution_spread,
           pm25_aqi_value / (4.0 * m + 1e-6) AS pm25_dominance
    FROM partial
), distances AS (
    SELECT k.country, k.city, v.risk_level,
           sqrt(coalesce(((k.aqi_value - s.m1) / s.s1 - l.c1) ** 2, 0)
                + coalesce(((k.co_aqi_value - s.m2) / s.s2 - l.c2) ** 2, 0)
                + coalesce(((k.ozone_aqi_value - s.m3) / s.s3 - l.c3) ** 2, 0)
                + coalesce(((k.no2_aqi_value - s.m4) / s.s4 - l.c4) ** 2, 0)
                + coalesce(((k.pm25_aqi_value - s.m5) / s.s5 - l.c5) ** 2, 0)
                + coalesce(((k.pollution_spread - s.m6) / s.s6 - l.c6) ** 2, 0)
                + coalesce(((k.pm25_dominance - s.m7) / s.s7 - l.c7) ** 2, 0)) AS distance
    FROM known k JOIN stats s ON true JOIN centres l ON true JOIN levels v ON v.kmeans_cluster = l.c
), nearest AS (
    SELECT country, city, min({'distance': distance, 'risk_level': risk_level}) AS best
    FROM distances
    GROUP BY country, city
), named AS (
    SELECT *, list_filter([
        CASE WHEN aqi_value IS NOT NULL THEN 'aqi_value' END,
        CASE WHEN co_aqi_value IS NOT NULL THEN 'co_aqi_value' END,
        CASE WHEN ozone_aqi_value IS NOT NULL THEN 'ozone_aqi_value' END,
        CASE WHEN no2_aqi_value IS NOT NULL THEN 'no2_aqi_value' END,
        CASE WHEN pm25_aqi_value IS NOT NULL THEN 'pm25_aqi_value' END,
        CASE WHEN pollution_spread IS NOT NULL THEN 'pollution_spread' END,
        CASE WHEN pm25_dominance IS NOT NULL THEN 'pm25_dominance' END
    ], lambda f: f IS NOT NULL) AS known_features
    FROM known
), judged AS (
    SELECT country, city, known_features, CASE WHEN len(known_features) > 0 THEN best END AS best
    FROM named JOIN nearest USING (country, city)
)
SELECT country, city, best.risk_level AS risk_level,
       CASE best.risk_level WHEN 0 THEN 'Low Risk' WHEN 1 THEN 'Moderate Risk'
                            WHEN 2 THEN 'High Risk' WHEN 3 THEN 'Severe Risk' END AS risk_label,
       best.distance AS distance, known_features
FROM judged
