-- Country summaries with centroid coordinates by exact country name; countries
-- without coordinates are dropped (compose after risk_zones.sql).
SELECT s.country, g.lat, g.lon, s.mean_aqi, s.risk_level, s.cities
FROM (
    SELECT country, mean_aqi, risk_level, cities
    FROM (
        SELECT country, risk_level,
               sum(sum_aqi) OVER (PARTITION BY country) / sum(n) OVER (PARTITION BY country) AS mean_aqi,
               sum(n) OVER (PARTITION BY country) AS cities,
               row_number() OVER (PARTITION BY country ORDER BY n DESC, risk_level) AS pick
        FROM (
            SELECT country, risk_level, count(*) AS n, sum(aqi_value) AS sum_aqi
            FROM zoned
            GROUP BY country, risk_level
        )
    )
    WHERE pick = 1
) s
JOIN (
    SELECT n.name AS country_name, c.latitude AS lat, c.longitude AS lon
    FROM country_names n JOIN country_centroids c ON n.alpha_2 = c.country
    WHERE n.name IS NOT NULL AND n.alpha_2 IS NOT NULL AND c.country IS NOT NULL
    UNION ALL
    SELECT c.name, c.latitude, c.longitude
    FROM country_centroids c
    WHERE c.name IS NOT NULL AND c.country IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM country_names WHERE name IS NOT NULL AND alpha_2 IS NOT NULL)
) g ON s.country = g.country_name
