-- Per country: unweighted mean city AQI, the most frequent risk level (lowest on a tie)
-- and number of cities (compose after risk_zones.sql).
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
