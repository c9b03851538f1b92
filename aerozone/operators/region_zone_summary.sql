-- Per region of the country names table (null when a city's country is not listed or
-- has no region): distinct countries, cities, unweighted mean city AQI and the most
-- frequent risk level, lowest on a tie (compose after risk_zones.sql).
SELECT region, countries, cities, mean_aqi, risk_level
FROM (
    SELECT region, risk_level,
           CAST(sum(n) OVER (PARTITION BY region) AS BIGINT) AS cities,
           sum(sum_aqi) OVER (PARTITION BY region) / sum(n) OVER (PARTITION BY region) AS mean_aqi,
           row_number() OVER (PARTITION BY region ORDER BY n DESC, risk_level) AS pick
    FROM (
        SELECT r.region, z.risk_level, count(*) AS n, sum(z.aqi_value) AS sum_aqi
        FROM zoned z
        LEFT JOIN (SELECT name, region FROM country_names WHERE name IS NOT NULL) r ON z.country = r.name
        GROUP BY r.region, z.risk_level
    )
) picked
JOIN (
    SELECT r.region AS region_key, count(DISTINCT z.country) AS countries
    FROM zoned z
    LEFT JOIN (SELECT name, region FROM country_names WHERE name IS NOT NULL) r ON z.country = r.name
    GROUP BY r.region
) c ON picked.region IS NOT DISTINCT FROM c.region_key
WHERE pick = 1
