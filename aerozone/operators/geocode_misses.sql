-- Countries of the complete cities with no coordinates, their number of cities, and
-- whether the name is unknown ('no_name') or its code has no centroid ('no_centroid').
WITH cleaned AS (
    SELECT country, city,
           CASE WHEN isnan(aqi_value) THEN NULL ELSE aqi_value END AS aqi_value,
           CASE WHEN isnan(co_aqi_value) THEN NULL ELSE co_aqi_value END AS co_aqi_value,
           CASE WHEN isnan(ozone_aqi_value) THEN NULL ELSE ozone_aqi_value END AS ozone_aqi_value,
           CASE WHEN isnan(no2_aqi_value) THEN NULL ELSE no2_aqi_value END AS no2_aqi_value,
           CASE WHEN isnan(pm25_aqi_value) THEN NULL ELSE pm25_aqi_value END AS pm25_aqi_value
    FROM air_readings
    WHERE country IS NOT NULL AND city IS NOT NULL
), means AS (
    SELECT country, city,
           avg(aqi_value) AS aqi_value,
           avg(co_aqi_value) AS co_aqi_value,
           avg(ozone_aqi_value) AS ozone_aqi_value,
           avg(no2_aqi_value) AS no2_aqi_value,
           avg(pm25_aqi_value) AS pm25_aqi_value
    FROM cleaned
    GROUP BY country, city
), cities AS (
    SELECT country, city
    FROM means
    WHERE aqi_value IS NOT NULL AND co_aqi_value IS NOT NULL AND ozone_aqi_value IS NOT NULL
      AND no2_aqi_value IS NOT NULL AND pm25_aqi_value IS NOT NULL
), names AS (
    SELECT name AS country_name, alpha_2 AS country_code
    FROM country_names
    WHERE name IS NOT NULL AND alpha_2 IS NOT NULL
), centroids AS (
    SELECT country AS country_code, latitude AS lat, longitude AS lon, name
    FROM country_centroids
    WHERE country IS NOT NULL
), lookup AS (
    SELECT n.country_name
    FROM names n JOIN centroids c ON n.country_code = c.country_code
    UNION ALL
    SELECT c.name AS country_name
    FROM centroids c
    WHERE c.name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM names)
)
SELECT country, count(*) AS cities,
       CASE WHEN country IN (SELECT country_name FROM names) THEN 'no_centroid' ELSE 'no_name' END AS reason
FROM cities
WHERE country NOT IN (SELECT country_name FROM lookup)
GROUP BY country
