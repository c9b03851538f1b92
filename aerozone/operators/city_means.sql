-- Mean of each measure per exact (country, city) over all rows, re-sent copies
-- included. NaN counts as missing; rows with a null key are left out.
WITH cleaned AS (
    SELECT country, city,
           CASE WHEN isnan(aqi_value) THEN NULL ELSE aqi_value END AS aqi_value,
           CASE WHEN isnan(co_aqi_value) THEN NULL ELSE co_aqi_value END AS co_aqi_value,
           CASE WHEN isnan(ozone_aqi_value) THEN NULL ELSE ozone_aqi_value END AS ozone_aqi_value,
           CASE WHEN isnan(no2_aqi_value) THEN NULL ELSE no2_aqi_value END AS no2_aqi_value,
           CASE WHEN isnan(pm25_aqi_value) THEN NULL ELSE pm25_aqi_value END AS pm25_aqi_value
    FROM air_readings
    WHERE country IS NOT NULL AND city IS NOT NULL
)
SELECT country, city,
       avg(aqi_value) AS aqi_value,
       avg(co_aqi_value) AS co_aqi_value,
       avg(ozone_aqi_value) AS ozone_aqi_value,
       avg(no2_aqi_value) AS no2_aqi_value,
       avg(pm25_aqi_value) AS pm25_aqi_value
FROM cleaned
GROUP BY country, city
