-- Cities with a measure that none of their rows reports (NaN counts as missing),
-- naming those measures in measure order, with the city's row count.
WITH cleaned AS (
    SELECT country, city,
           CASE WHEN isnan(aqi_value) THEN NULL ELSE aqi_value END AS aqi_value,
           CASE WHEN isnan(co_aqi_value) THEN NULL ELSE co_aqi_value END AS co_aqi_value,
           CASE WHEN isnan(ozone_aqi_value) THEN NULL ELSE ozone_aqi_value END AS ozone_aqi_value,
           CASE WHEN isnan(no2_aqi_value) THEN NULL ELSE no2_aqi_value END AS no2_aqi_value,
           CASE WHEN isnan(pm25_aqi_value) THEN NULL ELSE pm25_aqi_value END AS pm25_aqi_value
    FROM air_readings
    WHERE country IS NOT NULL AND city IS NOT NULL
), per_city AS (
    SELECT country, city,
           count(*) AS readings,
           count(aqi_value) AS n_aqi,
           count(co_aqi_value) AS n_co,
           count(ozone_aqi_value) AS n_ozone,
           count(no2_aqi_value) AS n_no2,
           count(pm25_aqi_value) AS n_pm25
    FROM cleaned
    GROUP BY country, city
)
SELECT country, city,
       list_filter([
           CASE WHEN n_aqi = 0 THEN 'aqi_value' END,
           CASE WHEN n_co = 0 THEN 'co_aqi_value' END,
           CASE WHEN n_ozone = 0 THEN 'ozone_aqi_value' END,
           CASE WHEN n_no2 = 0 THEN 'no2_aqi_value' END,
           CASE WHEN n_pm25 = 0 THEN 'pm25_aqi_value' END
       ], lambda m: m IS NOT NULL) AS missing_measures,
       readings
FROM per_city
WHERE n_aqi = 0 OR n_co = 0 OR n_ozone = 0 OR n_no2 = 0 OR n_pm25 = 0
