-- The reading feed with each reading once (re-sent copies are whole-row copies) and
-- NaN measures as NULL; text and times as delivered.
SELECT DISTINCT reading_id, country, city,
       CASE WHEN isnan(aqi_value) THEN NULL ELSE aqi_value END AS aqi_value,
       aqi_category,
       CASE WHEN isnan(co_aqi_value) THEN NULL ELSE co_aqi_value END AS co_aqi_value,
       co_aqi_category,
       CASE WHEN isnan(ozone_aqi_value) THEN NULL ELSE ozone_aqi_value END AS ozone_aqi_value,
       ozone_aqi_category,
       CASE WHEN isnan(no2_aqi_value) THEN NULL ELSE no2_aqi_value END AS no2_aqi_value,
       no2_aqi_category,
       CASE WHEN isnan(pm25_aqi_value) THEN NULL ELSE pm25_aqi_value END AS pm25_aqi_value,
       pm25_aqi_category,
       observed_at, ingested_at
FROM air_readings
