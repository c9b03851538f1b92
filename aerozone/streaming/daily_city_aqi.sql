-- Mean AQI per city and UTC observation day over distinct readings that arrived
-- before the day's end plus 48 hours; later arrivals are counted as late instead.
WITH readings AS (
    SELECT DISTINCT reading_id, country, city,
           CASE WHEN isnan(aqi_value) THEN NULL ELSE aqi_value END AS aqi_value,
           CAST(timezone('UTC', observed_at) AS DATE) AS day,
           timezone('UTC', ingested_at) AS arrived
    FROM air_readings
    WHERE country IS NOT NULL AND city IS NOT NULL
), flagged AS (
    SELECT *, arrived < CAST(day AS TIMESTAMP) + INTERVAL 72 HOUR AS on_time
    FROM readings
)
SELECT country, city, day,
       avg(aqi_value) FILTER (WHERE on_time) AS mean_aqi,
       count(*) FILTER (WHERE on_time) AS readings,
       count(*) FILTER (WHERE NOT on_time) AS late_readings
FROM flagged
GROUP BY country, city, day
