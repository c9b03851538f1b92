-- Longest runs of consecutive UTC days on which a city's mean AQI is above 150.
WITH once AS (
    SELECT DISTINCT reading_id, country, city, CAST(observed_at AT TIME ZONE 'UTC' AS DATE) AS day, aqi_value
    FROM air_readings
    WHERE country IS NOT NULL AND city IS NOT NULL AND aqi_value IS NOT NULL AND NOT isnan(aqi_value)
), days AS (
    SELECT country, city, day, round(avg(aqi_value), 9) AS aqi
    FROM once
    GROUP BY country, city, day
), starts AS (
    SELECT *, lag(day) OVER (PARTITION BY country, city ORDER BY day) IS DISTINCT FROM day - 1 AS is_start
    FROM days
    WHERE aqi > 150
), numbered AS (
    SELECT *, sum(CAST(is_start AS INTEGER)) OVER (PARTITION BY country, city ORDER BY day) AS episode
    FROM starts
)
SELECT country, city, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS days,
       avg(aqi) AS mean_aqi, max(aqi) AS peak_aqi, arg_min(day, {'below': -aqi, 'day': day}) AS peak_day
FROM numbered
GROUP BY country, city, episode
