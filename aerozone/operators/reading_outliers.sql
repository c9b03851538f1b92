-- Readings whose distance from their city's median is more than 3.5 in units of the median
-- such distance (at least 1), times 0.6745; each reading counts once.
WITH once AS (
    SELECT DISTINCT reading_id, country, city, observed_at, aqi_value, co_aqi_value, ozone_aqi_value,
           no2_aqi_value, pm25_aqi_value
    FROM air_readings
    WHERE country IS NOT NULL AND city IS NOT NULL
), long AS (
    SELECT reading_id, country, city, observed_at, measure, value
    FROM (UNPIVOT once ON aqi_value, co_aqi_value, ozone_aqi_value, no2_aqi_value, pm25_aqi_value
          INTO NAME measure VALUE value)
    WHERE NOT isnan(value)
), medians AS (
    SELECT country, city, measure, median(value) AS median
    FROM long
    GROUP BY country, city, measure
), spreads AS (
    SELECT country, city, measure, any_value(median) AS median, median(abs(value - median)) AS mad
    FROM long JOIN medians USING (country, city, measure)
    GROUP BY country, city, measure
)
SELECT reading_id, measure, country, city, observed_at, value, median,
       0.6745 * abs(value - median) / greatest(mad, 1.0) AS score
FROM long JOIN spreads USING (country, city, measure)
WHERE round(0.6745 * abs(value - median) / greatest(mad, 1.0), 9) > 3.5
