-- The seven clustering features of every complete city: the five mean measures,
-- the sample deviation (divisor 3) of the four pollutant means and the PM2.5 share
-- of the pollutant total.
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
), complete AS (
    SELECT *, (co_aqi_value + ozone_aqi_value + no2_aqi_value + pm25_aqi_value) / 4.0 AS m
    FROM means
    WHERE aqi_value IS NOT NULL AND co_aqi_value IS NOT NULL AND ozone_aqi_value IS NOT NULL
      AND no2_aqi_value IS NOT NULL AND pm25_aqi_value IS NOT NULL
)
SELECT country, city, aqi_value, co_aqi_value, ozone_aqi_value, no2_aqi_value, pm25_aqi_value,
       sqrt(((co_aqi_value - m) * (co_aqi_value - m) + (ozone_aqi_value - m) * (ozone_aqi_value - m)
             + (no2_aqi_value - m) * (no2_aqi_value - m) + (pm25_aqi_value - m) * (pm25_aqi_value - m)) / 3.0)
           AS pollution_spread,
       pm25_aqi_value / (co_aqi_value + ozone_aqi_value + no2_aqi_value + pm25_aqi_value + 1e-6)
           AS pm25_dominance
FROM complete
