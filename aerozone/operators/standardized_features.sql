-- Z-scores of the seven city features with the mean and population deviation over
-- all complete cities; a feature with deviation 0 scores 0 for every city.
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
), features AS (
    SELECT country, city, aqi_value, co_aqi_value, ozone_aqi_value, no2_aqi_value, pm25_aqi_value,
           sqrt(((co_aqi_value - m) * (co_aqi_value - m) + (ozone_aqi_value - m) * (ozone_aqi_value - m)
                 + (no2_aqi_value - m) * (no2_aqi_value - m) + (pm25_aqi_value - m) * (pm25_aqi_value - m)) / 3.0)
               AS pollution_spread,
           pm25_aqi_value / (co_aqi_value + ozone_aqi_value + no2_aqi_value + pm25_aqi_value + 1e-6)
               AS pm25_dominance
    FROM complete
), stats AS (
    SELECT avg(aqi_value) AS m1, stddev_pop(aqi_value) AS s1,
           avg(co_aqi_value) AS m2, stddev_pop(co_aqi_value) AS s2,
           avg(ozone_aqi_value) AS m3, stddev_pop(ozone_aqi_value) AS s3,
           avg(no2_aqi_value) AS m4, stddev_pop(no2_aqi_value) AS s4,
           avg(pm25_aqi_value) AS m5, stddev_pop(pm25_aqi_value) AS s5,
           avg(pollution_spread) AS m6, stddev_pop(pollution_spread) AS s6,
           avg(pm25_dominance) AS m7, stddev_pop(pm25_dominance) AS s7
    FROM features
)
SELECT f.country, f.city,
       CASE WHEN s.s1 = 0 THEN 0.0 ELSE (f.aqi_value - s.m1) / s.s1 END AS z_aqi_value,
       CASE WHEN s.s2 = 0 THEN 0.0 ELSE (f.co_aqi_value - s.m2) / s.s2 END AS z_co_aqi_value,
       CASE WHEN s.s3 = 0 THEN 0.0 ELSE (f.ozone_aqi_value - s.m3) / s.s3 END AS z_ozone_aqi_value,
       CASE WHEN s.s4 = 0 THEN 0.0 ELSE (f.no2_aqi_value - s.m4) / s.s4 END AS z_no2_aqi_value,
       CASE WHEN s.s5 = 0 THEN 0.0 ELSE (f.pm25_aqi_value - s.m5) / s.s5 END AS z_pm25_aqi_value,
       CASE WHEN s.s6 = 0 THEN 0.0 ELSE (f.pollution_spread - s.m6) / s.s6 END AS z_pollution_spread,
       CASE WHEN s.s7 = 0 THEN 0.0 ELSE (f.pm25_dominance - s.m7) / s.s7 END AS z_pm25_dominance
FROM features f JOIN stats s ON true
