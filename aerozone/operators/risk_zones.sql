-- Risk zones at K = 4: cities ordered by (aqi_value, country, city) are cut into four
-- consecutive groups whose sizes differ by at most one (earlier groups larger); the
-- groups' mean z-vectors start Lloyd's algorithm, which gives each city its nearest
-- centre (lower index on a tie) and moves each centre to its cities' mean, an empty
-- cluster keeping its centre. Clusters are ranked by mean unscaled AQI into levels.
WITH RECURSIVE cleaned AS (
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
), scaled AS (
    SELECT f.country, f.city, f.aqi_value, f.co_aqi_value, f.ozone_aqi_value, f.no2_aqi_value,
           f.pm25_aqi_value, f.pollution_spread, f.pm25_dominance,
           CASE WHEN s.s1 = 0 THEN 0.0 ELSE (f.aqi_value - s.m1) / s.s1 END AS z1,
           CASE WHEN s.s2 = 0 THEN 0.0 ELSE (f.co_aqi_value - s.m2) / s.s2 END AS z2,
           CASE WHEN s.s3 = 0 THEN 0.0 ELSE (f.ozone_aqi_value - s.m3) / s.s3 END AS z3,
           CASE WHEN s.s4 = 0 THEN 0.0 ELSE (f.no2_aqi_value - s.m4) / s.s4 END AS z4,
           CASE WHEN s.s5 = 0 THEN 0.0 ELSE (f.pm25_aqi_value - s.m5) / s.s5 END AS z5,
           CASE WHEN s.s6 = 0 THEN 0.0 ELSE (f.pollution_spread - s.m6) / s.s6 END AS z6,
           CASE WHEN s.s7 = 0 THEN 0.0 ELSE (f.pm25_dominance - s.m7) / s.s7 END AS z7
    FROM features f JOIN stats s ON true
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY aqi_value, country, city) - 1 AS r,
           count(*) OVER () AS n
    FROM scaled
), grouped AS (
    SELECT *,
           CASE WHEN r < (n % 4) * (n // 4 + 1) THEN r // (n // 4 + 1)
                ELSE n % 4 + (r - (n % 4) * (n // 4 + 1)) // (n // 4) END AS g
    FROM ranked
), lloyd(pass, c, c1, c2, c3, c4, c5, c6, c7) AS (
    SELECT 0, CAST(g AS INTEGER), avg(z1), avg(z2), avg(z3), avg(z4), avg(z5), avg(z6), avg(z7)
    FROM grouped
    GROUP BY g
    UNION ALL
    SELECT pass + 1, c,
           coalesce(avg(z1) FILTER (WHERE nearest = c), any_value(c1)),
           coalesce(avg(z2) FILTER (WHERE nearest = c), any_value(c2)),
           coalesce(avg(z3) FILTER (WHERE nearest = c), any_value(c3)),
           coalesce(avg(z4) FILTER (WHERE nearest = c), any_value(c4)),
           coalesce(avg(z5) FILTER (WHERE nearest = c), any_value(c5)),
           coalesce(avg(z6) FILTER (WHERE nearest = c), any_value(c6)),
           coalesce(avg(z7) FILTER (WHERE nearest = c), any_value(c7))
    FROM (
        SELECT l.pass, l.c, l.c1, l.c2, l.c3, l.c4, l.c5, l.c6, l.c7,
               x.z1, x.z2, x.z3, x.z4, x.z5, x.z6, x.z7,
               (min({'d2': (x.z1 - l.c1) * (x.z1 - l.c1) + (x.z2 - l.c2) * (x.z2 - l.c2)
                           + (x.z3 - l.c3) * (x.z3 - l.c3) + (x.z4 - l.c4) * (x.z4 - l.c4)
                           + (x.z5 - l.c5) * (x.z5 - l.c5) + (x.z6 - l.c6) * (x.z6 - l.c6)
                           + (x.z7 - l.c7) * (x.z7 - l.c7), 'c': l.c})
                    OVER (PARTITION BY x.country, x.city)).c AS nearest
        FROM lloyd l JOIN scaled x ON true
        WHERE l.pass < 300
    )
    GROUP BY pass, c
), centres AS (
    SELECT * FROM lloyd WHERE pass = (SELECT max(pass) FROM lloyd)
), nearest_centre AS (
    SELECT x.*,
           min({'d2': (x.z1 - l.c1) * (x.z1 - l.c1) + (x.z2 - l.c2) * (x.z2 - l.c2)
                      + (x.z3 - l.c3) * (x.z3 - l.c3) + (x.z4 - l.c4) * (x.z4 - l.c4)
                      + (x.z5 - l.c5) * (x.z5 - l.c5) + (x.z6 - l.c6) * (x.z6 - l.c6)
                      + (x.z7 - l.c7) * (x.z7 - l.c7), 'c': l.c}) AS best
    FROM scaled x JOIN centres l ON true
    GROUP BY ALL
), assigned AS (
    SELECT * EXCLUDE (best), best.c AS kmeans_cluster, best.d2 AS centre_d2
    FROM nearest_centre
), levels AS (
    SELECT kmeans_cluster,
           CAST(row_number() OVER (ORDER BY round(avg(aqi_value), 9), kmeans_cluster) - 1 AS INTEGER) AS risk_level
    FROM assigned
    GROUP BY kmeans_cluster
), zoned AS (
    SELECT a.*, CAST(a.kmeans_cluster AS INTEGER) AS cluster_id, v.risk_level,
           CASE v.risk_level WHEN 0 THEN 'Low Risk' WHEN 1 THEN 'Moderate Risk'
                             WHEN 2 THEN 'High Risk' WHEN 3 THEN 'Severe Risk'
                             ELSE 'Zone ' || v.risk_level END AS risk_label
    FROM assigned a JOIN levels v USING (kmeans_cluster)
)
