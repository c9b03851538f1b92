-- The 20 cities of all zones with the highest AQI, ties to the smaller (country, city),
-- with the short zone label (compose after risk_zones.sql).
SELECT CAST(rank AS INTEGER) AS rank, city, country, aqi_value AS aqi, pm25_aqi_value AS pm25,
       no2_aqi_value AS no2,
       CASE risk_level WHEN 0 THEN 'Low' WHEN 1 THEN 'Low-Mod' WHEN 2 THEN 'Moderate' WHEN 3 THEN 'Mod-High' END
           AS zone
FROM (
    SELECT *, row_number() OVER (ORDER BY aqi_value DESC, country, city) AS rank
    FROM zoned
)
WHERE rank <= 20
