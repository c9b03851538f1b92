-- Each zone's centre per feature: mean z-score and mean unscaled value of its cities,
-- with the zone's size (compose after risk_zones.sql).
SELECT risk_level, risk_label, feature, avg(z) AS scaled_centroid, avg(raw) AS raw_mean, count(*) AS cities
FROM (
    SELECT risk_level, risk_label, 'aqi_value' AS feature, z1 AS z, aqi_value AS raw FROM zoned
    UNION ALL SELECT risk_level, risk_label, 'co_aqi_value', z2, co_aqi_value FROM zoned
    UNION ALL SELECT risk_level, risk_label, 'ozone_aqi_value', z3, ozone_aqi_value FROM zoned
    UNION ALL SELECT risk_level, risk_label, 'no2_aqi_value', z4, no2_aqi_value FROM zoned
    UNION ALL SELECT risk_level, risk_label, 'pm25_aqi_value', z5, pm25_aqi_value FROM zoned
    UNION ALL SELECT risk_level, risk_label, 'pollution_spread', z6, pollution_spread FROM zoned
    UNION ALL SELECT risk_level, risk_label, 'pm25_dominance', z7, pm25_dominance FROM zoned
)
GROUP BY risk_level, risk_label, feature
