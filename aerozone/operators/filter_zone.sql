-- Every city with its risk level and seven features, the selection for zone 'All'
-- (compose after risk_zones.sql).
SELECT country, city, risk_level, aqi_value, co_aqi_value, ozone_aqi_value, no2_aqi_value,
       pm25_aqi_value, pollution_spread, pm25_dominance
FROM zoned
