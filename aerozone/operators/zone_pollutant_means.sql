-- Mean of each pollutant sub-index per risk zone beside the guideline value 15
-- (compose after risk_zones.sql).
SELECT risk_level, risk_label, pollutant, avg(value) AS mean_aqi, 15.0 AS guideline
FROM (
    UNPIVOT (SELECT risk_level, risk_label, co_aqi_value AS co, ozone_aqi_value AS ozone,
                    no2_aqi_value AS no2, pm25_aqi_value AS pm25 FROM zoned)
    ON co, ozone, no2, pm25
    INTO NAME pollutant VALUE value
)
GROUP BY risk_level, risk_label, pollutant
