-- Zone means of each feature min-max scaled across all zones, (v - lo) / (hi - lo + 1e-6)
-- (compose after risk_zones.sql).
SELECT risk_level, risk_label, feature, mean_value,
       (mean_value - min(mean_value) OVER (PARTITION BY feature))
         / (max(mean_value) OVER (PARTITION BY feature) - min(mean_value) OVER (PARTITION BY feature) + 1e-6)
         AS normalized
FROM (
    SELECT risk_level, risk_label, feature, avg(value) AS mean_value
    FROM (
        UNPIVOT (SELECT risk_level, risk_label, aqi_value, co_aqi_value, ozone_aqi_value, no2_aqi_value,
                        pm25_aqi_value, pollution_spread, pm25_dominance FROM zoned)
        ON aqi_value, co_aqi_value, ozone_aqi_value, no2_aqi_value, pm25_aqi_value, pollution_spread, pm25_dominance
        INTO NAME feature VALUE value
    )
    GROUP BY risk_level, risk_label, feature
)
