-- Cities of each country per risk zone and their share of the country's cities
-- (compose after risk_zones.sql).
SELECT country, risk_level, count(*) AS cities,
       count(*) / sum(count(*)) OVER (PARTITION BY country) AS share
FROM zoned
GROUP BY country, risk_level
