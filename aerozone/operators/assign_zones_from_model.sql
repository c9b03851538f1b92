-- Zones from the fitted scaler and centres applied to the same cities: the nearest
-- centre's level and label and the Euclidean distance to it (compose after risk_zones.sql).
SELECT country, city, risk_level, risk_label, sqrt(centre_d2) AS distance
FROM zoned
