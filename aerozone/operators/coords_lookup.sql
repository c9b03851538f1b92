-- Country name to centroid coordinates through an exact, case-sensitive code match.
-- When the names table is empty, named centroid rows stand in for it.
WITH names AS (
    SELECT name AS country_name, alpha_2 AS country_code
    FROM country_names
    WHERE name IS NOT NULL AND alpha_2 IS NOT NULL
), centroids AS (
    SELECT country AS country_code, latitude AS lat, longitude AS lon, name
    FROM country_centroids
    WHERE country IS NOT NULL
)
SELECT n.country_name, c.lat, c.lon
FROM names n JOIN centroids c ON n.country_code = c.country_code
UNION ALL
SELECT c.name AS country_name, c.lat, c.lon
FROM centroids c
WHERE c.name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM names)
