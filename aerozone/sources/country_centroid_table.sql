-- Country centroids keyed by code, renamed; the code NA is text, never missing.
SELECT country AS country_code, latitude AS lat, longitude AS lon, name
FROM country_centroids
WHERE country IS NOT NULL
