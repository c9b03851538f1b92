-- Reading ids delivered more than once; copies are identical, so any copy's keys do.
SELECT reading_id, max(country) AS country, max(city) AS city, count(*) AS copies
FROM air_readings
GROUP BY reading_id
HAVING count(*) > 1
