-- Country names with their two-letter codes; rows missing either are dropped.
SELECT name AS country_name, alpha_2 AS country_code
FROM country_names
WHERE name IS NOT NULL AND alpha_2 IS NOT NULL
