-- Rows, columns and missing values (NULL, or NaN in a double column) per column of
-- the raw reading feed, one row per column in table order.
WITH counts AS (
    SELECT count(*) AS row_count,
           count(*) FILTER (WHERE reading_id IS NULL) AS m1,
           count(*) FILTER (WHERE country IS NULL) AS m2,
           count(*) FILTER (WHERE city IS NULL) AS m3,
           count(*) FILTER (WHERE aqi_value IS NULL OR isnan(aqi_value)) AS m4,
           count(*) FILTER (WHERE aqi_category IS NULL) AS m5,
           count(*) FILTER (WHERE co_aqi_value IS NULL OR isnan(co_aqi_value)) AS m6,
           count(*) FILTER (WHERE co_aqi_category IS NULL) AS m7,
           count(*) FILTER (WHERE ozone_aqi_value IS NULL OR isnan(ozone_aqi_value)) AS m8,
           count(*) FILTER (WHERE ozone_aqi_category IS NULL) AS m9,
           count(*) FILTER (WHERE no2_aqi_value IS NULL OR isnan(no2_aqi_value)) AS m10,
           count(*) FILTER (WHERE no2_aqi_category IS NULL) AS m11,
           count(*) FILTER (WHERE pm25_aqi_value IS NULL OR isnan(pm25_aqi_value)) AS m12,
           count(*) FILTER (WHERE pm25_aqi_category IS NULL) AS m13,
           count(*) FILTER (WHERE observed_at IS NULL) AS m14,
           count(*) FILTER (WHERE ingested_at IS NULL) AS m15
    FROM air_readings
), missing AS (
    UNPIVOT counts ON m1, m2, m3, m4, m5, m6, m7, m8, m9, m10, m11, m12, m13, m14, m15
    INTO NAME slot VALUE missing_count
), columns(column_name, position) AS (
    VALUES ('reading_id', 1), ('country', 2), ('city', 3), ('aqi_value', 4), ('aqi_category', 5),
           ('co_aqi_value', 6), ('co_aqi_category', 7), ('ozone_aqi_value', 8),
           ('ozone_aqi_category', 9), ('no2_aqi_value', 10), ('no2_aqi_category', 11),
           ('pm25_aqi_value', 12), ('pm25_aqi_category', 13), ('observed_at', 14), ('ingested_at', 15)
)
SELECT c.column_name, CAST(c.position AS INTEGER) AS position, m.row_count,
       CAST(15 AS INTEGER) AS column_count, m.missing_count
FROM missing m JOIN columns c ON m.slot = 'm' || c.position
