-- Each city's K = 4 cluster, risk level and label (compose after risk_zones.sql).
SELECT country, city, cluster_id AS kmeans_cluster, risk_level, risk_label
FROM zoned
