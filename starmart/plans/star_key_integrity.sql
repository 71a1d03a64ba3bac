-- Fact rows per star link that find no, or several, dimension rows.
SELECT 'dateId' AS key_column, 'dim_date' AS dimension, CAST(count(*) AS BIGINT) AS fact_rows, CAST(count(*) FILTER (WHERE m.c IS NULL) AS BIGINT) AS unmatched_rows, CAST(count(*) FILTER (WHERE m.c > 1) AS BIGINT) AS multi_matched_rows FROM fact_rows f LEFT JOIN (SELECT dateId AS k, count(*) AS c FROM dim_date GROUP BY dateId) m ON f.dateId = m.k WHERE f.dateId IS NOT NULL
UNION ALL
SELECT 'timeId' AS key_column, 'dim_time' AS dimension, CAST(count(*) AS BIGINT) AS fact_rows, CAST(count(*) FILTER (WHERE m.c IS NULL) AS BIGINT) AS unmatched_rows, CAST(count(*) FILTER (WHERE m.c > 1) AS BIGINT) AS multi_matched_rows FROM fact_rows f LEFT JOIN (SELECT timeId AS k, count(*) AS c FROM dim_time GROUP BY timeId) m ON f.timeId = m.k WHERE f.timeId IS NOT NULL
UNION ALL
SELECT 'customerId' AS key_column, 'dim_customers' AS dimension, CAST(count(*) AS BIGINT) AS fact_rows, CAST(count(*) FILTER (WHERE m.c IS NULL) AS BIGINT) AS unmatched_rows, CAST(count(*) FILTER (WHERE m.c > 1) AS BIGINT) AS multi_matched_rows FROM fact_rows f LEFT JOIN (SELECT customerId AS k, count(*) AS c FROM dim_customers GROUP BY customerId) m ON f.customerId = m.k WHERE f.customerId IS NOT NULL
UNION ALL
SELECT 'employeeId' AS key_column, 'dim_employees' AS dimension, CAST(count(*) AS BIGINT) AS fact_rows, CAST(count(*) FILTER (WHERE m.c IS NULL) AS BIGINT) AS unmatched_rows, CAST(count(*) FILTER (WHERE m.c > 1) AS BIGINT) AS multi_matched_rows FROM fact_rows f LEFT JOIN (SELECT employeeId AS k, count(*) AS c FROM dim_employees GROUP BY employeeId) m ON f.employeeId = m.k WHERE f.employeeId IS NOT NULL
UNION ALL
SELECT 'adressId' AS key_column, 'dim_addresses' AS dimension, CAST(count(*) AS BIGINT) AS fact_rows, CAST(count(*) FILTER (WHERE m.c IS NULL) AS BIGINT) AS unmatched_rows, CAST(count(*) FILTER (WHERE m.c > 1) AS BIGINT) AS multi_matched_rows FROM fact_rows f LEFT JOIN (SELECT adressId AS k, count(*) AS c FROM dim_addresses GROUP BY adressId) m ON f.adressId = m.k WHERE f.adressId IS NOT NULL
UNION ALL
SELECT 'dim_tracks_trackId' AS key_column, 'dim_tracks' AS dimension, CAST(count(*) AS BIGINT) AS fact_rows, CAST(count(*) FILTER (WHERE m.c IS NULL) AS BIGINT) AS unmatched_rows, CAST(count(*) FILTER (WHERE m.c > 1) AS BIGINT) AS multi_matched_rows FROM fact_rows f LEFT JOIN (SELECT trackId AS k, count(*) AS c FROM dim_tracks GROUP BY trackId) m ON f.dim_tracks_trackId = m.k WHERE f.dim_tracks_trackId IS NOT NULL
