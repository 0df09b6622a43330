SELECT region, CAST(count(*) AS BIGINT) AS inactive_count
FROM stations WHERE status = 'Inactive' AND region IS NOT NULL
GROUP BY region ORDER BY region
