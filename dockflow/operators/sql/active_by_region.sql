SELECT region, CAST(count(*) AS BIGINT) AS active_count
FROM stations WHERE status = 'Active' AND region IS NOT NULL
GROUP BY region ORDER BY region
