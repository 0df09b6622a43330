WITH t AS (SELECT DISTINCT * FROM trips)
SELECT CAST(CASE WHEN duration >= 120 THEN 120 ELSE 5 * floor(duration / 5) END AS INTEGER) AS bin_start,
       CAST(count(*) AS BIGINT) AS trips
FROM t WHERE duration > 0 AND NOT isnan(duration)
GROUP BY 1
