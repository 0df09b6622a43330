WITH t AS (SELECT DISTINCT * FROM trips)
SELECT bike_id, DATE '1970-01-01' + CAST(floor(epoch(start_time) / 86400) AS INTEGER) AS day,
       CAST(count(*) AS BIGINT) AS trips,
       coalesce(sum(duration) FILTER (WHERE duration > 0 AND NOT isnan(duration)), 0.0) AS ride_minutes,
       min(start_time) AS first_start, max(start_time) AS last_start
FROM t WHERE bike_id IS NOT NULL AND start_time IS NOT NULL
GROUP BY 1, 2
