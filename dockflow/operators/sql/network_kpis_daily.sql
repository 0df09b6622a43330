WITH feed AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, station_id NULLS FIRST, reported_at NULLS FIRST,
        devices_available NULLS FIRST, docks_available NULLS FIRST, docks_disabled NULLS FIRST, is_renting NULLS FIRST,
        is_returning NULLS FIRST) AS rn FROM station_status) WHERE rn = 1),
t AS (SELECT DISTINCT ON (trip_id) * FROM trips WHERE start_time IS NOT NULL),
q AS (SELECT DISTINCT request_id, requested_at FROM requests),
days AS (SELECT CAST(start_time AS DATE) AS day FROM t UNION SELECT CAST(requested_at AS DATE) FROM q
         UNION SELECT CAST(reported_at AS DATE) FROM feed WHERE reported_at IS NOT NULL),
by_day AS (SELECT station_id, CAST(reported_at AS DATE) AS d,
                  max((reported_at, event_id, coalesce(devices_available, 0), coalesce(docks_available, 0))) AS r
           FROM feed WHERE station_id IS NOT NULL AND reported_at IS NOT NULL GROUP BY ALL),
spans AS (SELECT station_id, d, lead(d) OVER (PARTITION BY station_id ORDER BY d) AS until, r FROM by_day),
stock AS (SELECT day, sum(greatest(r[3], 0)) AS devices, sum(greatest(r[4], 0)) AS docks
          FROM days JOIN spans ON d <= day AND (until IS NULL OR until > day)
          JOIN stations s ON s.station_id = spans.station_id AND s.status = 'Active' GROUP BY day)
SELECT day,
       (SELECT count(*) FROM t WHERE CAST(start_time AS DATE) = day) AS trips,
       (SELECT avg(duration) FROM t WHERE CAST(start_time AS DATE) = day AND NOT isnan(duration)) AS mean_duration,
       (SELECT count(DISTINCT bike_id) FROM t WHERE CAST(start_time AS DATE) = day) AS vehicles_used,
       (SELECT count(*) FROM q WHERE CAST(requested_at AS DATE) = day) AS requests,
       CAST(coalesce(devices, 0) AS BIGINT) AS devices_available, CAST(coalesce(docks, 0) AS BIGINT) AS docks_available
FROM days LEFT JOIN stock USING (day)
