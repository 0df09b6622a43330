WITH d AS (SELECT DISTINCT station_id, reported_at FROM station_status
           WHERE station_id IS NOT NULL AND reported_at IS NOT NULL),
o AS (SELECT station_id, reported_at, lag(reported_at) OVER (PARTITION BY station_id ORDER BY reported_at) AS prev FROM d)
SELECT station_id, prev AS gap_start, reported_at AS gap_end,
       (epoch_us(reported_at) - epoch_us(prev)) / 60000000.0 AS gap_minutes
FROM o WHERE prev IS NOT NULL AND epoch_us(reported_at) - epoch_us(prev) > CAST(6 * 3600 AS BIGINT) * 1000000
