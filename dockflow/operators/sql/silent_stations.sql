WITH t AS (SELECT max(reported_at) AS t_end FROM station_status),
l AS (SELECT station_id, max(reported_at) AS last_reported FROM station_status
      WHERE station_id IS NOT NULL AND reported_at IS NOT NULL GROUP BY 1)
SELECT s.station_id, l.last_reported,
       (epoch_us(t.t_end) - epoch_us(l.last_reported)) / 60000000.0 AS silent_minutes
FROM stations s LEFT JOIN l USING (station_id), t
WHERE s.status = 'Active'
  AND (l.last_reported IS NULL OR epoch_us(l.last_reported) < epoch_us(t.t_end) - CAST(2 * 3600 AS BIGINT) * 1000000)
