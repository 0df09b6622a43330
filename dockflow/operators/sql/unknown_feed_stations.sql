SELECT f.station_id, CAST(count(DISTINCT f.event_id) AS BIGINT) AS reports, max(f.reported_at) AS last_reported
FROM station_status f WHERE f.station_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stations s WHERE s.station_id = f.station_id)
GROUP BY f.station_id
