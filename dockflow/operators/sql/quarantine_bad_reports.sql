WITH r AS (
  SELECT f.event_id, f.received_at,
         CASE WHEN f.station_id IS NULL THEN 'no_station'
              WHEN f.reported_at IS NULL THEN 'no_time'
              WHEN s.station_id IS NULL THEN 'unknown_station'
              WHEN f.devices_available IS NULL OR f.docks_available IS NULL THEN 'missing_count'
              WHEN f.devices_available < 0 OR f.docks_available < 0 THEN 'negative_count'
              WHEN f.reported_at > f.received_at THEN 'future_time' END AS reason
  FROM station_status f LEFT JOIN stations s ON s.station_id = f.station_id)
SELECT event_id, received_at, reason IS NULL AS valid, reason FROM r
