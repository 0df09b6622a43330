WITH e AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, station_id NULLS FIRST, reported_at NULLS FIRST, devices_available NULLS FIRST, docks_available NULLS FIRST, docks_disabled NULLS FIRST, is_renting NULLS FIRST, is_returning NULLS FIRST) AS rn FROM station_status
  WHERE station_id IS NOT NULL AND reported_at IS NOT NULL) WHERE rn = 1),
o AS (SELECT station_id, event_id, reported_at, devices_available, docks_available,
             lag(devices_available) OVER w AS prev_devices, lag(docks_available) OVER w AS prev_docks,
             row_number() OVER w AS pos
      FROM e WINDOW w AS (PARTITION BY station_id ORDER BY reported_at, event_id))
SELECT station_id, event_id, reported_at, devices_available, docks_available, prev_devices, prev_docks
FROM o WHERE pos = 1 OR devices_available IS DISTINCT FROM prev_devices OR docks_available IS DISTINCT FROM prev_docks
