WITH c AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY reported_at DESC, event_id DESC, devices_available DESC NULLS LAST, docks_available DESC NULLS LAST, docks_disabled DESC NULLS LAST, is_renting DESC NULLS LAST, is_returning DESC NULLS LAST) AS rn
  FROM station_status WHERE station_id IS NOT NULL AND reported_at IS NOT NULL) WHERE rn = 1)
SELECT c.station_id, s.capacity,
       CAST(c.devices_available + c.docks_available + c.docks_disabled AS INTEGER) AS reported_total,
       CAST(c.devices_available + c.docks_available + c.docks_disabled - s.capacity AS INTEGER) AS difference
FROM c JOIN stations s USING (station_id)
WHERE s.capacity IS NOT NULL AND c.devices_available IS NOT NULL AND c.docks_available IS NOT NULL
  AND c.docks_disabled IS NOT NULL AND c.devices_available + c.docks_available + c.docks_disabled <> s.capacity
