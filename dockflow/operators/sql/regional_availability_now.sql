WITH c AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY reported_at DESC, event_id DESC, devices_available DESC NULLS LAST, docks_available DESC NULLS LAST, docks_disabled DESC NULLS LAST, is_renting DESC NULLS LAST, is_returning DESC NULLS LAST) AS rn
  FROM station_status WHERE station_id IS NOT NULL AND reported_at IS NOT NULL) WHERE rn = 1)
SELECT s.region, CAST(count(*) AS BIGINT) AS stations, CAST(count(c.station_id) AS BIGINT) AS reporting,
       CAST(coalesce(sum(c.devices_available) FILTER (WHERE c.devices_available >= 0), 0) AS BIGINT) AS devices,
       CAST(coalesce(sum(c.docks_available) FILTER (WHERE c.docks_available >= 0), 0) AS BIGINT) AS docks,
       CAST(count(*) FILTER (WHERE c.devices_available = 0) AS BIGINT) AS empty_stations
FROM stations s LEFT JOIN c USING (station_id)
WHERE s.status = 'Active' AND s.region IS NOT NULL
GROUP BY s.region
