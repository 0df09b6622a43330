WITH e AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, station_id NULLS FIRST, reported_at NULLS FIRST, devices_available NULLS FIRST, docks_available NULLS FIRST, docks_disabled NULLS FIRST, is_renting NULLS FIRST, is_returning NULLS FIRST) AS rn FROM station_status
  WHERE station_id IS NOT NULL AND reported_at IS NOT NULL) WHERE rn = 1)
SELECT station_id, to_timestamp(floor(epoch(reported_at) / 3600) * 3600) AS hour,
       CAST(count(*) AS BIGINT) AS reports,
       avg(devices_available) FILTER (WHERE devices_available >= 0) AS mean_devices,
       min(devices_available) FILTER (WHERE devices_available >= 0) AS min_devices,
       max(devices_available) FILTER (WHERE devices_available >= 0) AS max_devices,
       CAST(count(*) FILTER (WHERE devices_available = 0) AS BIGINT) AS empty_reports
FROM e GROUP BY 1, 2
