WITH e AS (
  SELECT station_id, event_id, count(*) AS n, min(received_at) AS first_received, max(reported_at) AS reported_at,
         bool_or(devices_available IS NULL OR docks_available IS NULL OR devices_available < 0 OR docks_available < 0) AS bad
  FROM station_status WHERE station_id IS NOT NULL GROUP BY station_id, event_id)
SELECT station_id, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS events,
       CAST(sum(n) - count(*) AS BIGINT) AS redelivered,
       CAST(count(*) FILTER (WHERE epoch_us(first_received) - epoch_us(reported_at) > CAST(15 AS BIGINT) * 60000000) AS BIGINT) AS late,
       CAST(count(*) FILTER (WHERE reported_at IS NULL) AS BIGINT) AS missing_time,
       CAST(count(*) FILTER (WHERE bad) AS BIGINT) AS bad_counts,
       min(reported_at) AS first_reported, max(reported_at) AS last_reported
FROM e GROUP BY station_id
