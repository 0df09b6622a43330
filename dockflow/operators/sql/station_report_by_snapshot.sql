SELECT snapshot_date, region, count(DISTINCT station_id) FILTER (WHERE status = 'Active') AS active_count,
       count(DISTINCT station_id) FILTER (WHERE status = 'Inactive') AS inactive_count
FROM station_snapshots WHERE region IS NOT NULL AND status IN ('Active', 'Inactive')
GROUP BY snapshot_date, region
