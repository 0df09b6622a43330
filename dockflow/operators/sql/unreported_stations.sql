SELECT station_id, name, region FROM stations s
WHERE status = 'Active' AND NOT EXISTS (SELECT 1 FROM station_status f WHERE f.station_id = s.station_id)
