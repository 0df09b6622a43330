SELECT CAST(count(*) FILTER (WHERE status = 'Active') AS BIGINT) AS active_count FROM stations
