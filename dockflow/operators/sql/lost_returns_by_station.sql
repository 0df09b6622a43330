WITH r AS (SELECT DISTINCT refusal_id, trip_id, station_id, refused_at,
                  coalesce('trip ' || trip_id, 'refusal ' || refusal_id) AS one
           FROM refused_returns WHERE station_id IS NOT NULL AND lower(trim(reason)) = 'full'),
hours AS (SELECT station_id, count(DISTINCT one) AS n FROM r WHERE refused_at IS NOT NULL
          GROUP BY station_id, epoch(refused_at)::BIGINT // 3600)
SELECT r.station_id, any_value(s.capacity) AS capacity, count(DISTINCT one) AS turned_away,
       count(DISTINCT one) FILTER (WHERE NOT EXISTS (
           SELECT 1 FROM trips t WHERE t.trip_id = r.trip_id AND t.end_station = r.station_id)) AS lost,
       coalesce((SELECT max(n) FROM hours h WHERE h.station_id = r.station_id), 0) AS peak_turned_away
FROM r LEFT JOIN stations s USING (station_id) GROUP BY r.station_id
