WITH t AS (SELECT DISTINCT * FROM trips),
o AS (SELECT bike_id, trip_id, end_station, end_time,
             lead(trip_id) OVER w AS next_trip, lead(start_station) OVER w AS next_start_station,
             lead(start_time) OVER w AS next_start
      FROM t WHERE bike_id IS NOT NULL AND start_time IS NOT NULL
      WINDOW w AS (PARTITION BY bike_id ORDER BY start_time, trip_id))
SELECT bike_id, trip_id AS after_trip, next_trip AS before_trip, end_station AS from_station,
       next_start_station AS to_station, end_time AS left_at, next_start AS picked_at
FROM o WHERE next_trip IS NOT NULL AND end_station IS NOT NULL AND next_start_station IS NOT NULL
  AND end_station <> next_start_station
