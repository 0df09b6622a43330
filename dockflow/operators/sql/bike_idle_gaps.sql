WITH t AS (SELECT DISTINCT * FROM trips),
o AS (SELECT bike_id, trip_id, end_time,
             lead(trip_id) OVER w AS next_trip_id, lead(start_time) OVER w AS next_start
      FROM t WHERE bike_id IS NOT NULL AND start_time IS NOT NULL
      WINDOW w AS (PARTITION BY bike_id ORDER BY start_time, trip_id))
SELECT bike_id, trip_id, next_trip_id, (epoch_us(next_start) - epoch_us(end_time)) / 60000000.0 AS idle_minutes
FROM o WHERE next_trip_id IS NOT NULL
