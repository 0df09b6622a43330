WITH s AS (SELECT DISTINCT * FROM station_snapshots),
dates AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS nth,
                 lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
          FROM (SELECT DISTINCT snapshot_date FROM station_snapshots)),
marked AS (SELECT s.*, nth, next_date,
                  nth - row_number() OVER (PARTITION BY station_id, name, region, status, lon, lat, capacity, go_live_date
                                           ORDER BY nth) AS island
           FROM s JOIN dates USING (snapshot_date))
SELECT station_id, min(snapshot_date) AS valid_from, nullif(arg_max(coalesce(next_date, DATE '9999-01-01'), nth), DATE '9999-01-01') AS valid_to,
       name, region, status, lon, lat, capacity, go_live_date
FROM marked GROUP BY station_id, name, region, status, lon, lat, capacity, go_live_date, island
