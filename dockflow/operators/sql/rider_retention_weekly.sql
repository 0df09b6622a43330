WITH r AS (SELECT DISTINCT rider_id, CAST(date_trunc('week', start_time) AS DATE) AS week
           FROM trips JOIN trip_riders USING (trip_id) WHERE start_time IS NOT NULL AND rider_id IS NOT NULL),
f AS (SELECT rider_id, min(week) AS cohort FROM r GROUP BY 1),
c AS (SELECT cohort, count(*) AS riders FROM f GROUP BY 1),
g AS (SELECT cohort, riders, unnest(range(CAST((SELECT max(week) FROM r) - cohort AS BIGINT) // 7 + 1)) AS later FROM c)
SELECT cohort, CAST(later AS INTEGER) AS weeks_later, riders, count(r.rider_id) AS active, count(r.rider_id) / riders AS share
FROM g JOIN f USING (cohort) LEFT JOIN r ON r.rider_id = f.rider_id AND r.week = cohort + CAST(7 * later AS INTEGER)
GROUP BY cohort, later, riders
