SELECT DISTINCT * FROM trips
