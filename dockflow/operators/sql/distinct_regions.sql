SELECT DISTINCT region FROM stations WHERE region IS NOT NULL ORDER BY region
