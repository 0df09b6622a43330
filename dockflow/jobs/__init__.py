"""Query entry points: each takes ``(spark, root)`` where ``root`` holds the Parquet tables
(``stations``, ``station_status``, ``trips``, ``requests``) and returns a DataFrame."""
