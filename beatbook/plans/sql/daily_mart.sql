-- The daily mart.
WITH incidents AS {staged}
SELECT * EXCLUDE (last_loaded_at) FROM {daily_mart_of_incidents}
