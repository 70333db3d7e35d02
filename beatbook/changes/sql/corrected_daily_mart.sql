-- The daily mart of the corrected incidents.
WITH incidents AS {merged_incidents}
SELECT * EXCLUDE (last_loaded_at) FROM {daily_mart_of_incidents}
