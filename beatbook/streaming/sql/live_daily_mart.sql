-- The daily mart with each group's last load.
WITH incidents AS {staged}
FROM {daily_mart_of_incidents}
