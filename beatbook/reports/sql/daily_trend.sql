-- Incidents per day, district and category.
SELECT date, police_district, crime_category, sum(COLUMNS('^(total_incidents|violent_incidents|arrests)$'))::BIGINT
FROM {daily_mart}
WHERE date IS NOT NULL
GROUP BY ALL
