-- The located thefts of 2024.
SELECT id, incident_date, location_description, was_arrested, is_domestic, latitude, longitude
FROM {fact_events}
WHERE incident_year = 2024 AND crime_category = 'THEFT' AND latitude IS NOT NULL AND longitude IS NOT NULL
