-- Sliding days with at least three violent incidents on a beat.
SELECT beat, incident_date + to_hours(6 * (hour(incident_timestamp) // 6 - steps)) AS window_start,
    window_start + INTERVAL 24 HOURS AS window_end, count(DISTINCT id) AS incidents,
    min(incident_timestamp) AS first_at, max(incident_timestamp) AS last_at
FROM {staged} JOIN {offense_classes} ON upper(crime_category) = listed AND violent, range(4) AS back (steps)
WHERE id IS NOT NULL AND beat IS NOT NULL AND incident_timestamp IS NOT NULL
GROUP BY 1, 2
HAVING incidents >= 3
