-- Each id's key, in order of first arrival.
WITH first_rows AS (
    FROM {staged_loads} WHERE id IS NOT NULL QUALIFY loaded_at = min(loaded_at) OVER (PARTITION BY id)
)
SELECT row_number() OVER (ORDER BY loaded_at, min(incident_date), id) AS incident_key, id,
    loaded_at AS first_loaded_at, min(incident_date) AS first_incident_date
FROM first_rows
GROUP BY id, loaded_at
