-- The type 2 history of the relation "sightings", which holds the dimension once per run.
WITH changes AS (
    SELECT *, (crime_description, severity_level, is_violent_crime, is_property_crime) AS checked
    FROM sightings
    QUALIFY crime_type_key IS NULL
        OR checked IS DISTINCT FROM lag(checked) OVER (PARTITION BY crime_type_key ORDER BY run_at)
)
SELECT * EXCLUDE (run_at, checked), md5(concat(crime_type_key, '|', run_at)) AS scd_id,
    run_at AS updated_at, run_at AS valid_from,
    CASE WHEN crime_type_key IS NOT NULL
        THEN lead(run_at) OVER (PARTITION BY crime_type_key ORDER BY run_at) END AS valid_to
FROM changes
