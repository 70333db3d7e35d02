-- The rows that fail the staged table's not-null tests.
WITH checked AS {staged_beside_raw}, failing AS (
    SELECT 'id' AS column_name, raw.id AS raw_value, * FROM checked WHERE id IS NULL
    UNION ALL SELECT 'incident_timestamp', raw.date, * FROM checked WHERE incident_timestamp IS NULL
    UNION ALL SELECT 'crime_category', raw.primary_type, * FROM checked WHERE crime_category IS NULL
)
SELECT column_name, if(raw_value IS NULL, 'missing', if(raw_value = '', 'empty', 'unconvertible')) AS cause,
    raw_value, id, case_number, loaded_at
FROM failing
