-- The daily mart once the landed month has joined the raw rows.
WITH enlarged AS (FROM incident_raw UNION ALL BY NAME SELECT * EXCLUDE (file_key, header, location) FROM {landed_month}),
    incident_raw AS (FROM enlarged)
FROM {daily_mart}
