-- The staged rows, each with its raw row as the struct "raw".
WITH doubled AS (SELECT *, incident_raw AS raw FROM incident_raw), incident_raw AS (FROM doubled)
FROM {staged}
