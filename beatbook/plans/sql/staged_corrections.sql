-- The corrections, staged.
WITH incident_raw AS (FROM incident_corrections)
FROM {staged}
