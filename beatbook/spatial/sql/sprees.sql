-- Runs of at least three incidents on a block.
WITH incidents AS (
    SELECT * REPLACE (upper(trim(block, ' ')) AS block) FROM {current_incidents}
    WHERE COLUMNS('block|crime_category|incident_timestamp') IS NOT NULL
), gaps AS (
    SELECT *, incident_timestamp - INTERVAL 72 HOURS
        > lag(incident_timestamp) OVER (PARTITION BY block, crime_category ORDER BY incident_timestamp) AS breaks
    FROM incidents
), runs AS (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY block, crime_category ORDER BY incident_timestamp) AS run
    FROM gaps
)
SELECT block, crime_category, min(incident_timestamp) AS started_at, max(incident_timestamp) AS ended_at,
    count(*) AS incidents, count(DISTINCT case_number) AS cases, count(*) FILTER (was_arrested) AS arrests
FROM runs
GROUP BY block, crime_category, run
HAVING count(*) >= 3
