-- Each incident's forerunners, from all pairs of incidents up to a week apart.
WITH points AS (FROM {located_incidents} WHERE incident_timestamp IS NOT NULL AND crime_category IS NOT NULL),
pairs AS (
    SELECT a.id, b.incident_timestamp AS earlier_at,
        (a.x::HUGEINT - b.x) ** 2 + (a.y::HUGEINT - b.y) ** 2 AS squared
    FROM (FROM points, range(8) AS back (days)) AS a
    JOIN points AS b ON a.crime_category = b.crime_category AND a.incident_date - days::INT = b.incident_date
    WHERE squared <= 250000 AND earlier_at < a.incident_timestamp
        AND earlier_at >= a.incident_timestamp - INTERVAL 168 HOURS
)
SELECT id, crime_category, incident_timestamp, count(squared) AS forerunners,
    count(*) FILTER (squared = 0) AS same_point, max(earlier_at) AS last_forerunner_at
FROM points LEFT JOIN pairs USING (id)
GROUP BY ALL
