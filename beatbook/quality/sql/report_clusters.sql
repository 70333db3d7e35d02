-- Each incident's cluster, from everything it can reach.
WITH RECURSIVE incidents AS {current_incidents},
links AS (
    SELECT a.id AS near, b.id AS far FROM incidents AS a JOIN incidents AS b USING (case_number)
    UNION SELECT a.id, b.id FROM incidents AS a JOIN incidents AS b USING (block, incident_timestamp, iucr)
), reach (origin, id) AS (
    SELECT id, id FROM incidents UNION SELECT origin, far FROM reach JOIN links ON id = near
)
SELECT origin AS id, min(incidents.id) AS cluster_id, count(*) AS cluster_size,
    count(DISTINCT case_number) AS cluster_cases, min(incident_timestamp) AS cluster_started_at
FROM reach JOIN incidents USING (id)
GROUP BY origin
