-- Each district's arrests beside those expected from its mix of incidents.
WITH chances AS (
    SELECT year(incident_date) AS year, police_district, was_arrested,
        avg(was_arrested::INT) OVER (PARTITION BY year(incident_date), crime_category, is_domestic IS TRUE) AS p
    FROM {current_incidents}
    WHERE COLUMNS('incident_date|police_district|crime_category|was_arrested') IS NOT NULL
)
SELECT year, police_district, count(*) AS incidents, count(*) FILTER (was_arrested) AS arrests,
    arrests / incidents AS arrest_rate, sum(p) AS expected_arrests, sqrt(sum(p * (1 - p))) AS expected_sd,
    arrests / nullif(expected_arrests, 0) AS arrest_ratio
FROM chances
GROUP BY 1, 2
