-- Severity-weighted incidents per resident.
WITH dated AS (
    SELECT year(incident_date) AS year, community_area::VARCHAR AS community_area,
        CASE severity WHEN 'CRITICAL' THEN 8 WHEN 'HIGH' THEN 4 WHEN 'MEDIUM' THEN 2 ELSE 1 END AS weight
    FROM {current_incidents} LEFT JOIN {offense_classes} ON upper(crime_category) = listed
    WHERE incident_date IS NOT NULL
), areas AS (
    SELECT year, community_area, area_name, residents, count(weight) AS incidents, ifnull(sum(weight), 0)::BIGINT AS harm
    FROM community_areas CROSS JOIN (SELECT DISTINCT year FROM dated) LEFT JOIN dated USING (year, community_area)
    GROUP BY ALL
)
SELECT *, if(residents > 0, 1000 * harm / residents, NULL) AS harm_per_1000,
    if(residents > 0, rank() OVER (PARTITION BY year ORDER BY harm_per_1000 DESC NULLS LAST), NULL) AS risk_rank
FROM areas
