-- Values of the corrections that the dimensions lack.
WITH fetched AS {staged_corrections}, orphans AS (
    SELECT 'date' AS dimension, incident_date::VARCHAR AS missing_value, id, loaded_at
    FROM fetched ANTI JOIN {calendar} ON incident_date = date
    UNION ALL
    SELECT 'location', police_district || '|' || community_area || '|' || ward, id, loaded_at
    FROM fetched ANTI JOIN {locations} USING (police_district, community_area, ward)
    UNION ALL
    SELECT 'crime_type', crime_category || '|' || fbi_code, id, loaded_at
    FROM fetched ANTI JOIN {crime_types} USING (crime_category, fbi_code)
)
SELECT dimension, missing_value, count(*) AS orphan_rows, count(DISTINCT id) AS orphan_ids,
    min(loaded_at) AS first_loaded_at
FROM orphans
WHERE missing_value IS NOT NULL
GROUP BY ALL
