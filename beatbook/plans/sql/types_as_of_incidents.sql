-- Each staged row with its type's version then and its description now.
WITH history AS {crime_type_history}
SELECT s.id, s.incident_timestamp, s.crime_category, s.fbi_code, past.valid_from AS version_from,
    past.crime_description AS description_then, past.severity_level AS severity_then,
    present.crime_description AS description_now
FROM {staged} AS s
LEFT JOIN history AS past ON s.crime_category = past.crime_category AND s.fbi_code = past.fbi_code
    AND s.incident_timestamp >= past.valid_from AND s.incident_timestamp < ifnull(past.valid_to, 'infinity')
LEFT JOIN history AS present ON s.crime_category = present.crime_category AND s.fbi_code = present.fbi_code
    AND present.valid_to IS NULL
