-- The crime type dimension as each New Year's snapshot saw it.
WITH runs AS (SELECT make_timestamp(year, 1, 1, 0, 0, 0) AS run_at FROM range(2022, 2027) AS years (year))
SELECT hex(md5(crime_category || '|' || concat(fbi_code))) AS crime_type_key, crime_category,
    min(crime_description) AS crime_description, fbi_code, count(*) AS total_incidents,
    min(incident_date) AS first_seen_date, max(incident_date) AS last_seen_date,
    bool_or(violent) IS TRUE AS is_violent_crime, bool_or(property) IS TRUE AS is_property_crime,
    ifnull(min(severity), 'LOW') AS severity_level, run_at
FROM {staged}
JOIN runs ON loaded_at < run_at
LEFT JOIN {offense_classes} ON upper(crime_category) = listed
GROUP BY crime_category, fbi_code, run_at
