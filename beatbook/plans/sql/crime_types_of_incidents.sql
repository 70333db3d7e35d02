-- The crime type dimension of the relation "incidents".
SELECT hex(md5(crime_category || '|' || concat(fbi_code))) AS crime_type_key, crime_category,
    min(crime_description) AS crime_description, fbi_code, count(*) AS total_incidents,
    min(incident_date) AS first_seen_date, max(incident_date) AS last_seen_date,
    bool_or(violent) IS TRUE AS is_violent_crime, bool_or(property) IS TRUE AS is_property_crime,
    ifnull(min(severity), 'LOW') AS severity_level
FROM incidents LEFT JOIN {offense_classes} ON upper(crime_category) = listed
GROUP BY crime_category, fbi_code
