-- The daily mart of the relation "incidents", with each group's last load.
SELECT strftime(incident_date, '%Y%m%d')::BIGINT AS date_key, incident_date AS date,
    year(incident_date) AS year, month(incident_date) AS month,
    strftime(incident_date, '%Y-Q') || quarter(incident_date) AS year_quarter,
    l.police_district, l.community_area, l.ward, t.crime_type_key, min(t.crime_category) AS crime_category,
    arg_min(t.severity_level, t.crime_category) AS severity_level, count(*) AS total_incidents,
    if(arg_min(is_violent_crime, t.crime_category), count(*), 0) AS violent_incidents,
    if(arg_min(is_property_crime, t.crime_category), count(*), 0) AS property_incidents,
    count(*) FILTER (was_arrested) AS arrests,
    count(*) FILTER (is_domestic) AS domestic_incidents,
    (arg_min(is_violent_crime, t.crime_category) IS TRUE)::DOUBLE AS violent_incident_rate,
    avg((was_arrested IS TRUE)::INT) AS arrest_rate, max(loaded_at) AS last_loaded_at
FROM incidents
LEFT JOIN {locations_of_incidents} AS l USING (police_district, community_area, ward)
LEFT JOIN {crime_types_of_incidents} AS t USING (crime_category, fbi_code)
GROUP BY ALL
