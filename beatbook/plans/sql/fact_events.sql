-- The fact table.
SELECT row_number() OVER (ORDER BY incident_date, id, crime_category, incident_year, location_key,
        crime_type_key, fbi_code, s.location_description, was_arrested, is_domestic, latitude, longitude
    ) AS crime_event_key,
    id, incident_date, incident_year, date_key, location_key, crime_type_key, crime_category, fbi_code,
    s.location_description, 1::BIGINT AS incident_count, was_arrested, is_domestic, latitude, longitude
FROM {staged} AS s
LEFT JOIN {calendar} ON incident_date = date
LEFT JOIN {locations} USING (police_district, community_area, ward)
LEFT JOIN {crime_types} USING (crime_category, fbi_code)
