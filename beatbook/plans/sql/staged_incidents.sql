-- The staged table.
SELECT id, case_number, incident_timestamp, incident_date, incident_year, crime_category, crime_description,
    location_description, was_arrested, is_domestic, police_district, ward, community_area, latitude,
    longitude, updated_on, beat, iucr, fbi_code, x_coordinate, y_coordinate
FROM {staged}
