-- The rows of the relation "loaded" that have an id, ranked within it. Rank 1 wins.
SELECT *, count(*) OVER (PARTITION BY id) AS versions,
    row_number() OVER (PARTITION BY id ORDER BY updated_on DESC, loaded_at DESC, case_number DESC,
        incident_timestamp DESC, incident_year DESC, crime_category DESC, crime_description DESC,
        location_description DESC, was_arrested DESC, is_domestic DESC, police_district DESC, ward DESC,
        community_area DESC, latitude DESC, longitude DESC, beat DESC, iucr DESC, fbi_code DESC,
        x_coordinate DESC, y_coordinate DESC, block DESC) AS rank
FROM loaded
WHERE id IS NOT NULL
