-- Unconvertible raw values by load and column.
WITH failing AS (
    SELECT loaded_at, if(incident_timestamp IS NULL, raw.date, NULL) AS date,
        if(incident_year IS NULL, raw.year, NULL) AS year, if(was_arrested IS NULL, raw.arrest, NULL) AS arrest,
        if(is_domestic IS NULL, raw.domestic, NULL) AS domestic,
        if(police_district IS NULL, raw.district, NULL) AS district, if(ward IS NULL, raw.ward, NULL) AS ward,
        if(community_area IS NULL, raw.community_area, NULL) AS community_area,
        if(beat IS NULL, raw.beat, NULL) AS beat, if(latitude IS NULL, raw.latitude, NULL) AS latitude,
        if(longitude IS NULL, raw.longitude, NULL) AS longitude,
        if(x_coordinate IS NULL, raw.x_coordinate, NULL) AS x_coordinate,
        if(y_coordinate IS NULL, raw.y_coordinate, NULL) AS y_coordinate,
        if(updated_on IS NULL, raw.updated_on, NULL) AS updated_on
    FROM {staged_beside_raw}
)
SELECT loaded_at, column_name, count(*) AS failures, count(DISTINCT text) AS distinct_values, min(text) AS example
FROM (UNPIVOT failing ON COLUMNS(* EXCLUDE (loaded_at)) INTO NAME column_name VALUE text)
WHERE text != ''
GROUP BY ALL
