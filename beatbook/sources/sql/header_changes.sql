-- Each well-formed header beside the one before it in its folder.
WITH headers AS (
    SELECT file_path, delivered_at, names, lag(names) OVER (
        PARTITION BY regexp_replace(file_path, '[^/]*$', '') ORDER BY delivered_at, file_path) AS earlier
    FROM {parsed_lines}
    WHERE is_header AND name_matches AND names IS NOT NULL
)
SELECT file_path, delivered_at, len(names) AS column_count,
    CASE WHEN earlier IS NOT NULL THEN
        concat(array_to_string(list_sort(list_distinct([n FOR n IN names IF n NOT IN earlier])), ',')) END AS added,
    CASE WHEN earlier IS NOT NULL THEN
        concat(array_to_string(list_sort(list_distinct([n FOR n IN earlier IF n NOT IN names])), ',')) END AS dropped,
    len(list_distinct([n FOR n IN earlier IF list_position(names, n) != list_position(earlier, n)])) AS moved_columns,
    names = earlier AS same_header,
    concat(array_to_string([n FOR n IN ['arrest', 'beat', 'block', 'case_number', 'community_area', 'date',
        'description', 'district', 'domestic', 'fbi_code', 'id', 'iucr', 'latitude', 'location_description',
        'longitude', 'primary_type', 'updated_on', 'ward', 'x_coordinate', 'y_coordinate', 'year']
        IF n NOT IN names], ',')) AS missing
FROM headers
