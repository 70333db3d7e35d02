-- The raw rows of the deliveries in the relation "chosen".
WITH cells AS (
    SELECT file_path, delivered_at AS loaded_at, line_no, unnest(names) AS name,
        nullif(cells[list_position(names, name)], '') AS cell
    FROM {parsed_lines} SEMI JOIN chosen USING (file_path, delivered_at)
    WHERE NOT is_header
)
SELECT * EXCLUDE (line_no)
FROM (
    PIVOT cells ON name IN ('id', 'case_number', 'date', 'block', 'iucr', 'primary_type', 'description',
        'location_description', 'arrest', 'domestic', 'beat', 'district', 'ward', 'community_area', 'fbi_code',
        'x_coordinate', 'y_coordinate', 'year', 'updated_on', 'latitude', 'longitude')
    USING max(cell) GROUP BY file_path, loaded_at, line_no
)
