-- The raw rows, renamed and typed. Columns that are not source fields pass through.
WITH spelled AS (
    SELECT * EXCLUDE (id, case_number, block, iucr, primary_type, description, location_description, fbi_code,
            date, updated_on, arrest, domestic,
            year, district, ward, community_area, beat, x_coordinate, y_coordinate, latitude, longitude),
        nullif(COLUMNS('^(id|case_number|block|iucr|primary_type|(location_)?description|fbi_code)$'), ''),
        regexp_extract(COLUMNS('^(date|updated_on)$'),
            '^ *(\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?) *$', 1),
        lower(trim(COLUMNS('^(arrest|domestic)$'), ' ')),
        regexp_extract(COLUMNS('^(year|district|ward|community_area|beat|[xy]_coordinate|latitude|longitude)$'),
            '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1)
    FROM incident_raw
), typed AS (
    SELECT * EXCLUDE (date, updated_on, arrest, domestic,
            year, district, ward, community_area, beat, x_coordinate, y_coordinate, latitude, longitude),
        try_cast(regexp_replace(COLUMNS('^(date|updated_on)$'), '^0000.*', '') AS TIMESTAMP),
        list_position(['true', 't', 'yes', 'y', '1', 'false', 'f', 'no', 'n', '0'],
            COLUMNS('^(arrest|domestic)$')) <= 5,
        try_cast(try_cast(COLUMNS('^(year|district|ward|community_area|beat|[xy]_coordinate)$')
            AS DECIMAL(38, 0)) AS BIGINT),
        nullif(nullif(try_cast(COLUMNS('^(latitude|longitude)$') AS DOUBLE), 'inf'), '-inf')
    FROM spelled
)
SELECT * RENAME (date AS incident_timestamp, year AS incident_year, primary_type AS crime_category,
        description AS crime_description, arrest AS was_arrested, domestic AS is_domestic,
        district AS police_district),
    date::DATE AS incident_date
FROM typed
