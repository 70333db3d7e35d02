-- The file for November 2025, as it reads back.
WITH members AS (FROM {feed_members} WHERE happened_at >= '2025-11-01' AND happened_at < '2025-12-01')
SELECT 'metro/metro_crime_20251101.csv' AS file_key,
    (SELECT string_agg(DISTINCT field, ',' ORDER BY field) FROM members) AS header, * EXCLUDE (record_id)
FROM (
    PIVOT members ON field IN ('id', 'case_number', 'date', 'block', 'iucr', 'primary_type', 'description',
        'location_description', 'arrest', 'domestic', 'beat', 'district', 'ward', 'community_area', 'fbi_code',
        'x_coordinate', 'y_coordinate', 'year', 'updated_on', 'latitude', 'longitude', 'location')
    USING max(nullif(cell, '')) GROUP BY record_id
)
