-- Which missing values lie behind the fact's null keys, per month.
WITH causes AS (
    SELECT date_trunc('month', incident_date)::DATE AS month_start,
        count(*) OVER (PARTITION BY month_start) AS month_rows,
        if(incident_date IS NULL, 'incident_date', '') AS date_key,
        concat_ws(',', if(police_district IS NULL, 'police_district', NULL),
            if(community_area IS NULL, 'community_area', NULL), if(ward IS NULL, 'ward', NULL)) AS location_key,
        concat_ws(',', if(crime_category IS NULL, 'crime_category', NULL), if(fbi_code IS NULL, 'fbi_code', NULL))
            AS crime_type_key
    FROM {staged}
)
SELECT month_start, key_name, null_columns, count(*) AS incidents, count(*) / max(month_rows) AS share
FROM (UNPIVOT causes ON COLUMNS('_key') INTO NAME key_name VALUE null_columns)
WHERE null_columns != ''
GROUP BY ALL
