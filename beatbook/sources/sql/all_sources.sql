-- The incidents of all three forces in common columns.
WITH neighbours AS (
    SELECT 'harbor' AS source, complaint_no AS id, incident_date, 'day' AS date_precision,
        precinct::VARCHAR AS area, offense_text, was_arrested, latitude, longitude
    FROM {staged_harbor}
    UNION ALL
    SELECT 'shire', report_id, month_start, 'month', neighbourhood, offense_text, was_arrested, latitude, longitude
    FROM {staged_shire}
)
SELECT source, id::VARCHAR AS source_id, incident_date, date_precision, area, (
        SELECT min(crime_category) FROM offense_crosswalk AS c
        WHERE source_name = source AND upper(trim(c.offense_text, ' ')) = neighbours.offense_text
    ) AS crime_category, was_arrested, latitude, longitude
FROM neighbours
UNION ALL
SELECT 'metro', id, incident_date, 'day', police_district::VARCHAR, upper(trim(crime_category, ' ')),
    was_arrested, latitude, longitude
FROM {staged}
