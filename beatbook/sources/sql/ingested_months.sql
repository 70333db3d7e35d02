-- Every force's months before December 2025, as landed and as loaded.
WITH neighbours AS (
    SELECT 'harbor' AS source, complaint_no AS id, lat IS NOT NULL AS has_latitude,
        'arrest_made,complaint_no,from_date,from_time,lat,lon,offense_text,precinct,report_date' AS header,
        try_strptime(regexp_extract(replace(from_date, '/0000', ''), '^ *(\d\d/\d\d/\d{4}) *$', 1), '%m/%d/%Y') AS day
    FROM harbor_complaints
    UNION ALL
    SELECT 'shire', report_id, location.latitude != '', 'category,location,neighbourhood,outcomes,report_id,report_month',
        try_strptime(regexp_extract(replace(report_month, '0000-', ''), '^ *(\d{4}-\d\d) *$', 1), '%Y-%m')
    FROM shire_reports
), months AS (
    SELECT source, date_trunc('month', day)::DATE AS month_start, header, count(*) AS records,
        count(DISTINCT id) AS distinct_ids, count(*) FILTER (has_latitude) AS with_latitude
    FROM neighbours
    GROUP BY ALL
    UNION ALL
    SELECT 'metro', date_trunc('month', happened_at)::DATE, string_agg(DISTINCT field, ',' ORDER BY field),
        count(DISTINCT record_id), count(DISTINCT cell) FILTER (field = 'id' AND cell != ''),
        count(*) FILTER (field = 'latitude' AND cell != '')
    FROM {feed_members}
    GROUP BY ALL
)
SELECT source, month_start,
    source || strftime(month_start, '/year=%Y/month=%m/') || source || strftime(month_start, '_crime_%Y%m01.csv')
        AS file_key,
    header, records, records AS rows_loaded, distinct_ids, with_latitude
FROM months
WHERE month_start < '2025-12-01'
