-- The harbor force's staged table.
WITH tidy AS (
    SELECT complaint_no, precinct, lat, lon, isfinite(lat) AND isfinite(lon) AND (lat, lon) != (0, 0) AS has_point,
        nullif(nullif(trim(COLUMNS('from_time|offense_text|arrest_made'), ' '), ''), '(null)'),
        try_strptime(regexp_extract(replace(COLUMNS('_date'), '/0000', ''), '^ *(\d\d/\d\d/\d{4}) *$', 1),
            '%m/%d/%Y')::DATE
    FROM harbor_complaints
), typed AS (
    SELECT complaint_no, report_date,
        CASE upper(arrest_made) WHEN 'Y' THEN true WHEN 'N' THEN false END AS was_arrested,
        from_date AS incident_date,
        from_date + try_cast(regexp_extract(from_time, '^(([01]\d|2[0-3]):[0-5]\d:[0-5]\d|24:00:00)$') AS INTERVAL)
            AS incident_timestamp,
        upper(offense_text) AS offense_text, precinct::BIGINT AS precinct,
        if(has_point, lat, NULL) AS latitude, if(has_point, lon, NULL) AS longitude
    FROM tidy
)
SELECT DISTINCT ON (complaint_no) * FROM typed ORDER BY ALL DESC NULLS LAST
