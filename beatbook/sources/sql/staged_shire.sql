-- The shire force's staged table.
WITH flat AS (
    SELECT report_id, outcomes, report_month, category, neighbourhood, location.* FROM shire_reports
), tidy AS (
    SELECT report_id, ifnull(len(outcomes), 0) AS outcome_count,
        nullif(trim(COLUMNS('report_month|category|neighbourhood|street'), ' '), ''),
        try_cast(regexp_extract(COLUMNS('itude'), '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE)
    FROM flat
), steps AS (
    SELECT report_id, nullif(trim(COLUMNS('outcome'), ' '), '')
    FROM (SELECT report_id, unnest(outcomes, recursive := true) FROM flat)
), endings AS (
    SELECT report_id, bool_or(outcome = 'arrest') IS TRUE AS was_arrested,
        first(outcome ORDER BY outcome_month DESC, outcome) FILTER (outcome IS NOT NULL
            AND regexp_full_match(outcome_month, '\d{4}-(0[1-9]|1[0-2])') AND outcome_month > '0001') AS last_outcome
    FROM steps
    GROUP BY ALL
)
SELECT report_id,
    CASE WHEN regexp_full_match(report_month, '\d{4}-\d\d') AND report_month > '0001'
        THEN try_cast(report_month || '-01' AS DATE) END AS month_start,
    upper(category) AS offense_text, neighbourhood, street,
    if(isfinite(latitude) AND isfinite(longitude), latitude, NULL) AS latitude,
    if(isfinite(latitude) AND isfinite(longitude), longitude, NULL) AS longitude,
    outcome_count, last_outcome, was_arrested
FROM tidy LEFT JOIN endings USING (report_id)
