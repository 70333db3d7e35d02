-- The Kaplan-Meier share of the shire force's reports with an arrest, by months since the report.
WITH reports AS (
    SELECT report_id, offense_text, month_start, max(month_start) OVER () AS last_month
    FROM {staged_shire} WHERE month_start IS NOT NULL
), arrests AS (
    SELECT report_id,
        try_cast(regexp_extract(outcome_month, '^ *(\d{4}-\d\d) *$', 1) || '-01' AS DATE) AS arrest_month
    FROM (SELECT report_id, unnest(outcomes, recursive := true) FROM shire_reports)
    WHERE trim(outcome, ' ') = 'arrest'
), waits AS (
    SELECT offense_text, count(arrest_month) > 0 AS is_arrest,
        date_diff('month', month_start, ifnull(min(arrest_month), last_month)) AS months
    FROM reports LEFT JOIN arrests
        ON arrests.report_id = reports.report_id AND arrest_month BETWEEN month_start AND last_month
    GROUP BY reports.report_id, offense_text, month_start, last_month
), exits AS (
    SELECT offense_text, months,
        (sum(count(*)) OVER (PARTITION BY offense_text ORDER BY months DESC))::BIGINT AS waiting,
        count(*) FILTER (is_arrest) AS arrests
    FROM waits GROUP BY offense_text, months
)
SELECT *, 1 - product(1 - arrests / waiting) OVER (PARTITION BY offense_text ORDER BY months) AS arrested_share
FROM exits
