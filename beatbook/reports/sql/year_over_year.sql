-- Each month beside the same month a year earlier.
WITH dated AS (
    SELECT date_trunc('month', incident_date)::DATE AS month_start, community_area, crime_category
    FROM {staged} WHERE incident_date IS NOT NULL
), both_years AS (
    SELECT *, true AS is_now FROM dated
    UNION ALL SELECT (month_start + INTERVAL 1 YEAR)::DATE, community_area, crime_category, false FROM dated
)
SELECT month_start, community_area, crime_category, count(*) FILTER (is_now) AS incidents,
    count(*) FILTER (NOT is_now) AS prior_incidents, incidents - prior_incidents AS change,
    (incidents - prior_incidents) / nullif(prior_incidents, 0) AS change_rate
FROM both_years
WHERE month_start <= (SELECT max(month_start) FROM dated)
GROUP BY 1, 2, 3
