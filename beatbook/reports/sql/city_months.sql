-- The three forces by month and category.
WITH months AS (
    SELECT source, date_trunc('month', incident_date)::DATE AS month_start, crime_category, count(*) AS incidents,
        avg(was_arrested::INT) AS arrest_rate
    FROM {all_sources} WHERE incident_date IS NOT NULL GROUP BY ALL
)
SELECT source, month_start, crime_category, incidents,
    incidents / sum(incidents) OVER (PARTITION BY source, month_start) AS share_of_month, arrest_rate,
    incidents * count(DISTINCT month_start) OVER (PARTITION BY source)
        / sum(incidents) OVER (PARTITION BY source, crime_category) AS level_index
FROM months
