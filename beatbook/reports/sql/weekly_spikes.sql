-- Weeks far above the eight before them.
WITH weeks AS (
    SELECT date_trunc('week', incident_date)::DATE AS week_start, police_district, crime_category, count(*) AS incidents
    FROM {staged}
    WHERE incident_date IS NOT NULL AND police_district IS NOT NULL AND crime_category IS NOT NULL
    GROUP BY ALL
), baselines AS (
    SELECT now.*, ifnull(sum(past.incidents), 0) AS total, ifnull(sum(past.incidents * past.incidents), 0) AS squares
    FROM weeks AS now
    LEFT JOIN weeks AS past ON now.police_district = past.police_district AND now.crime_category = past.crime_category
        AND now.week_start - past.week_start BETWEEN 7 AND 56
    GROUP BY ALL
)
SELECT * EXCLUDE (total, squares), total / 8 AS baseline_mean, sqrt(8 * squares - total * total) / 8 AS baseline_sd
FROM baselines
WHERE week_start - 56 >= (SELECT min(date) FROM {calendar})
    AND incidents >= 3 AND incidents > baseline_mean + 3 * baseline_sd
