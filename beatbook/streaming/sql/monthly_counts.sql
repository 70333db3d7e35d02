-- Each id counted once, under its winning row of all loads.
WITH loaded AS {staged_loads}
SELECT date_trunc('month', incident_date)::DATE AS month_start, police_district, crime_category,
    count(*) AS incidents, count(*) FILTER (was_arrested) AS arrests
FROM {ranked_versions}
WHERE rank = 1
GROUP BY ALL
