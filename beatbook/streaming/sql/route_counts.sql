-- Each load's rows by where they fall against its monthly window.
SELECT loaded_at,
    CASE WHEN incident_date IS NULL THEN 'UNDATED'
        WHEN incident_date < date_trunc('month', loaded_at) - INTERVAL 1 MONTH THEN 'LATE'
        WHEN incident_date >= date_trunc('month', loaded_at) THEN 'EARLY' ELSE 'ON_TIME' END AS route,
    count(*) AS row_count, count(DISTINCT date_trunc('month', incident_date)) AS months_touched,
    min(incident_date) AS oldest_date, max(incident_date) AS newest_date
FROM {staged_loads}
GROUP BY ALL
