-- Incidents in each hour of the week, per district and severity.
WITH counts AS (
    SELECT police_district, ifnull(severity, 'LOW') AS severity_level, dayofweek(incident_date) + 1 AS day_of_week_us,
        hour(incident_timestamp) AS hour, count(*) AS n
    FROM {staged} LEFT JOIN {offense_classes} ON upper(crime_category) = listed
    WHERE incident_timestamp IS NOT NULL AND police_district IS NOT NULL
    GROUP BY ALL
)
SELECT police_district, severity_level, day_of_week_us, hour, ifnull(n, 0) AS incidents,
    incidents / sum(n) OVER (PARTITION BY police_district, severity_level) AS weekly_share,
    incidents / days AS per_day
FROM (SELECT DISTINCT police_district, severity_level FROM counts)
CROSS JOIN range(1, 8) AS weekdays (day_of_week_us)
CROSS JOIN range(24) AS hours (hour)
LEFT JOIN counts USING (police_district, severity_level, day_of_week_us, hour)
LEFT JOIN (SELECT day_of_week_us, count(*) AS days FROM {calendar} GROUP BY ALL) USING (day_of_week_us)
