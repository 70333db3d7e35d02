-- Days far from the median of the nearest non-empty same weekdays, and days that are implausibly empty.
WITH counts AS (
    SELECT source, incident_date AS date, count(*) AS incidents
    FROM {all_sources} WHERE source != 'shire' AND incident_date IS NOT NULL GROUP BY ALL
), levelled AS (
    SELECT *, median(incidents) OVER (
        PARTITION BY source, dayofweek(date) ORDER BY date ROWS BETWEEN 4 PRECEDING AND 4 FOLLOWING
    ) AS usual
    FROM counts
), days AS (
    SELECT *, 16 * greatest(median(square) OVER (PARTITION BY source) / 0.4549, 1) AS bound
    FROM (SELECT *, (incidents - usual) * (incidents - usual) / usual AS square FROM levelled)
), calendar AS (
    SELECT source,
        unnest(generate_series(min(date), (SELECT max(date) FROM days WHERE square <= bound), INTERVAL 1 DAY))::DATE AS date
    FROM days WHERE square <= bound GROUP BY source
)
SELECT source, date, incidents, usual, if(incidents < usual, 'THIN', 'SURGE') AS finding FROM days WHERE square > bound
UNION ALL
SELECT day.source, day.date, 0, usual, 'MISSING'
FROM calendar AS day
ASOF JOIN days AS seen ON day.source = seen.source AND dayofweek(day.date) = dayofweek(seen.date) AND day.date >= seen.date
WHERE day.date > seen.date AND 2 * usual > bound
