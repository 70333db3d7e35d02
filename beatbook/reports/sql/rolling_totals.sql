-- Each district's gapless daily series.
WITH counts AS (
    SELECT incident_date AS date, police_district, count(*) AS n
    FROM {staged} WHERE incident_date IS NOT NULL AND police_district IS NOT NULL GROUP BY ALL
), series AS (
    SELECT date, police_district, ifnull(n, 0) AS incidents
    FROM (SELECT date FROM {calendar}) CROSS JOIN (SELECT DISTINCT police_district FROM counts)
    LEFT JOIN counts USING (date, police_district)
)
SELECT *, (sum(incidents) OVER (by_date ROWS 6 PRECEDING))::BIGINT AS sum_7d,
    (sum(incidents) OVER (by_date ROWS 27 PRECEDING))::BIGINT AS sum_28d,
    (sum(incidents) OVER (by_date ROWS 55 PRECEDING))::BIGINT - sum_28d AS prior_28d,
    (sum_28d - prior_28d) / nullif(prior_28d, 0) AS change_28d,
    (sum(incidents) OVER (PARTITION BY police_district, year(date) ORDER BY date))::BIGINT AS year_to_date
FROM series
WINDOW by_date AS (PARTITION BY police_district ORDER BY date)
