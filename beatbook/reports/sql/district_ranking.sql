-- Each year's districts by incidents and by arrest rate.
WITH districts AS (
    SELECT year, police_district, sum(COLUMNS('^(total_incidents|arrests)$'))::BIGINT
    FROM {yearly_mart}
    WHERE year IS NOT NULL AND police_district IS NOT NULL
    GROUP BY ALL
)
SELECT d.*, d.arrests / d.total_incidents AS arrest_rate, max(d.total_incidents) / sum(o.total_incidents) AS share_of_year,
    1 + count(*) FILTER (o.total_incidents > d.total_incidents) AS incident_rank,
    1 + count(*) FILTER (o.arrests * d.total_incidents > d.arrests * o.total_incidents) AS arrest_rate_rank
FROM districts AS d JOIN districts AS o ON d.year = o.year
GROUP BY ALL
