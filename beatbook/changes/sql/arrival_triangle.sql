-- Incidents by their month and by how many months later they first arrived.
WITH counts AS (
    SELECT date_trunc('month', first_incident_date)::DATE AS month_start,
        date_diff('month', first_incident_date, first_loaded_at::DATE) AS lag_months, count(*) AS incidents
    FROM {stable_keys}
    WHERE first_incident_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(incidents) OVER (PARTITION BY month_start ORDER BY lag_months))::BIGINT AS cumulative,
    cumulative / sum(incidents) OVER (PARTITION BY month_start) AS completeness, lag_months > 1 AS missed_by_window
FROM counts
