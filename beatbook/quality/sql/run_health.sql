-- Builds per model and month.
WITH runs AS (
    SELECT *, (epoch_us(run_finished_at) - epoch_us(run_started_at)) / 1e6 AS seconds,
        CASE WHEN run_finished_at IS NULL THEN 'unfinished'
            WHEN run_started_at < max(run_started_at) OVER (PARTITION BY model_name, run_finished_at) THEN 'swept'
            ELSE 'clean' END AS kind
    FROM (SELECT DISTINCT * FROM run_audit)
)
SELECT model_name, date_trunc('month', run_started_at)::DATE AS month_start, count(*) AS runs,
    count(*) FILTER (kind = 'unfinished') AS unfinished, count(*) FILTER (kind = 'swept') AS swept,
    count(*) FILTER (kind = 'clean') AS clean_runs, median(seconds) FILTER (kind = 'clean') AS median_seconds,
    quantile_cont(seconds, 0.95) FILTER (kind = 'clean') AS p95_seconds,
    max(seconds) FILTER (kind = 'clean') AS max_seconds
FROM runs
GROUP BY ALL
