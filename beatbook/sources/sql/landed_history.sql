-- The manifest of the monthly files before December 2025.
SELECT strftime(happened_at, 'metro/year=%Y/month=%m/metro_crime_%Y%m01.csv') AS file_key,
    date_trunc('month', happened_at)::DATE AS month_start, string_agg(DISTINCT field, ',' ORDER BY field) AS header,
    count(DISTINCT field) AS column_count, count(DISTINCT record_id) AS records,
    count(DISTINCT cell) FILTER (field = 'id' AND cell != '') AS distinct_ids,
    min(happened_at) AS first_incident, max(happened_at) AS last_incident
FROM {feed_members}
WHERE happened_at < '2025-12-01'
GROUP BY ALL
