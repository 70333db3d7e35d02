-- How often each field has each JSON type, per month.
WITH members AS (
    SELECT *, date_trunc('month', happened_at)::DATE AS month_start,
        count(DISTINCT record_id) OVER (PARTITION BY month_start) AS payloads
    FROM {feed_members}
)
SELECT month_start, field,
    CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(type) END AS json_type,
    count(*) AS records, count(*) / max(payloads) AS share
FROM members
WHERE field IS NOT NULL
GROUP BY ALL
