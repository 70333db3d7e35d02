-- Every raw field in every load.
WITH counts AS (
    SELECT loaded_at, column_name, text, count(*) AS n
    FROM incident_raw UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (loaded_at))))
    GROUP BY ALL
), loads AS (
    SELECT loaded_at, column_name, sum(n)::BIGINT AS total_rows, max(if(text IS NULL, n, 0)) AS "nulls",
        max(if(text = '', n, 0)) AS empties, count(*) FILTER (text != '') AS distinct_values,
        max(length(nullif(text, ''))) AS max_length,
        first(text ORDER BY n DESC, text) FILTER (text != '') AS top_value, max(n) FILTER (text != '') AS top_count,
        sum(if(text != '', 0, n)) / sum(n) AS gap_rate
    FROM counts
    GROUP BY ALL
)
SELECT *, lag(gap_rate) OVER (PARTITION BY column_name ORDER BY loaded_at) AS previous_gap_rate FROM loads
