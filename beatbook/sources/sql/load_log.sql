-- What becomes of each delivery when every path loads once.
WITH deliveries AS (
    SELECT file_path, delivered_at, name_matches, count(*) - 1 AS record_lines,
        min(line_no) FILTER ((len(cells) = len(names)) IS NOT TRUE) AS bad_line,
        list(line ORDER BY line_no) AS content
    FROM {parsed_lines}
    GROUP BY ALL
), judged AS (
    SELECT *, arg_min(content, delivered_at) FILTER (bad_line IS NULL) OVER path AS loaded_content,
        CASE WHEN NOT name_matches THEN 'IGNORED'
            WHEN delivered_at > min(delivered_at) FILTER (bad_line IS NULL) OVER path THEN 'SKIPPED'
            WHEN bad_line IS NOT NULL THEN 'ABORTED' ELSE 'LOADED' END AS status
    FROM deliveries
    WINDOW path AS (PARTITION BY file_path)
)
SELECT file_path, delivered_at, status, record_lines, if(status = 'LOADED', record_lines, 0) AS rows_loaded,
    if(status = 'ABORTED', bad_line::BIGINT, NULL) AS first_bad_line,
    if(status = 'SKIPPED', content != loaded_content, NULL) AS content_changed
FROM judged
