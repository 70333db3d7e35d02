-- The raw table when each path holds its latest well-formed delivery.
WITH well_formed AS (
    SELECT file_path, delivered_at FROM {parsed_lines} WHERE name_matches
    GROUP BY ALL HAVING bool_and((len(cells) = len(names)) IS TRUE)
), chosen AS (
    SELECT file_path, max(delivered_at) AS delivered_at FROM well_formed GROUP BY ALL
)
FROM {rows_of_deliveries}
