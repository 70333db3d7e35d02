-- Each archived line with its cells, which are null if it is not one CSV record, and its header's cells.
WITH split AS (
    SELECT *, regexp_full_match(file_path, '.*metro_crime_.*\.csv') AS name_matches,
        CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",\r\n]*),)+') THEN [
            if(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell)
            FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1)
        ] END AS cells
    FROM landed_lines
)
SELECT *, first(cells) OVER delivery AS names, row_number() OVER delivery = 1 AS is_header
FROM split
WINDOW delivery AS (PARTITION BY file_path, delivered_at ORDER BY line_no)
