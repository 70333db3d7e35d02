-- How few blocks hold each category's incidents.
WITH counts AS (
    SELECT year(incident_date) AS year, crime_category, upper(trim(block, ' ')) AS block, count(*) AS n
    FROM {current_incidents}
    WHERE COLUMNS('block|crime_category|incident_date') IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER downwards AS place, sum(n) OVER downwards AS so_far,
        sum(n) OVER whole AS total, count(*) OVER whole AS size
    FROM counts
    WINDOW whole AS (PARTITION BY year, crime_category),
        downwards AS (PARTITION BY year, crime_category ORDER BY n DESC, block)
)
SELECT year, crime_category, sum(n)::BIGINT AS incidents, count(*) AS blocks,
    min(place) FILTER (4 * so_far >= total) AS blocks_for_quarter,
    min(place) FILTER (2 * so_far >= total) AS blocks_for_half, arg_min(block, place) AS top_block,
    max(n) AS top_block_incidents, sum(n * (size + 1 - 2 * place)) / (count(*) * sum(n)) AS gini
FROM ranked
GROUP BY ALL
