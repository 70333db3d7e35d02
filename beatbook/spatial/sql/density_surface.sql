-- The yearly kernel density at nodes 500 feet apart.
WITH reached AS (
    SELECT year(incident_date) AS year, (x // 500 + i) * 500 AS node_x, (y // 500 + j) * 500 AS node_y,
        (node_x - x) ** 2 + (node_y - y) ** 2 AS squared
    FROM {located_incidents}, range(-3, 4) AS across (i), range(-3, 4) AS along (j)
    WHERE incident_date IS NOT NULL
)
SELECT year, node_x, node_y, count(*) AS incidents, sum(3 / pi() * (1 - squared / 1e6) ** 2) AS density
FROM reached
WHERE squared < 1e6
GROUP BY ALL
