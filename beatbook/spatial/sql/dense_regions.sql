-- Each dense cell with all the dense cells it can reach.
WITH RECURSIVE cells AS (
    SELECT year(incident_date) AS year, floor(x / 660)::BIGINT AS cell_x, floor(y / 660)::BIGINT AS cell_y,
        count(*) AS incidents
    FROM {located_incidents} WHERE incident_date IS NOT NULL GROUP BY ALL
), dense AS (
    SELECT *, row_number() OVER (ORDER BY year, cell_x, cell_y) AS node FROM cells
    QUALIFY 2 * incidents * count(*) OVER (PARTITION BY year) >= 3 * sum(incidents) OVER (PARTITION BY year)
), links AS (
    SELECT a.node AS near, b.node AS far
    FROM (FROM dense, range(-1, 2) AS across (i), range(-1, 2) AS along (j)) AS a
    JOIN dense AS b ON a.year = b.year AND a.cell_x + i = b.cell_x AND a.cell_y + j = b.cell_y
), reach (origin, node) AS (
    SELECT near, near FROM links GROUP BY near HAVING near = min(far)
    UNION SELECT origin, far FROM reach JOIN links ON node = near AND far > origin
)
SELECT dense.* EXCLUDE (node), head.cell_x AS region_x, head.cell_y AS region_y,
    count(*) OVER region AS region_cells, (sum(dense.incidents) OVER region)::BIGINT AS region_incidents
FROM dense
JOIN (SELECT node, min(origin) AS origin FROM reach GROUP BY node) USING (node)
JOIN dense AS head ON head.node = origin
WINDOW region AS (PARTITION BY origin)
