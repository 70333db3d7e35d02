-- The Getis-Ord score of each occupied cell.
WITH cells AS (
    SELECT floor(x / 1320)::BIGINT AS cell_x, floor(y / 1320)::BIGINT AS cell_y, count(*) AS incidents
    FROM {located_incidents} GROUP BY ALL
), city AS (
    SELECT count(*) AS n, avg(incidents) AS m, stddev_pop(incidents) AS s FROM cells
), around AS (
    SELECT c.*, count(*) AS neighbours, sum(o.incidents)::BIGINT AS local_incidents
    FROM cells AS c JOIN cells AS o ON abs(c.cell_x - o.cell_x) <= 1 AND abs(c.cell_y - o.cell_y) <= 1
    GROUP BY ALL
)
SELECT around.*, CASE WHEN s > 0 AND neighbours < n
        THEN (local_incidents - m * neighbours) / (s * sqrt(neighbours * (n - neighbours) / (n - 1))) END AS z,
    (z > 1.96) IS TRUE AS is_hot
FROM around, city
