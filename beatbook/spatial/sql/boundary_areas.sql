-- Each point tested against every edge at its height.
WITH points AS (SELECT id, x, y, community_area::VARCHAR AS recorded_area FROM {located_incidents}),
edges AS (
    SELECT community_area, unnest(boundary) AS a, unnest(boundary[2:] || boundary[:1]) AS b
    FROM community_areas
    WHERE len(boundary) >= 3 AND len([c FOR c IN boundary IF c.x IS NULL OR c.y IS NULL]) = 0
), sides AS (
    SELECT *, (b.x - a.x)::HUGEINT * (y - a.y) - (b.y - a.y)::HUGEINT * (x - a.x) AS side
    FROM points JOIN edges ON y BETWEEN least(a.y, b.y) AND greatest(a.y, b.y)
), covering AS (
    SELECT id, community_area FROM sides GROUP BY ALL
    HAVING bool_or(side = 0 AND x BETWEEN least(a.x, b.x) AND greatest(a.x, b.x))
        OR count(*) FILTER ((a.y > y) != (b.y > y) AND (side > 0) = (b.y > a.y)) % 2 = 1
)
SELECT id, recorded_area, if(bool_or(community_area = recorded_area), recorded_area, min(community_area)) AS boundary_area,
    count(community_area) AS covering_areas,
    CASE WHEN covering_areas = 0 THEN 'OUTSIDE' WHEN recorded_area IS NULL THEN 'FILLED'
        WHEN boundary_area = recorded_area THEN 'AGREES' ELSE 'DIFFERS' END AS status
FROM points LEFT JOIN covering USING (id)
GROUP BY id, recorded_area
