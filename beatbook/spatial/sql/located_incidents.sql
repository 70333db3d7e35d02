-- The current incidents with a usable point.
SELECT *, x_coordinate AS x, y_coordinate AS y
FROM {current_incidents}
WHERE x IS NOT NULL AND y IS NOT NULL AND (x != 0 OR y != 0)
