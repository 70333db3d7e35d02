-- The columns that the corrections change in each incident.
WITH updated AS (SELECT * EXCLUDE (action) FROM {merged_incidents} WHERE action = 'UPDATED'),
sides AS (
    SELECT 'old' AS side, * EXCLUDE (versions) FROM {current_incidents} SEMI JOIN updated USING (id)
    UNION ALL SELECT 'new', * FROM updated
), cells AS (
    FROM (SELECT updated_on, COLUMNS(* EXCLUDE (updated_on, loaded_at))::VARCHAR FROM sides)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (side, id, updated_on))))
)
SELECT id, column_name,
    CASE WHEN was.cell IS NULL THEN 'filled' WHEN now.cell IS NULL THEN 'cleared' ELSE 'changed' END AS kind,
    was.updated_on AS old_updated_on, now.updated_on AS new_updated_on,
    count(*) OVER (PARTITION BY id) AS columns_changed
FROM cells AS was JOIN cells AS now USING (id, column_name)
WHERE was.side = 'old' AND now.side = 'new' AND was.cell IS DISTINCT FROM now.cell
