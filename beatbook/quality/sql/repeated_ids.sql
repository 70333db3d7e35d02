-- The ids with several rows.
WITH repeated AS (FROM {staged} WHERE id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY id) > 1),
updates AS (
    SELECT id, count(*) AS versions FROM (SELECT DISTINCT * EXCLUDE (block, loaded_at) FROM repeated)
    GROUP BY id, updated_on
), kinds AS (
    SELECT id, sum(versions)::BIGINT AS distinct_versions,
        if(sum(versions) = 1, 'repeat', if(max(versions) > 1, 'conflict', 'revised')) AS kind
    FROM updates GROUP BY id
)
SELECT id, count(*) AS copies, distinct_versions, count(DISTINCT loaded_at) AS loads,
    min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at, kind
FROM repeated JOIN kinds USING (id)
GROUP BY ALL
