-- The daily mart of the corrected incidents that no notice withdraws.
WITH incidents AS (
    FROM {merged_incidents} AS incident
    WHERE NOT EXISTS (
        FROM incident_withdrawals AS notice
        WHERE notice.id = incident.id AND withdrawn_at >= ifnull(updated_on, '-infinity')
    )
)
SELECT * EXCLUDE (last_loaded_at) FROM {daily_mart_of_incidents}
