-- The current incidents after the corrections.
WITH offers AS (WITH incident_raw AS (FROM incident_corrections) FROM {current_incidents})
SELECT * EXCLUDE (versions, is_offer),
    if(count(*) OVER (PARTITION BY id) = 1, if(is_offer, 'INSERTED', 'UNTOUCHED'), if(is_offer, 'UPDATED', 'STALE'))
        AS action
FROM (SELECT *, false AS is_offer FROM {current_incidents} UNION ALL SELECT *, true FROM offers)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC NULLS LAST, is_offer) = 1
