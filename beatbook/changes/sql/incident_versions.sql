-- The type 2 history of each incident.
WITH loaded AS {staged_loads},
updates AS (
    SELECT *, (incident_timestamp, crime_category, fbi_code, police_district, community_area, ward, was_arrested)
        AS tracked
    FROM {ranked_versions}
    WHERE updated_on IS NOT NULL
    QUALIFY rank = min(rank) OVER (PARTITION BY id, updated_on)
), changes AS (
    FROM updates QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY id ORDER BY updated_on)
)
SELECT id, row_number() OVER by_time AS version_no, incident_timestamp, crime_category, fbi_code,
    police_district, community_area, ward, was_arrested, updated_on AS valid_from,
    lead(updated_on) OVER by_time AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW by_time AS (PARTITION BY id ORDER BY updated_on)
