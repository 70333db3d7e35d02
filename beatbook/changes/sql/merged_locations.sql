-- The location dimension of all loads, with what the corrections added.
WITH incidents AS {staged_loads}
SELECT now.*, now.total_incidents - ifnull(was.total_incidents, 0) AS added_incidents,
    was.location_key IS NULL AS is_new
FROM {locations_of_incidents} AS now LEFT JOIN {locations} AS was ON now.location_key = was.location_key
