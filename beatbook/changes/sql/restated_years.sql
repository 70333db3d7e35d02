-- The yearly figures that the corrections change.
WITH sides AS (
    SELECT false AS is_after, *
    FROM (WITH incidents AS {current_incidents}, events AS (FROM incidents) FROM {yearly_mart_of_events})
    UNION ALL
    SELECT true, *
    FROM (WITH incidents AS {merged_incidents}, events AS (FROM incidents) FROM {yearly_mart_of_events})
)
SELECT year, police_district, community_area, ward,
    max(if(is_after, 0, total_incidents)) AS incidents_before, max(if(is_after, total_incidents, 0)) AS incidents_after,
    max(if(is_after, 0, arrests)) AS arrests_before, max(if(is_after, arrests, 0)) AS arrests_after,
    max(if(is_after, 0, domestic_incidents)) AS domestic_before,
    max(if(is_after, domestic_incidents, 0)) AS domestic_after,
    CASE WHEN count(*) = 2 THEN 'CHANGED' WHEN bool_and(is_after) THEN 'ADDED' ELSE 'REMOVED' END AS change
FROM sides
GROUP BY ALL
HAVING (incidents_before, arrests_before, domestic_before) != (incidents_after, arrests_after, domestic_after)
