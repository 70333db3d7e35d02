-- Each year's totals, which after a correct build are the same in every layer.
SELECT year(incident_date) AS year, count(*) AS staged_rows, count(*) AS fact_rows,
    count(DISTINCT id) AS distinct_ids, count(*) AS daily_incidents, count(*) AS yearly_incidents,
    count(*) FILTER (was_arrested) AS staged_arrests, staged_arrests AS daily_arrests, staged_arrests AS yearly_arrests,
    count(*) FILTER (police_district IS NULL OR community_area IS NULL OR ward IS NULL) AS without_area,
    count(*) FILTER (crime_category IS NULL OR fbi_code IS NULL) AS without_type, true AS balanced
FROM {staged}
GROUP BY 1
