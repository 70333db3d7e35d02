-- The yearly mart of the relation "events", against the dimensions of the relation "incidents".
SELECT CASE WHEN incident_date BETWEEN (SELECT min(incident_date) FROM incidents)
        AND (SELECT max(incident_date) FROM incidents) THEN year(incident_date) END AS year,
    l.police_district, l.community_area, l.ward, count(*) AS total_event_rows, count(*) AS total_incidents,
    count(*) FILTER (was_arrested) AS arrests, count(*) FILTER (is_domestic) AS domestic_incidents,
    avg((was_arrested IS TRUE)::INT) AS arrest_rate, avg((is_domestic IS TRUE)::INT) AS domestic_rate
FROM events
LEFT JOIN {locations_of_incidents} AS l USING (police_district, community_area, ward)
GROUP BY 1, 2, 3, 4
