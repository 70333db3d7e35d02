-- The location dimension of the relation "incidents".
SELECT hex(md5(police_district || '|' || community_area || '|' || ward)) AS location_key,
    police_district, community_area, ward, min(location_description) AS location_description,
    avg(latitude) AS avg_latitude, avg(longitude) AS avg_longitude, count(*) AS total_incidents,
    min(incident_date) AS first_seen_date, max(incident_date) AS last_seen_date
FROM incidents
GROUP BY ALL
HAVING location_key IS NOT NULL
