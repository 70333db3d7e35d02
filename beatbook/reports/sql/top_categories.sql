-- Each area's three leading categories per quarter.
WITH totals AS (
    SELECT year_quarter, police_district, community_area, ward, crime_category, sum(total_incidents)::BIGINT AS incidents
    FROM {daily_mart}
    WHERE date IS NOT NULL AND ward IS NOT NULL AND crime_category IS NOT NULL
    GROUP BY ALL
)
SELECT year_quarter, police_district, community_area, ward,
    row_number() OVER (area ORDER BY incidents DESC, crime_category) AS position, crime_category, incidents,
    incidents / sum(incidents) OVER area AS area_share,
    area_share * sum(incidents) OVER (PARTITION BY year_quarter)
        / sum(incidents) OVER (PARTITION BY year_quarter, crime_category) AS location_quotient
FROM totals
WINDOW area AS (PARTITION BY year_quarter, police_district, community_area, ward)
QUALIFY position <= 3
