-- Each row with an incomplete area, and its nearest fitting location by the haversine formula.
WITH unplaced AS (
    SELECT *, row_number() OVER () AS row_no FROM {staged}
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
        AND (police_district IS NULL OR community_area IS NULL OR ward IS NULL)
), pairs AS (
    SELECT row_no, id, latitude, longitude, location_key, l.police_district, l.community_area, l.ward,
        2 * 6371000 * asin(sqrt(sin(radians(avg_latitude - latitude) / 2) ** 2 + cos(radians(latitude))
            * cos(radians(avg_latitude)) * sin(radians(avg_longitude - longitude) / 2) ** 2)) AS metres
    FROM unplaced AS u
    LEFT JOIN {locations} AS l ON avg_latitude IS NOT NULL AND avg_longitude IS NOT NULL
        AND (u.police_district = l.police_district AND u.community_area = l.community_area AND u.ward = l.ward) IS NOT FALSE
)
SELECT * EXCLUDE (row_no, metres), round(metres)::BIGINT AS distance_m,
    count(location_key) OVER (PARTITION BY row_no) AS candidates
FROM pairs
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY metres, police_district, community_area, ward) = 1
