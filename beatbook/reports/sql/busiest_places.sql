-- The hundred most frequent pairs of block and kind of place.
SELECT row_number() OVER (ORDER BY count(*) DESC, block, location_description) AS position, block,
    location_description, count(*) AS estimate, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM {staged}
WHERE block IS NOT NULL AND location_description IS NOT NULL
GROUP BY block, location_description
QUALIFY position <= 100
