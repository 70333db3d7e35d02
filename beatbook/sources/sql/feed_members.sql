-- One row per key of each payload that is a JSON object, with the payload's converted date.
WITH objects AS (
    SELECT record_id, payload FROM feed_records
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
), members AS (
    SELECT record_id, member.key AS field, member.type, member.value
    FROM objects LEFT JOIN json_each(payload) AS member ON true
    QUALIFY row_number() OVER (PARTITION BY record_id, member.key ORDER BY member.id DESC) = 1
)
SELECT record_id, field, type,
    CASE WHEN type = 'BOOLEAN' THEN if(value::VARCHAR = 'true', 'True', 'False') ELSE value ->> '$' END AS cell,
    max(if(field = 'date' AND cell NOT LIKE '0000%', try_cast(regexp_extract(cell,
        '^ *(\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?) *$', 1) AS TIMESTAMP), NULL)
    ) OVER (PARTITION BY record_id) AS happened_at
FROM members
