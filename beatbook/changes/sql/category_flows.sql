-- Moves from one category to another between consecutive versions.
WITH versions AS (
    SELECT id, version_no, valid_to::DATE - valid_from::DATE AS days, upper(trim(crime_category, ' ')) AS category,
        list_position(['LOW', 'MEDIUM', 'HIGH', 'CRITICAL'], ifnull(severity, 'LOW')) AS level
    FROM {incident_versions} LEFT JOIN {offense_classes} ON upper(trim(crime_category, ' ')) = listed
)
SELECT a.category AS from_category, b.category AS to_category, count(*) AS changes,
    count(DISTINCT a.id) AS incidents, ['down', 'same', 'up'][2 + sign(max(b.level - a.level))] AS direction,
    median(a.days)::DOUBLE AS median_days, count(*) / sum(count(*)) OVER (PARTITION BY a.category) AS share_of_from
FROM versions AS a JOIN versions AS b ON a.id = b.id AND a.version_no + 1 = b.version_no
WHERE a.category != b.category
GROUP BY a.category, b.category
