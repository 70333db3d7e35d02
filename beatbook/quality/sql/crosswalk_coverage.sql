-- The neighbours' wordings beside the crosswalk's entries.
WITH uses AS (
    SELECT 'harbor' AS source, offense_text, count(*) AS used FROM {staged_harbor} GROUP BY ALL
    UNION ALL
    SELECT 'shire', offense_text, count(*) FROM {staged_shire} GROUP BY ALL
), entries AS (
    SELECT source_name AS source, upper(trim(offense_text, ' ')) AS offense_text,
        count(DISTINCT crime_category) AS choices, min(crime_category) AS crime_category
    FROM offense_crosswalk GROUP BY 1, 2
)
SELECT source, offense_text, ifnull(used, 0) AS incidents, ifnull(choices, 0) AS categories, crime_category,
    CASE WHEN used IS NULL THEN 'UNUSED' WHEN choices > 1 THEN 'CONFLICTING' WHEN choices = 1 THEN 'MAPPED'
        ELSE 'UNMAPPED' END AS status
FROM uses FULL JOIN entries USING (source, offense_text)
WHERE source IS NOT NULL AND offense_text IS NOT NULL
