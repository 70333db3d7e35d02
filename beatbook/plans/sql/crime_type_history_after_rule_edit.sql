-- That history after one more run with tidied categories and one category made violent and critical.
WITH incidents AS (SELECT * REPLACE (upper(trim(crime_category, ' ')) AS crime_category) FROM {staged}),
sightings AS (
    FROM {yearly_crime_types}
    UNION ALL
    SELECT * REPLACE (
            if(crime_category = 'CRIMINAL SEXUAL ASSAULT', true, is_violent_crime) AS is_violent_crime,
            if(crime_category = 'CRIMINAL SEXUAL ASSAULT', 'CRITICAL', severity_level) AS severity_level),
        TIMESTAMP '2026-02-01'
    FROM {crime_types_of_incidents}
)
FROM {versions_of_sightings}
