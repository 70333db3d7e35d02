-- Categories that no rule names. Edit distance counts bytes here, so other characters become one byte first.
WITH unlisted AS (
    SELECT crime_category, count(*) AS incidents, min(incident_date) AS first_seen_date,
        max(incident_date) AS last_seen_date
    FROM {staged}
    WHERE upper(crime_category) NOT IN (SELECT listed FROM {offense_classes})
    GROUP BY ALL
)
SELECT unlisted.*, listed AS nearest_accepted,
    levenshtein(regexp_replace(upper(trim(crime_category, ' ')), '[^ -~]', '?', 'g'), listed) AS distance,
    distance <= length(listed) / 4 AS suspect
FROM unlisted, {offense_classes}
QUALIFY row_number() OVER (PARTITION BY crime_category ORDER BY distance, listed) = 1
